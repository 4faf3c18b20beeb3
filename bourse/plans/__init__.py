"""Jobs that read the tables under a data root and compose the operators."""
