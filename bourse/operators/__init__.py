"""DataFrame -> DataFrame operators: staging, cleaning, gold, quality, serving."""
