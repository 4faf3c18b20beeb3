"""Readers of the landed and raw tables, and loaders of the service feeds."""
