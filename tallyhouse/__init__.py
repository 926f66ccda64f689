"""A Spark marketplace data warehouse: builds a star schema from CSV extracts and order events."""

__version__ = "0.1.0"
