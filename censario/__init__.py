"""A municipal population warehouse on Spark: loads statistics feeds into a star schema and builds reports."""

__version__ = "0.1.0"
