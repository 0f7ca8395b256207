"""Ingestion of downloaded data, and export to files and databases."""
