"""Data sources and sinks: input tables, downloads, the warehouse and external systems."""
