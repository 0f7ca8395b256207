"""Definitions of the feeds, the warehouse tables and the labels they use."""
