"""Constraint checks, reconciliations and profiles of the feeds and the stored tables."""
