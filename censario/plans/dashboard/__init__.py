"""Datasets for the population dashboard and the breakdowns supported by its data model."""
