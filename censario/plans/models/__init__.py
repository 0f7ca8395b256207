"""Projections, adjustments and machine learning models for municipal populations."""
