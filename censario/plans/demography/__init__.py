"""Demographic indicators: vital rates, age structure, growth and population distribution."""
