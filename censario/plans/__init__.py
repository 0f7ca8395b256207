"""Jobs and reports, organised by subject area.

Modules in each package transform DataFrames or write to a warehouse. The package's ``queries``
module runs them against an input directory, and its ``sql`` directory contains equivalent DuckDB
queries that the tests use as a reference.
"""
