"""Corpus-wide exact substring deduplication: remove passages found in an earlier document."""
