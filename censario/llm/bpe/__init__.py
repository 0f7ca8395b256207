"""Byte-level byte-pair encoding (BPE) with published vocabularies: encode, decode and count tokens."""
