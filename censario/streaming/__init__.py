"""Structured Streaming jobs that update results incrementally as downloads arrive.

Lines may arrive months late, out of order or duplicated, and must still be processed. No job sets a
watermark, so each result depends only on which lines have arrived, not on how they were batched.
"""
