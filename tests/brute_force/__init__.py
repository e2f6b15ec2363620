"""Slow, row-by-row reference implementations in plain Python that define expected job output."""
