"""Skew-resistant joins, row numbering, quantiles and connected components."""
