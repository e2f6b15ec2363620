"""Column functions.

Nearly all use Spark's built-in functions. Three have no built-in equivalent and run in Python on
Arrow batches: splitting text with a per-file dialect, and two string similarity metrics.
"""
