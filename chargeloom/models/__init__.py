"""Machine learning jobs. Each model is trained on Spark and reports metrics on held-out data."""
