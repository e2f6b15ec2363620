"""Data sources and sinks: tables, landing folders, CSV exports and databases."""
