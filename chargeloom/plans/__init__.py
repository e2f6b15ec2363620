"""End-to-end batch jobs that read data, apply operators, write tables or files, and log metrics."""
