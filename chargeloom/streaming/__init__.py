"""Structured Streaming jobs. Each can process the available data and stop, or run indefinitely,
and resumes from its checkpoint on restart.
"""
