"""Data sources and result storage."""
