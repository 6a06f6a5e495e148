"""Structured Streaming jobs that incrementally update output tables from rows that may arrive out of order."""
