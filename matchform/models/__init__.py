"""Regression, classification and clustering models fitted in distributed passes over partitioned data."""
