"""Table operators that take DataFrames and are independent of storage paths."""
