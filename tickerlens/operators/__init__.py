"""Relational building blocks: each function maps DataFrames to a DataFrame and performs no I/O."""
