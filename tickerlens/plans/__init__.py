"""Whole jobs: read named tables from a folder, compose operators, write or return the result."""
