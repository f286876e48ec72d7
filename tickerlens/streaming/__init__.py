"""Structured Streaming jobs: topic ingestion, incrementally maintained views and the speed layer."""
