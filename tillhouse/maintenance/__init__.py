"""Batch jobs that rebuild, repair and derive stored tables."""
