"""Batch jobs that take input and output paths and return a run report."""
