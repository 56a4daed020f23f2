"""Batch jobs that validate inputs, run operators or models, and persist the results."""
