"""Batch jobs that read inputs, apply operators and keep a warehouse up to date."""
