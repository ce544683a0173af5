"""Batch jobs that move readings from the source through Bronze and Silver to Gold."""
