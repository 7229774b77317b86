"""Batch jobs that modify a store. All are safe to rerun after a failure."""
