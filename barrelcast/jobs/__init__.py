"""Batch jobs that run operators and models on named tables and are safe to stop and restart."""
