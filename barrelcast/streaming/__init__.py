"""Structured Streaming jobs that keep warehouse tables up to date between nightly runs.

Each job writes to its own namespace under `live`, so all of them can run alongside the
nightly job in the same warehouse.
"""
