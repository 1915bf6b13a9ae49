"""Data sources and sinks: Parquet datasets, CSV deliveries and warehouse tables."""
