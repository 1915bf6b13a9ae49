"""Data quality checks and profiling for the raw extract and downstream layers."""
