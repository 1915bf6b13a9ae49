"""The feature store and additional daily time series features."""
