"""Training run history and logged forecasts."""
