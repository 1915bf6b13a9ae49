"""Demand patterns, planning metrics and forecasts that need no trained model."""
