"""Model experiments."""
