"""Feature encoding, training, scoring and registration for demand models."""
