"""Stock, orders and logistics."""
