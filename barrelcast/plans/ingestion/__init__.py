"""Ingestion of CSV deliveries."""
