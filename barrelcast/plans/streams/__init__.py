"""Streaming jobs run against replayed datasets."""
