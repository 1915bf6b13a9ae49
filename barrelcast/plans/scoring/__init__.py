"""Scoring with saved forest models."""
