"""The nightly job and its preparation, training and prediction tasks."""
