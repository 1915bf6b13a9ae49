"""Training set construction, splitting, encoding and diagnostics."""
