"""Full and incremental builds of the silver and gold layers."""
