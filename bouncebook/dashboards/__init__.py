"""Dashboard datasets derived from the report."""
