"""Data quality checks for the raw tables and for report rules that drop or duplicate rows."""
