"""Reading raw tables, and storing and publishing derived tables."""
