"""Data quality checks on source extracts before loading and on the warehouse afterwards."""
