"""Data sources and sinks: files, relational databases and the warehouse folder."""
