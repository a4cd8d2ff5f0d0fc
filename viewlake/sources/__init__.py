"""Data sources and sinks: files, the warehouse and databases."""
