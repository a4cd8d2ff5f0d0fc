"""PySpark ETL, data quality checks and reports for a movie-streaming service and its book vendor."""

__version__ = "0.1.0"
