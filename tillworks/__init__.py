"""Transform raw retail exports into validated tables and revenue reports with Apache Spark."""

__version__ = "0.1.0"
