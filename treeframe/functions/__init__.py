"""Spark SQL expression builders that use only built-in functions."""
