"""Whole jobs over landed tables: each ``*_job(spark, root)`` returns a DataFrame."""
