"""Runnable jobs: each takes a SparkSession and the folder holding the delivered tables and returns a DataFrame."""
