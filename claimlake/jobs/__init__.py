"""Runnable jobs: each takes a Spark session and a folder of source tables and returns a DataFrame."""
