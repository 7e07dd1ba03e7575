"""Composed loads that write bronze, silver and gold tables and record their runs."""
