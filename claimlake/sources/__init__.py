"""Readers: table folders, CSV landings, JSON lines, landed API pages, HTTP pages, JDBC, external tables."""
