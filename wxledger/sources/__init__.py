"""Readers: stored tables, station lists, landed CSV files and the archive service."""
