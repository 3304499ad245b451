"""Readers: stored tables, landing CSV files, archives and weather responses."""
