"""Readers and writers: input tables, landing folders, CSV files, stored tables and the catalog."""
