"""Readers and writers for declared tables, landed JSON, CSV files and the warehouse."""
