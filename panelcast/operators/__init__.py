"""Reusable DataFrame operations that are independent of the storage layer."""
