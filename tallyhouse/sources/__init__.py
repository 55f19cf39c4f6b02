"""Readers and writers for CSV extracts, staging tables, the warehouse and scratch storage."""
