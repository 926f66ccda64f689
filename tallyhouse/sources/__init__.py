"""Data access and storage: extracts, source tables, the warehouse and scratch space."""
