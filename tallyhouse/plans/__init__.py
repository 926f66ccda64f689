"""Batch jobs for loading extracts, building the warehouse and running the daily pipeline."""
