"""Data-quality checks and reconciliations. They report problems and never alter data."""
