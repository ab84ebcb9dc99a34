"""Data quality checks for missing, late and duplicate events, and their impact on reports."""
