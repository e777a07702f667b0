"""Payer analytics: distinct counts, household grouping and retention."""
