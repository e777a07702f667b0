"""Promotions: database extraction, renewal lineage and redemption counts."""
