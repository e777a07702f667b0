"""Point-of-sale payments: totals, payment line versioning, reconciliations and audits."""
