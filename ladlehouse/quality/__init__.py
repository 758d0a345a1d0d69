"""Data quality checks, audits and financial reconciliations."""
