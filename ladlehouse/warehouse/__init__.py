"""Warehouse storage: tables, constraints, and load state persisted between runs."""
