"""Reusable DataFrame operators: keyed picks, upserts, running totals."""
