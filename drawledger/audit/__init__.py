"""Reconciliation of the fact table against the independent sales report."""
