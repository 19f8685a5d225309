"""Readers for tables, delivered files and relational databases."""
