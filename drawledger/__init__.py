"""Lottery sales ETL on Spark: load raw tickets, build the fact table, audit it against reports."""

__version__ = "0.1.0"
