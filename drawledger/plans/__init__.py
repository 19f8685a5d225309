"""Batch jobs that move tickets from one layer of the warehouse to the next."""
