"""Column expressions for the warehouse's data formats and row-level rules."""
