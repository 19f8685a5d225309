"""Writers for partitioned tables, versioned tables and CSV files."""
