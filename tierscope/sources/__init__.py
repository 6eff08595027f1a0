"""Readers for the inputs: Parquet tables, versioned CSV files and raw delivered lines."""
