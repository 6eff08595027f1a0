"""Storage layer: shared working directories, committed tables, batch logs and report files."""
