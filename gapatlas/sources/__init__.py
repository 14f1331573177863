"""Table I/O: declared schemas, Parquet and CSV readers and writers, and scratch space."""
