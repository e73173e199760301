"""Storage layer: versioned Parquet tables and the shared scratch directory."""
