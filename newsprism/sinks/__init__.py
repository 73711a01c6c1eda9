"""Writers: JSON Lines raw zone, Parquet history, JDBC warehouse, quarantine folders."""
