"""Writing datasets: versioned Parquet tables, catalog publishing and CSV export."""
