"""Fleet electrification and data quality reports built on the warehouse models."""
