"""Data quality tests, audits and profiling for raw data and models."""
