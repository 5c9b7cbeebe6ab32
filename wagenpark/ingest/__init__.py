"""Ingestion from the register into the raw tables: extracts, merges, quarantine and source profiling."""
