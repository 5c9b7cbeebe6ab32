"""Warehouse models as DataFrame transformations, from raw string-typed rows to the marts."""
