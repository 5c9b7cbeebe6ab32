"""Surrogate key generation and row comparison."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NULL_SENTINEL = "<null>"


def surrogate_key(*columns: Column) -> Column:
    """Return a deterministic hexadecimal MD5 key. For a single string column, this is the MD5 of its value."""
    string_columns = (
        F.coalesce(column.cast("string"), F.lit(_NULL_SENTINEL)) for column in columns
    )
    return F.md5(F.concat_ws("-", *string_columns))


def differing_fields(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Return the sorted, comma-separated names of the fields that differ between two structs.

    Uses null-safe equality. The result is an empty string if all compared fields match.
    """
    return F.concat_ws(
        ",",
        *(F.when(~left[name].eqNullSafe(right[name]), name) for name in sorted(fields))
    )
