"""Flatten parsed records into string columns, with schema evolution: new register fields become new columns."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.sources.records import non_null_fields, aggregate_by_shape_and_field
from wagenpark.sources.schemas import RAW_FIELDS, ROW_IDENTITY

# Fields named with a plain identifier become columns. Others go into this map to avoid column name collisions.
OTHER_FIELDS = "_other_fields"
_PLAIN_NAME = "[a-z][a-z0-9_]*"


class TextTable(NamedTuple):
    """Flattened records and their row count."""

    rows: DataFrame
    row_count: int


def to_text_table(
    records: DataFrame, dataset: str, keep: Sequence[str]
) -> TextTable | None:
    """Flatten one dataset's parsed records into columns, or return `None` if there are no records.

    The output has the `keep` columns, the declared fields and every other observed field.
    `records` is read twice, so it should be materialized. Only column names and counts are collected to the driver.
    """
    field_name = F.col("field")
    is_column = field_name.isNull() | (
        field_name.rlike(rf"\A{_PLAIN_NAME}\z") & ~field_name.isin(*keep)
    )
    grouped_fields = aggregate_by_shape_and_field(records, []).groupBy(
        F.when(is_column, field_name).otherwise(OTHER_FIELDS)
    )
    field_counts = dict(grouped_fields.agg(F.sum("records")).collect())
    if not field_counts:
        return None
    row_count = field_counts.pop(None)
    names = list(
        dict.fromkeys(
            [
                *RAW_FIELDS.get(dataset, ["kenteken"]),
                *sorted(field_counts.keys() - {OTHER_FIELDS}),
            ]
        )
    )
    columns = [F.expr(f"fields['{name}'] AS `{name}`") for name in names]
    if OTHER_FIELDS in field_counts:
        columns.append(_fields_except(names).alias(OTHER_FIELDS))
    return TextTable(records.select(*keep, *columns), row_count)


def dataset_folder(dataset: str) -> str:
    """Return a path-safe directory name for a dataset's table, hex-encoding names that are not plain identifiers."""
    return (
        dataset
        if re.fullmatch(_PLAIN_NAME, dataset)
        else f"hex-{dataset.encode().hex()}"
    )


def text_columns(raw_df: DataFrame) -> list[str]:
    """List the columns of a raw table that each hold one source field."""
    return [
        name for name in raw_df.columns if name not in (*ROW_IDENTITY, OTHER_FIELDS)
    ]


def source_values(raw_df: DataFrame) -> Column:
    """Return all source fields of a raw row as a single struct, for comparing rows."""
    other_entries = (
        [F.array_sort(F.map_entries(OTHER_FIELDS))]
        if OTHER_FIELDS in raw_df.columns
        else []
    )
    return F.struct(*text_columns(raw_df), *other_entries)


def stored_field_count(raw_df: DataFrame) -> Column:
    """Count the non-null source fields stored in a raw row."""
    non_null_count = F.size(F.array_compact(F.array(*text_columns(raw_df))))
    return (
        non_null_count + F.size(OTHER_FIELDS)
        if OTHER_FIELDS in raw_df.columns
        else non_null_count
    )


def _fields_except(names: Sequence[str]) -> Column:
    other_names = F.array_except(non_null_fields(), F.lit(names))
    return F.map_from_arrays(
        other_names, F.transform(other_names, lambda name: F.col("fields")[name])
    )
