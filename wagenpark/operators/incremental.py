"""Incremental table updates whose cost scales with batch size rather than table size."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.operators.joins import filter_by_keys, sort_merge_join
from wagenpark.storage.buckets import Buckets
from wagenpark.storage.scratch import materialized
from wagenpark.storage.table import KeyFilter, Table


def high_water_mark(table: Table, column: str) -> Any:
    """Return the maximum of a column that upserts never decrease; `None` if there is no value or no table yet."""
    watermark = (
        table.read_with_replaced().agg(F.max(column)).collect()[0][0]
        if table.exists()
        else None
    )
    # Spark returns timestamps in local time, which is ambiguous during the repeated hour when DST ends.
    return watermark.astimezone(UTC) if isinstance(watermark, datetime) else watermark


def above(value: Column, watermark: Any, inclusive: bool = False) -> Column:
    """Check whether a value is above a high-water mark. Always true if `watermark` is `None`."""
    if watermark is None:
        return F.lit(True)
    return value >= watermark if inclusive else value > watermark


@contextmanager
def key_filter(batch: DataFrame, *key: Column | str) -> Iterator[KeyFilter]:
    """Yield a function that filters a large table to the keys in `batch`. Valid only inside the `with` block.

    The distinct keys are materialized so Spark can estimate their size. A small key set is broadcast, which
    avoids shuffling the large table; otherwise it is shuffled, with hot keys split. A range predicate on the
    first key column is pushed down to the scan, enabling file skipping if the table is sorted by that column.
    """
    with materialized(batch.select(*key).dropna().distinct()) as keys:
        leading_key = F.col(keys.columns[0])
        in_range = leading_key.between(
            *keys.agg(F.min(leading_key), F.max(leading_key)).collect()[0]
        )
        yield lambda df: filter_by_keys(df.filter(in_range), keys)


def merge_into(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    buckets: Buckets | None = None,
) -> None:
    """Upsert a batch that may be late-arriving or a replay of stored data.

    For each key in the batch, `resolve` selects the rows to keep from the union of stored and incoming rows.
    If `buckets` is given, the lookup uses the table's key buckets and never shuffles it, whatever the batch size.
    """
    if not table.exists():
        table.upsert(table.stage_bucketed(resolve(batch), buckets), key)
        return
    if buckets:
        stored = sort_merge_join(
            table.read(), batch.select(buckets.column), buckets.column, "left_semi"
        )
        table.upsert(
            table.stage_bucketed(
                resolve(batch.unionByName(stored, allowMissingColumns=True)), buckets
            ),
            key,
        )
        return
    with key_filter(batch, *key) as batch_filter, materialized(
        table.read(batch_filter)
    ) as stored:
        table.upsert(resolve(stored.unionByName(batch, allowMissingColumns=True)), key)
