"""Partitioning of an ordered corpus into contiguous, size-balanced shards, using only DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.llm.documents import text_bytes
from wagenpark.llm.prefix_sums import with_prefix_sums
from wagenpark.operators.joins import sort_merge_join
from wagenpark.storage.scratch import materialize

RECORD_OVERHEAD = 16


def text_checksum() -> Column:
    """Return the unsigned CRC-32 of the text's UTF-8 bytes, or 0 for a null or empty text."""
    return F.crc32(text_bytes())


def stored_order() -> list[Column]:
    """Return sort keys for the physical row order of the input files, which recovers the order of a sorted write."""
    file_name = F.input_file_name()
    return [
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def build_shard_manifest(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[Column] = (),
    overhead: int = RECORD_OVERHEAD,
) -> DataFrame:
    """Sort documents by `order_by`, then by id, and split them into contiguous shards balanced by byte size.

    A document's `size` is its text's UTF-8 length plus `overhead`, and it is assigned to the `shard` containing its
    midpoint. Shard sizes therefore differ from the mean by at most the size of the largest document, and a shard next
    to a very large document may be empty. `slot` is the consecutive, zero-based position within a shard.

    Returns `doc_id`, `size`, `text_crc32`, `shard` and `slot` for each input row; duplicate rows get separate slots.
    A null text counts as zero bytes, nulls sort first, and ties are broken by checksum and size. Other columns are
    ignored unless `order_by` references them, and empty input returns no rows.
    """
    if num_shards < 1 or overhead < 1:
        raise ValueError("shards and overhead must be at least 1")
    doc_sizes = docs.select(
        "doc_id",
        (F.octet_length(text_bytes()).cast("long") + overhead).alias("size"),
        text_checksum().alias("text_crc32"),
        *(key.alias(f"key_{index}") for index, key in enumerate(order_by)),
    )
    prefix_sums = with_prefix_sums(
        doc_sizes, [*doc_sizes.columns[3:], "doc_id", "text_crc32", "size"]
    )
    shard = F.expr(
        f"CAST(2 * size_before + size AS DECIMAL(20)) * {num_shards} DIV (2 * total_size)"
    ).cast("int")
    assignments = materialize(
        prefix_sums.select(
            "doc_id", "size", "text_crc32", shard.alias("shard"), "rows_before"
        )
    )
    shard_offsets = materialize(
        assignments.groupBy("shard").agg(F.min("rows_before").alias("first"))
    )
    slot = (F.col("rows_before") - F.col("first")).alias("slot")
    return assignments.join(shard_offsets, "shard").select(
        "doc_id", "size", "text_crc32", "shard", slot
    )


def assign_documents_to_shards(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Join documents to their slots from `build_shard_manifest`, replacing any existing `shard` or `slot` column.

    Rows are deduplicated by id and text, and the retained row fills all matching slots. The texts are shuffled once.
    """
    join_key = F.struct("doc_id", text_checksum().alias("text_crc32"))
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    slots = manifest.select(
        F.struct("doc_id", "text_crc32").alias("key"), "shard", "slot"
    )
    columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return sort_merge_join(
        keyed_docs.dropDuplicates(["key"]), slots, "key", "inner"
    ).select(*columns, "shard", "slot")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_documents_to_shards` to a new directory, partitioned by shard and sorted by slot."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
