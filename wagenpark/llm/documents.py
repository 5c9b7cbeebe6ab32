"""Shared column expressions and filters for DataFrames with `doc_id` and `text` columns."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.llm.arrays import lengths_to_offsets, find_run_starts
from wagenpark.storage.scratch import materialize


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def valid_text(column: str = "text") -> Column:
    """Return a text column that Python can decode: nulls become empty, and invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column)).alias(column)


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as the empty string."""
    return text_or_empty().cast("binary").alias("text")


def text_digest() -> Column:
    """Return a 128-bit hash of the text, shared by exact duplicates. Null is hashed as the empty string."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), text_or_empty())), 16, "0")
        for seed in (1, 2)
    )
    return F.unhex(F.concat(*hex_hashes)).alias("digest")


def word_count() -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop the rows whose `doc_id` is in `excluded_docs`. Null ids never match.

    The ids are materialized first so that Spark knows their size. It broadcasts them if they are small enough, and
    only otherwise shuffles the texts.
    """
    excluded_ids = materialize(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `slice_bytes` bytes of `column`, to limit memory use."""
    for batch in batches:
        starts = find_run_starts(
            lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
            // slice_bytes
        ).tolist()
        yield from (
            batch[start:end]
            for start, end in zip(starts, [*starts[1:], len(batch)], strict=False)
        )
