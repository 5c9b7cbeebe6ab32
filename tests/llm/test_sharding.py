"""Tests for shard assignment against a cumulative-sum reference implementation in Python."""

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq

from tests.llm.corpus import (
    sort_rows,
    prose,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from wagenpark.llm.queries import balanced_shards
from wagenpark.llm.sharding import (
    build_shard_manifest,
    assign_documents_to_shards,
    stored_order,
    write_shards,
)


def reference_manifest(ordered_rows, num_shards):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in ordered_rows]
    total_bytes = sum(len(text) + 16 for _, text in encoded_rows)
    offset = 0
    shard_counts = Counter()
    for doc_id, text in encoded_rows:
        shard = (2 * offset + len(text) + 16) * num_shards // (2 * total_bytes)
        yield doc_id, len(text) + 16, crc32(text), shard, shard_counts[shard]
        offset, shard_counts[shard] = offset + len(text) + 16, shard_counts[shard] + 1


def test_splits_sample_documents_into_forty_size_balanced_shards(
    many_partitions, data_dir
):
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    rows.sort(key=lambda row: (crc32(row[1].encode()), row[0]))
    result_df = balanced_shards(many_partitions, data_dir)
    manifest = result_df.drop("law", "grown_shard").collect()
    shard_sizes = Counter()
    assert sort_rows(manifest) == sort_rows(reference_manifest(rows, 40))
    assert sort_rows(result_df.select("law", "grown_shard").distinct().collect()) == [
        ("bytes", None)
    ]
    for row in manifest:
        shard_sizes[row.shard] += row.size
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 40)
        <= max(row.size for row in manifest)
        for shard in range(40)
    )


def test_edge_case_rows_get_unique_slots_and_are_written_in_order(
    many_partitions, tmp_path
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "é😀"),
        *[(4, "again")] * 30,
        (5, prose(1, 20_000)),
    ]
    rows += [(doc_id, prose(doc_id, 300)) for doc_id in range(10, 90)]
    docs_df = with_clashing_columns(table(many_partitions, rows[::-1]))
    manifest_df = build_shard_manifest(docs_df, 12)
    assert sort_rows(manifest_df.collect()) == sort_rows(reference_manifest(rows, 12))

    write_shards(
        assign_documents_to_shards(docs_df, manifest_df), str(tmp_path / "shards")
    )
    files = [
        file
        for shard in range(12)
        for file in sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
    ]
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [(row["doc_id"], row["text"]) for row in written_rows] == rows
    assert {row["size"] for row in written_rows} == {"extra"}


def test_stored_order_preserves_input_file_sort_order(many_partitions, tmp_path):
    rows = [(doc_id, prose(doc_id, 9)) for doc_id in range(200)]
    table(many_partitions, rows).orderBy("text").write.parquet(str(tmp_path / "sorted"))
    manifest_df = build_shard_manifest(
        many_partitions.read.parquet(str(tmp_path / "sorted")), 7, stored_order()
    )
    assert sort_rows(manifest_df.collect()) == sort_rows(
        reference_manifest(sorted(rows, key=lambda row: row[1]), 7)
    )


def test_empty_input_returns_no_rows(spark):
    assert build_shard_manifest(table(spark, []), 40).count() == 0
