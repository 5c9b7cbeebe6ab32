"""End-to-end tests for the five stages of the corpus pipeline."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import CLASHING_NAMES, read_sample_rows, words_of
from tests.llm.test_near_duplicates import brute_force_groups


@pytest.fixture(scope="module")
def kept(spark, data_dir, tmp_path_factory):
    """Input rows and each stage's output rows, keyed by stage name and listed in file order."""
    output_dir = tmp_path_factory.mktemp("stages")
    path = f"{data_dir}/documents.parquet"
    outputs = {"input": pq.read_table(path).to_pylist()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, spark.read.parquet(path), data_dir).write.parquet(
            path := str(output_dir / name)
        )
        outputs[name] = pq.read_table(
            sorted((output_dir / name).glob("*.parquet"))
        ).to_pylist()
    return outputs


def ids(rows):
    return [row["doc_id"] for row in rows]


def test_stages_before_sharding_preserve_columns_and_values(kept):
    input_by_id = {row["doc_id"]: row for row in kept["input"]}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert all(
            list(row.items()) == list(input_by_id[row["doc_id"]].items())
            for row in kept[name]
        )


def test_quality_filter_agrees_with_labels(kept, data_dir):
    retained_ids = set(ids(kept["quality"]))
    labels = read_sample_rows(data_dir, "labels", "doc_id", "quality")
    confusion = Counter((label, doc_id in retained_ids) for doc_id, label in labels)
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.15 * confusion[0, False]
    )


def test_deduplication_keeps_one_document_per_group(kept):
    groups = brute_force_groups(
        [(row["doc_id"], row["text"]) for row in kept["quality"]]
    )
    assert sorted(ids(kept["near_duplicates"])) == sorted(
        {group_id for _, _, group_id in groups}
    )


def test_decontamination_drops_exactly_the_contaminated_documents(kept, data_dir):
    items = [text for (text,) in read_sample_rows(data_dir, "benchmark", "text")]
    clean_rows = [
        row
        for row in kept["near_duplicates"]
        if not any(item in row["text"] for item in items)
    ]
    assert (
        sorted(ids(kept["decontamination"]))
        == sorted(ids(clean_rows))
        != sorted(ids(kept["near_duplicates"]))
    )


def test_mixing_upsamples_documents_to_word_budget(kept):
    words_before, words_after = (
        sum(len(words_of(row["text"])) for row in kept[name])
        for name in ("decontamination", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert max(Counter(ids(kept["mixing"])).values()) == 2


def test_sharding_preserves_training_order(kept):
    assert ids(
        sorted(kept["sharding"], key=lambda row: (row["shard"], row["slot"]))
    ) == ids(kept["mixing"])
    assert {row["shard"] for row in kept["sharding"]} == set(range(40))


def test_pipeline_handles_edge_case_rows_and_column_name_collisions(
    spark, kept, data_dir, tmp_path
):
    clean_rows = kept["decontamination"]
    long_doc = clean_rows[0] | {
        "doc_id": -1,
        "source": None,
        "text": " ".join(row["text"] for row in clean_rows[:100]),
    }
    edge_cases = [long_doc, long_doc, clean_rows[1] | {"doc_id": None, "source": "one"}]
    edge_cases += [{"doc_id": -2}, {"doc_id": -3, "text": ""}]
    rows = [
        dict.fromkeys(CLASHING_NAMES, "extra") | row
        for row in (*kept["input"], *edge_cases)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        shutil.copyfile(f"{data_dir}/{name}", tmp_path / name)

    sharded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    id_counts = Counter(ids(sharded_rows))
    assert id_counts[-1] in (1, 2) and (
        id_counts[None],
        id_counts[-2],
        id_counts[-3],
    ) == (2, 0, 0)
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)
    assert {
        row[name]
        for row in sharded_rows
        for name in set(CLASHING_NAMES) - {"shard", "slot"}
    } == {"extra"}


def test_empty_corpus_produces_no_shards(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sharded_df.columns[-2:] == ["shard", "slot"] and sharded_df.count() == 0
