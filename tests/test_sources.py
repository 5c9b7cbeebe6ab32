"""Tests for reading source records and saved API pages. The malformed JSON is synthetic."""

import gzip
import json
import random
from datetime import timedelta

import pytest
from pyspark.sql import Observation

from tests.support.compare import collect_sorted_rows
from tests.support.rows import day, make_dataframe, make_page, make_record
from wagenpark.ingest.landing import dataset_folder
from wagenpark.ingest.paging import pagination_audit, unpack_pages
from wagenpark.ingest.retries import build_fetch_plan
from wagenpark.sources.exports import read_json_exports
from wagenpark.sources.pages import parse_pages
from wagenpark.sources.records import parse_records, read_vehicle_records
from wagenpark.sources.schemas import VEHICLE_FIELDS
from wagenpark.storage.table import Table

A, B, C = ({"kenteken": plate} for plate in "ABC")


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_parse_records_matches_strict_parser_on_malformed_payloads(spark):
    rng = random.Random(3)
    valid_json = (
        '{"kenteken":"A\\u00e9\\n", "n":-1.5e2,"skip":{"x":[true,null,"]}"]},"merk":""}'
    )
    fuzz_tokens = ["", "", "NaN", ",null]", "{}", "﻿", *"\"'{}[],:\\\n\t 0e/"]
    texts = {valid_json[:i] for i in range(len(valid_json))} | {
        valid_json[i:] for i in range(len(valid_json))
    }
    while len(texts) < 5000:
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(fuzz_tokens)
                + text[position + rng.randrange(3) :]
            )
        texts.add(text)

    payloads_df = make_dataframe(spark, "payload string", [(text,) for text in texts])
    for names in (None, ["kenteken", "merk"]):
        parsed_rows = collect_sorted_rows(
            parse_records(payloads_df, names).filter("fields IS NOT NULL"), "payload"
        )
        assert {text for (text,) in parsed_rows} == set(filter(is_json_object, texts))


@pytest.mark.parametrize("names", [None, ["kenteken", "merk"]])
def test_non_string_values_preserve_raw_text_in_records_and_pages(spark, names):
    values = ["1.50", "12345678.50", "-0", "1e400", "12E34", "5", "1" * 30, "true"]
    values += ["[]", '[1.50, {"a\\"" :\n"]\\\\é"}]']
    json_like = 'x": 1.50, [{'
    objects = [
        f'{{"merk": {json.dumps(json_like)}, "skipped": [0], "kenteken" :\t{value} }}'
        for value in values
    ]
    objects += [f'{{"kenteken":{value},"merk":"plain"}}' for value in values]
    expected = sorted(
        (value, brand) for value in values for brand in (json_like, "plain")
    )

    records_df = parse_records(
        make_dataframe(spark, "payload string", [(text,) for text in objects]), names
    )
    pages_df = parse_pages(
        make_dataframe(
            spark,
            "source_pages",
            [make_page(1, 0, f"[{{}}, {text}]") for text in objects],
        ),
        names,
    )
    for parsed_df in (records_df, pages_df.selectExpr("records[1] AS fields")):
        assert (
            collect_sorted_rows(
                parsed_df.selectExpr("fields['kenteken']", "fields['merk']")
            )
            == expected
        )


@pytest.mark.parametrize("names", [None, ["kenteken"]])
def test_rejects_payloads_that_break_out_of_json_envelope(spark, names):
    suffixes = [
        ',null],"x":[1',
        ',null],"_closed":true} junk',
        ',{}],"x":[1',
        ",[{}]]} ",
        '],"_items":[{}',
    ]
    records_df = make_dataframe(
        spark,
        "payload string",
        [(f'{{"kenteken":"A"}}{suffix}',) for suffix in suffixes],
    )
    pages_df = make_dataframe(
        spark,
        "source_pages",
        [make_page(1, 0, f'[{{"kenteken":"A"}}]{suffix}') for suffix in suffixes],
    )
    assert parse_records(records_df, names).filter("fields IS NOT NULL").count() == 0
    assert parse_pages(pages_df, names).filter("usable").count() == 0


def test_unpack_pages_handles_arbitrary_dataset_names(spark, tmp_path):
    datasets = ["axles", "../Axles", ""]
    pages = [
        make_page(request_id, 0, [{"as": name}], dataset=name)
        for request_id, name in enumerate(datasets)
    ]
    unpack_pages(make_dataframe(spark, "source_pages", pages), str(tmp_path))
    for name in datasets:
        assert collect_sorted_rows(
            Table(spark, f"{tmp_path}/{dataset_folder(name)}").read(), "as"
        ) == [(name,)]
    assert len(list(tmp_path.iterdir())) == 3


def test_read_vehicle_records_returns_declared_columns_and_counts_malformed_records(
    spark,
):
    payloads = [
        {
            "kenteken": " a\n",
            "merk": "",
            "aantal_zitplaatsen": 5,
            "Merk": "other",
            "extra": "x",
        },
        ' {"merk": null}\n',
        '{"kenteken": "CUT", "merk": "O',
        '{"kenteken": "A"}{"kenteken": "B"}',
        None,
    ]
    records_df = make_dataframe(
        spark,
        "source_records",
        [*(make_record("vehicles", p) for p in payloads), make_record("fuel", A)],
    )
    observation = Observation()
    vehicles_df = read_vehicle_records(records_df, observation)
    assert vehicles_df.columns == ["record_id", *VEHICLE_FIELDS]
    assert collect_sorted_rows(
        vehicles_df, "kenteken", "merk", "aantal_zitplaatsen"
    ) == [(None, None, None), (" a\n", "", "5")]
    assert observation.get == {"records": 5, "unreadable": 3}


def test_read_json_exports_assigns_ids_in_file_order_and_keeps_malformed_records(
    many_partitions, tmp_path
):
    many_partitions.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = [f'{{"kenteken":"{999 - n}"}}' for n in range(60)]
    files = {
        "fuel/1.json": json.dumps([B, A], indent=1).encode(),
        "fuel/2.json": b'[{"kent',
        "fuel/notes.txt": b"not a record",
        "vehicles/1.jsonl": "\n".join([*lines, "", '{"kent']).encode(),
        "vehicles/2.jsonl.gz": gzip.compress(b"{}\r\n"),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)

    expected = [
        ("fuel", text) for text in ('{"kenteken":"B"}', '{"kenteken":"A"}', '[{"kent')
    ]
    expected += [("vehicles", text) for text in (*lines, '{"kent', "{}")]
    assert collect_sorted_rows(
        read_json_exports(many_partitions, str(tmp_path), day(1))
    ) == [
        (record_id, dataset, day(1), text)
        for record_id, (dataset, text) in enumerate(expected, 1)
    ]


def test_unpack_pages_uses_latest_usable_response_and_merges_schemas(spark, tmp_path):
    pages = [
        make_page(1, 0, [C, C]),
        make_page(1, 0, [A | {"lengte": "400"}, B]),
        make_page(1, 0, [C], status=503),
        make_page(1, 2, [B | {"breedte": 170}]),
        make_page(2, 0, [C], dataset="fuel"),
        make_page(3, 0, [A, None], dataset="body"),
    ]
    unpack_pages(make_dataframe(spark, "source_pages", pages), str(tmp_path))
    vehicles_df = Table(spark, f"{tmp_path}/vehicles").read()
    assert collect_sorted_rows(
        vehicles_df, "record_position", "kenteken", "lengte", "breedte"
    ) == [
        (0, "A", "400", None),
        (1, "B", None, None),
        (2, "B", None, "170"),
    ]
    assert "lengte" not in Table(spark, f"{tmp_path}/fuel").read().columns
    assert not Table(spark, f"{tmp_path}/body").exists()


def test_complete_request_requires_contiguous_pages_and_partial_last_page(spark):
    requests = {
        "ends short": [(0, [A, B]), (2, [C])],
        "ends empty": [(0, [A, B]), (2, [])],
        "only an empty page": [(0, [])],
        "given up": [(0, [A, B])],
        "no start": [(2, [C])],
        "gap": [(0, [A, B]), (4, [C])],
        "overlap": [(0, [A, B]), (1, [C])],
        "goes on after a short page": [(0, [A]), (1, [B, C]), (3, [])],
        "nothing usable": [(0, "[")],
    }
    pages = [
        make_page(n, *response)
        for n, responses in enumerate(requests.values())
        for response in responses
    ]
    complete_ids = collect_sorted_rows(
        pagination_audit(make_dataframe(spark, "source_pages", pages)).filter(
            "complete"
        ),
        "request_id",
    )
    assert [list(requests)[n] for (n,) in complete_ids] == [
        "ends short",
        "ends empty",
        "only an empty page",
    ]


def test_fetch_plan_retries_only_transient_failures_with_exponential_backoff(spark):
    pages = [
        *(make_page(1, 0, None, status=503), make_page(1, 0, [A])),
        *(make_page(2, 0, [A, B]), make_page(2, 2, None, status=429) | {"attempt": 3}),
        make_page(3, 0, "[{") | {"attempt": 6},
        make_page(4, 0, None, status=500) | {"attempt": 7},
        make_page(5, 0, None, status=404),
        make_page(6, 2, [A, B]),
    ]
    plan_df = build_fetch_plan(
        make_dataframe(spark, "source_pages", pages), max_attempts=7
    )
    assert collect_sorted_rows(
        plan_df, "request_id", "page_offset", "action", "not_before"
    ) == [
        (2, 2, "retry", day(1) + timedelta(seconds=8)),
        (3, 0, "retry", day(1) + timedelta(seconds=60)),
        (4, 0, "give_up", None),
        (5, 0, "refused", None),
        (6, 0, "fetch", None),
        (6, 4, "fetch", None),
    ]
