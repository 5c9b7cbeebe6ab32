"""Random synthetic vehicle registry data with many late, duplicate, malformed and missing rows, and one hot key."""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.support.rows import day, make_page, make_raw_row, make_record
from wagenpark.sources.schemas import DATASETS, RAW_FIELDS

HOT_PLATE = "0000000"
PLATES = [None, "", " P1", "p1", "É1", *(f"P{n}" for n in range(60))]

# Day 91 is 1 April. Day 60 has only null plates, day 70 has no rows, and day 100 is missing from extract_runs.
VEHICLE_DAYS = (5, 20, 32, 50, 91, 100, 152, 170, 178)
SATELLITE_DAYS = (2, 5, 20, 40, 91, 152, 175, 180)
IS_FULL_BY_EXTRACT_DAY = {
    5: True,
    20: False,
    32: True,
    50: False,
    60: True,
    70: True,
    91: False,
    152: True,
    170: False,
    178: False,
}

_BAD_DATES = [
    None,
    "",
    " ",
    "00000000",
    "20250230",
    "2025115",
    "2024-03-09",
    "20240309\t",
    "18991231",
    "21010101",
]
_DATES = [
    "20091231",
    "20100101",
    "20200101",
    "20200301",
    " 20200302\xa0",
    "20210615",
    "20240229",
    "20260701",
]
_NUMBERS = [
    None,
    "",
    "0",
    "1",
    "2",
    " 5 ",
    "12.5",
    "-4.5",
    "1e3",
    "+4",
    "37,50",
    "NaN",
    "\xa07",
    "1.005",
    "9" * 12,
]
_TEXT = [
    None,
    "",
    " \xa0",
    "Coupé",
    " coupé ",
    "MPV\t",
    "a'b\\c",
    "two\nlines",
    "😀" * 50,
]
_FUELS = [
    "Benzine",
    " BENZINE\xa0",
    "Diesel",
    "LPG",
    "Waterstof",
    "Bio Methanol",
    "Benzine\t",
    "  ",
    None,
]
_VALUES = {
    "voertuigsoort": ["Personenauto"] * 8 + ["Personenauto ", "Bus", None],
    "merk": [
        "ALFARA",
        " alfara",
        "ALFARO",
        "ALFAR",
        "Bëtix",
        "BËTIX ",
        "GAM",
        "",
        None,
    ],
    "datum_tenaamstelling": ["20260101"] * 9 + [" 20260101", "20260301", "", None],
    "vervaldatum_apk": ["20260701"] * 9 + ["20260301", "0", None],
    "export_indicator": ["Nee"] * 9 + ["NEE ", "Ja", None],
    "wam_verzekerd": ["Ja"] * 9 + ["Nee", "N.v.t.", ""],
    "catalogusprijs": ["9999.99", "10000", "20001", "35000.50", *_NUMBERS],
    "brandstof_omschrijving": ["Elektriciteit", "elektriciteit"] * 3 + _FUELS,
    **dict.fromkeys(
        ("brandstof_volgnummer", "carrosserie_volgnummer"),
        ["1", "1", "2", "01", "9", "10", "x", None],
    ),
}
_NUMERIC_WORDS = (
    "massa",
    "aantal",
    "cilinder",
    "co2",
    "vermogen",
    "actieradius",
    "snelheid",
)
_EXTRA_FIELDS = {
    "Kenteken": "other case",
    "row_id": "taken name",
    "odd name": "",
    "lengte": 412,
    "tweede_kleur": None,
    "assen": [1, {"a": True}],
    "datum_tenaamstelling_dt": "2026-01-01T00:00:00.000",
    "vervaldatum_apk_dt": "2026-02-30T00:00:00.000",
}
_BAD_PAYLOADS = [
    None,
    "",
    "null",
    "5",
    "[]",
    '[{"kenteken":"P1"}]',
    '{"kenteken":"P1"',
    "{}",
    "{} x",
    "{'a':1}",
]


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    national_figures = [
        (2010, 9, Decimal("0.50")),
        (2020, 9, Decimal("15.60")),
        (2021, 9, Decimal("15.60")),
        (2024, 9, None),
    ]
    return {
        "raw_vehicles": [
            *_generate_raw_rows(rng, "vehicles", VEHICLE_DAYS, 500),
            make_raw_row(None, 60),
        ],
        "raw_fuel": _generate_raw_rows(rng, "fuel", SATELLITE_DAYS, 500),
        "raw_body": _generate_raw_rows(rng, "body", SATELLITE_DAYS, 200),
        "source_records": [_generate_record(rng) for _ in range(600)],
        "source_pages": [
            page
            for request_id in range(60)
            for page in _generate_request_pages(rng, request_id)
        ],
        "followup_pages": [
            page
            for request_id in range(150)
            for page in _generate_request_pages(rng, request_id)
        ],
        "extract_caps": [
            (day(day_number), cap)
            for day_number, cap in zip(
                IS_FULL_BY_EXTRACT_DAY, (10, None, 10**6, 0), strict=False
            )
        ],
        "extract_runs": [
            (day(day_number), is_full)
            for day_number, is_full in IS_FULL_BY_EXTRACT_DAY.items()
        ],
        "national_figures": national_figures,
    }


def _fields(rng, dataset):
    def get_candidate_values(name):
        if name == "kenteken":
            return [HOT_PLATE] if rng.random() < 1 / 3 else [*PLATES, f"ONLY-{dataset}"]
        if name in _VALUES:
            return _VALUES[name]
        if "datum" in name:
            return _DATES * 4 + _BAD_DATES
        return _NUMBERS if any(word in name for word in _NUMERIC_WORDS) else _TEXT

    return {
        name: rng.choice(get_candidate_values(name)) for name in RAW_FIELDS[dataset]
    }


def _generate_raw_rows(rng, dataset, extract_days, num_rows):
    rows = [
        make_raw_row(None, rng.choice(extract_days)) | _fields(rng, dataset)
        for _ in range(num_rows)
    ]
    rows += rng.sample(rows, num_rows // 10)
    return rng.sample(rows, len(rows))


def _generate_source_fields(rng, dataset):
    fields = {
        name: value
        for name, value in _fields(rng, dataset).items()
        if value is not None
    }
    fields.pop("taxi_indicator", None)
    if dataset == "vehicles" and rng.random() < 0.3:
        fields["datum_tenaamstelling"] = "20260630"
    if rng.random() < 0.2:
        fields["kenteken"] = f"NEW{rng.randrange(10)}"
    return fields | {
        name: value
        for name, value in _EXTRA_FIELDS.items()
        if rng.random() < 0.02 * len(name)
    }


def _generate_record(rng):
    dataset = rng.choice(DATASETS)
    payload = (
        rng.choice(_BAD_PAYLOADS)
        if rng.random() < 0.1
        else _generate_source_fields(rng, dataset)
    )
    # Use compact JSON because the reference SQL does not preserve whitespace in nested values.
    payload = (
        json.dumps(payload, separators=(",", ":"))
        if isinstance(payload, dict)
        else payload
    )
    published_at = day(152) + timedelta(
        hours=12 * rng.randrange(40), microseconds=rng.choice([0, 0, -1, 1])
    )
    return make_record(
        dataset if rng.random() < 0.95 else "axles", payload, published_at
    )


def _generate_request_pages(rng, request_id):
    dataset, offset = rng.choice(DATASETS), 0
    for _ in range(rng.randint(1, 4)):
        records = [
            _generate_source_fields(rng, dataset)
            for _ in range(rng.choice([0, 1, 2, 2, 2, 3]))
        ]
        responses = [records] * 10 + [
            records[:1],
            [*records, None],
            json.dumps(records)[:-1],
            '{"error":true}',
            None,
        ]
        for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3])):
            status = rng.choice([200] * 9 + [404, 429, 503])
            yield make_page(
                request_id,
                offset,
                rng.choice(responses),
                status=status,
                dataset=dataset,
            )
        offset += len(records)
