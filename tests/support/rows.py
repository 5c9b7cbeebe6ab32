"""Factories for test rows and small input tables."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagenpark.sources.schemas import SCHEMAS

_serial = count(1)


def day(day_number):
    """Return midnight UTC on the given day of 2026, where day 1 is 1 January."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=day_number - 1)


def make_raw_row(plate, on, **fields):
    """Build a raw row with an auto-incrementing row_id, unless overridden in `fields`."""
    return {
        "row_id": next(_serial),
        "kenteken": plate,
        "_extracted_at": day(on),
    } | fields


def vehicle(plate, on=1, first_registered="20200115", **fields):
    return make_raw_row(
        plate, on, datum_eerste_tenaamstelling_in_nederland=first_registered, **fields
    )


def fuel(plate, fuel_type, sequence="1", on=1, **fields):
    return make_raw_row(
        plate,
        on,
        brandstof_omschrijving=fuel_type,
        brandstof_volgnummer=sequence,
        **fields,
    )


def body(plate, body_type, sequence="1", on=1, **fields):
    return make_raw_row(
        plate,
        on,
        type_carrosserie_europese_omschrijving=body_type,
        carrosserie_volgnummer=sequence,
        **fields,
    )


def make_record(dataset, payload, at=None):
    """Build a source feed record. Dict payloads are serialized to JSON; others are passed through."""
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "record_id": next(_serial),
        "dataset": dataset,
        "published_at": at or day(1),
        "payload": payload_text,
    }


def make_car_record(plate, registered="20260101", at=None, **fields):
    """Build an in-scope vehicle record."""
    scope_fields = {
        "voertuigsoort": "Personenauto",
        "datum_eerste_toelating": "20200101",
    }
    return make_record(
        "vehicles",
        {"kenteken": plate, "datum_tenaamstelling": registered} | scope_fields | fields,
        at,
    )


def make_page(request_id, offset, response, limit=2, status=200, dataset="vehicles"):
    """Build a stored API response page. List responses are serialized to JSON; others are passed through."""
    return {
        "page_id": next(_serial),
        "request_id": request_id,
        "dataset": dataset,
        "page_offset": offset,
        "page_limit": limit,
        "attempt": 1,
        "http_status": status,
        "fetched_at": day(1),
        "response": json.dumps(response) if isinstance(response, list) else response,
    }


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir, **tables):
    """Append one Parquet file to each given table and return the data directory path."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"{next(_serial):08d}.parquet"
        )
    return str(data_dir)
