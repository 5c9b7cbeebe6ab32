"""Explicit schemas. The register omits null fields, so a schema inferred from a batch would lose columns."""

from collections.abc import Iterable

DATASETS = ("vehicles", "fuel", "body")

# The register's field names, in the column order of the raw tables.
VEHICLE_FIELDS = (
    "kenteken",
    "voertuigsoort",
    "merk",
    "handelsbenaming",
    "inrichting",
    "eerste_kleur",
    "datum_eerste_toelating",
    "datum_eerste_tenaamstelling_in_nederland",
    "datum_tenaamstelling",
    "vervaldatum_apk",
    "catalogusprijs",
    "massa_ledig_voertuig",
    "aantal_zitplaatsen",
    "aantal_cilinders",
    "cilinderinhoud",
    "export_indicator",
    "wam_verzekerd",
)
RAW_FIELDS = {
    "vehicles": (*VEHICLE_FIELDS, "aantal_deuren", "taxi_indicator"),
    "fuel": (
        "kenteken",
        "brandstof_volgnummer",
        "brandstof_omschrijving",
        "co2_uitstoot_gecombineerd",
        "co2_uitstoot_gewogen",
        "nettomaximumvermogen",
        "actieradius",
        "actieradius_extern_oplaadbaar",
        "opgegeven_maximum_snelheid",
        "emissiecode_omschrijving",
        "uitlaatemissieniveau",
        "klasse_hybride_elektrisch_voertuig",
    ),
    "body": (
        "kenteken",
        "carrosserie_volgnummer",
        "carrosserietype",
        "type_carrosserie_europese_omschrijving",
    ),
}

# An incremental load selects the vehicles whose registration date is after the latest one already ingested.
WATERMARK_FIELD = "datum_tenaamstelling"

# Satellite datasets have multiple rows per plate, distinguished by these sequence fields.
SEQUENCE_FIELDS = {"fuel": "brandstof_volgnummer", "body": "carrosserie_volgnummer"}
SATELLITES = tuple(SEQUENCE_FIELDS)

# Deduplication key: raw rows with the same values in these columns are duplicates.
ROW_IDENTITY = ("row_id", "_extracted_at")


def _raw_schema(fields: Iterable[str]) -> str:
    return ", ".join(
        [
            "row_id bigint",
            *(f"{name} string" for name in fields),
            "_extracted_at timestamp_ltz",
        ]
    )


_PAGES_SCHEMA = (
    "page_id bigint, request_id bigint, dataset string, page_offset int, page_limit int, "
    "attempt int, http_status int, fetched_at timestamp_ltz, response string"
)

SCHEMAS = {
    **{f"raw_{dataset}": _raw_schema(fields) for dataset, fields in RAW_FIELDS.items()},
    "source_records": "record_id bigint, dataset string, published_at timestamp_ltz, payload string",
    "source_pages": _PAGES_SCHEMA,
    "followup_pages": _PAGES_SCHEMA,
    "extract_runs": "extracted_at timestamp_ltz, is_full boolean",
    "extract_caps": "extracted_at timestamp_ltz, row_cap bigint",
    "national_figures": "registration_year bigint, new_cars bigint, published_bev_pct decimal(5, 2)",
}
