"""Plan the batched requests a client uses to look up fuel and body records for an extract's vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.operators.ranking import with_rank

# Maximum number of plates that fit in one request's filter.
PLATES_PER_REQUEST = 400


def plan_lookup_requests(
    raw_vehicles: DataFrame, plates_per_request: int = PLATES_PER_REQUEST
) -> DataFrame:
    """Split each extract's distinct raw plates, sorted by code point, into batches numbered from 0.

    Null and empty plates cannot be looked up and are skipped. Fuel and body requests use the same batches.
    """
    if plates_per_request < 1:
        raise ValueError("a request holds at least one plate")
    plates = (
        raw_vehicles.filter("kenteken != ''")
        .select("_extracted_at", "kenteken")
        .distinct()
    )
    return (
        with_rank(plates, ["kenteken"], groups=["_extracted_at"])
        .groupBy(
            "_extracted_at",
            F.expr(f"(rank - 1) DIV {plates_per_request}").alias("batch_number"),
        )
        .agg(
            F.count("*").cast("int").alias("plate_count"),
            F.sort_array(F.collect_list("kenteken")).alias("plates"),
        )
    )
