"""Raking (iterative proportional fitting): weight a sample to match two sets of known marginal totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.storage.scratch import materialize


def rake(
    cells_df: DataFrame,
    first_col: str,
    second_col: str,
    sample_col: str,
    population_col: str,
    iterations: int,
) -> DataFrame:
    """Add a `sample_weight` to each cell. Each iteration fits the totals of `first_col`, then `second_col`.

    A weight is the product of one factor per `first_col` value and one per `second_col` value, and the second
    factors can be derived from the first. The cells are therefore materialized once as a small array per
    `second_col` value, each iteration is a single aggregation over those arrays, and only the first factors
    are carried between iterations.

    `first_col` must have low cardinality (e.g. years); `second_col` may have any cardinality.
    """
    grouped_df = materialize(
        cells_df.groupBy(second_col).agg(
            F.sort_array(F.collect_list(F.struct(*cells_df.columns))).alias("_cells"),
            F.sum(population_col).alias("_population"),
        )
    )

    def with_second_factor(first_factors: Column) -> DataFrame:
        weighted_total = F.aggregate(
            "_cells",
            F.lit(0.0),
            lambda acc, cell: acc + first_factors[cell[first_col]] * cell[sample_col],
        )
        return grouped_df.withColumn(
            "_second", F.col("_population") / weighted_total
        ).select("_second", F.inline("_cells"))

    first_factor = F.lit(1.0)
    scaled_df = grouped_df.select(F.lit(1.0).alias("_second"), F.inline("_cells"))
    for _ in range(iterations):
        factor_rows = (
            scaled_df.groupBy(first_col)
            .agg(F.sum(population_col) / F.sum(F.col("_second") * F.col(sample_col)))
            .collect()
        )
        if not factor_rows:
            break
        first_factors = F.create_map(
            *(F.lit(value) for row in factor_rows for value in row)
        )
        first_factor = first_factors[F.col(first_col)]
        scaled_df = with_second_factor(first_factors)
    return scaled_df.select(
        *cells_df.columns, (first_factor * F.col("_second")).alias("sample_weight")
    )
