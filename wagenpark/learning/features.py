"""Feature expressions that tolerate missing values and outliers, and the train/holdout split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, HOLDOUT = "train", "holdout"

# Hold out 3/16 of the plates. The split depends only on the plate's MD5 hash, so it is stable across reruns.
_HOLDOUT_HASH_PREFIXES = ("0", "1", "2")

# Sizes are scaled relative to a typical car and clipped to a factor of about 20 in either direction.
_BASELINE_VALUES = {
    "kerb_weight_kg": 1300,
    "net_max_power_kw": 90,
    "engine_displacement_cc": 1500,
    "seat_count": 5,
}
_MAX_LOG_RATIO = 3.0


def row_role(has_label: Column, unlabelled_role: str) -> Column:
    """Return the `row_role` column: 'train' or 'holdout' for labelled vehicles, otherwise `unlabelled_role`."""
    is_holdout = F.substring(F.md5("licence_plate"), 1, 1).isin(*_HOLDOUT_HASH_PREFIXES)
    return (
        F.when(has_label & is_holdout, HOLDOUT)
        .when(has_label, TRAIN)
        .otherwise(unlabelled_role)
        .alias("row_role")
    )


def log_size(column: str) -> Column:
    """Return the log ratio of a size to its baseline, clipped to limit outliers; null unless the size is positive."""
    size = F.col(column)
    clipped = F.least(
        F.greatest(F.ln(size / _BASELINE_VALUES[column]), F.lit(-_MAX_LOG_RATIO)),
        F.lit(_MAX_LOG_RATIO),
    )
    return F.when(size > 0, clipped)


def token(name: str, value: Column) -> Column:
    """Encode an attribute as a `name=value` token; a null value gets its own token."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))
