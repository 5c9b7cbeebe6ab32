"""Build CASE WHEN expressions from rules that are only known at runtime."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the value of the first matching `(condition, value)` rule. Null conditions do not match."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def assign_tier(size: Column, thresholds: Mapping[str, int], otherwise: str) -> Column:
    """Return the name of the highest tier whose threshold `size` meets or exceeds."""
    tiers_desc = sorted(thresholds, key=thresholds.__getitem__, reverse=True)
    return first_match(
        ((size >= thresholds[name], name) for name in tiers_desc), otherwise
    )
