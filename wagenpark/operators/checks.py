"""Declarative data quality checks. A table's checks run in one scan, or two if that avoids a shuffle."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.functions.measures import sum_or_zero
from wagenpark.storage.scratch import materialize

PASS, WARN, ERROR = "pass", "warn", "error"


class DataTestError(Exception):
    """Raised when data fails an error-severity check."""


@dataclass(frozen=True)
class Check:
    """A check that fails for each row, or each `group_by` group, where `fails()` is true.

    The condition is built lazily, so checks can be declared before a Spark session exists.
    """

    kind: str
    subject: str
    fails: Callable[[], Column]
    group_by: tuple[str, ...] = ()
    severity: str = ERROR

    def as_warning(self) -> "Check":
        """Return a copy with warning severity, whose failures are reported but non-blocking."""
        return replace(self, severity=WARN)

    def status(self, failure_count: int) -> str:
        """Return the check's status for a given failure count."""
        return self.severity if failure_count else PASS

    def failing_rows(self, rows: DataFrame) -> DataFrame:
        """Return the failing rows, or the failing groups with their `row_count`."""
        if not self.group_by:
            return rows.filter(self.fails())
        groups = rows.groupBy(*self.group_by).agg(
            F.count("*").alias("row_count"), self.fails().alias("_fails")
        )
        return groups.filter("_fails").drop("_fails")


class CheckCounts(NamedTuple):
    """A table's row count and the failure count for each of its checks."""

    row_count: int
    failures: dict[Check, int]


def not_null(column: str) -> Check:
    """Fail for each row where `column` is null."""
    return Check("not_null", column, lambda: F.isnull(column))


def unique(column: str, within: Sequence[str] = ()) -> Check:
    """Fail for each value duplicated in the table, or in a `within` group. Nulls pass."""
    return Check("unique", column, lambda: F.count(column) > 1, (*within, column))


def unique_combination(*columns: str) -> Check:
    """Fail for each duplicated combination of values, treating nulls as equal."""
    return Check(
        "unique_combination", "+".join(columns), lambda: F.count("*") > 1, columns
    )


def primary_key(column: str) -> tuple[Check, Check]:
    """Require a column to be unique and non-null."""
    return unique(column), not_null(column)


def accepted_values(column: str, values: Sequence[Any]) -> Check:
    """Fail for each distinct value not in `values`. Nulls pass."""
    return Check(
        "accepted_values",
        column,
        lambda: F.bool_or(~F.col(column).isin(*values)),
        (column,),
    )


def accepted_range(column: str, min_value: Any, max_value: Any) -> Check:
    """Fail for each row outside the inclusive bounds. Nulls pass."""
    return Check(
        "accepted_range", column, lambda: ~F.col(column).between(min_value, max_value)
    )


def share_total(column: str) -> Column:
    """Sum two-decimal percentages exactly, so floating-point error cannot push a total past a tolerance."""
    return sum_or_zero(F.col(column).cast("decimal(18, 2)"))


def share_sum(column: str, per: str, tolerance: float) -> Check:
    """Fail for each group whose percentages do not sum to 100 within `tolerance`."""
    return Check(
        "share_sum",
        column,
        lambda: F.abs(share_total(column) - 100) > tolerance,
        (per,),
    )


def run_checks(
    rows: DataFrame, checks: Sequence[Check], bucketed_by: str | None = None
) -> CheckCounts:
    """Return a table's row count and the failure count for each check.

    Each distinct grouping is one grouping set of a single aggregation. Row-level checks are counted in the
    first set at no extra cost. Grouping sets always shuffle, so checks that group by the `bucketed_by` column
    run separately from the other groupings.
    """
    shuffle_checks = [
        check
        for check in checks
        if check.group_by and bucketed_by not in check.group_by
    ]
    local_checks = [check for check in checks if check not in shuffle_checks]
    if shuffle_checks and any(check.group_by for check in local_checks):
        row_count, failure_counts = run_checks(rows, local_checks)
        failure_counts |= run_checks(rows, shuffle_checks).failures
        return CheckCounts(
            row_count, {check: failure_counts[check] for check in checks}
        )

    groupings = list(
        dict.fromkeys(frozenset(check.group_by) for check in checks if check.group_by)
    ) or [frozenset()]
    keys = sorted(frozenset.union(*groupings))
    use_grouping_sets = len(groupings) > 1
    grouped = (
        rows.groupingSets([sorted(grouping) for grouping in groupings], *keys)
        if use_grouping_sets
        else rows.groupBy(*keys)
    )

    def restrict_to_grouping(grouping: frozenset[str], count: Column) -> Column:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping
        )
        return (
            F.when(F.grouping_id() == grouping_id, count)
            if use_grouping_sets
            else count
        )

    def count_failures(check: Check) -> Column:
        if check.group_by:
            return restrict_to_grouping(
                frozenset(check.group_by), check.fails().cast("int")
            )
        return restrict_to_grouping(groupings[0], F.count_if(check.fails()))

    counts = [
        restrict_to_grouping(groupings[0], F.count("*")),
        *map(count_failures, checks),
    ]
    count_cols = [f"_count_{index}" for index in range(len(counts))]
    group_counts = grouped.agg(
        *(count.alias(name) for count, name in zip(counts, count_cols, strict=True))
    )
    row_count, *totals = group_counts.agg(*map(sum_or_zero, count_cols)).collect()[0]
    return CheckCounts(row_count, dict(zip(checks, totals, strict=True)))


def enforce(rows: DataFrame, checks: Sequence[Check]) -> None:
    """Raise `DataTestError` if any error-severity check fails."""
    failures = run_checks(rows, checks).failures
    errors = [
        f"{check.kind}({check.subject}): {n}"
        for check, n in failures.items()
        if check.status(n) == ERROR
    ]
    if errors:
        raise DataTestError(f"data tests failed: {', '.join(errors)}")


def enforce_audit(
    audit: DataFrame, passed_col: str, max_examples: int = 10
) -> DataFrame:
    """Materialize and return an audit, or raise `DataTestError` if `passed_col` is false in any row."""
    results = materialize(audit)
    if failures := results.filter(~F.col(passed_col)).take(max_examples):
        raise DataTestError(f"not {passed_col}: {[row.asDict() for row in failures]}")
    return results


def worst_status(statuses: Iterable[str]) -> str:
    """Return the most severe status, or `PASS` if there are none."""
    return max(statuses, key=(PASS, WARN, ERROR).index, default=PASS)
