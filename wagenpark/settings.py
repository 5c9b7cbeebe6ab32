"""Shared job defaults. Transformations take time as an argument and never read the system clock."""

from datetime import UTC, datetime

# Default as-of timestamp for the named queries, fixed so that their results are reproducible.
REPORTING_TIME = datetime(2026, 7, 1, tzinfo=UTC)
REPORTING_DATE = REPORTING_TIME.date()

# Earliest vehicle admission year included in extracts, and the first year of the yearly reports.
FIRST_YEAR = 2010
