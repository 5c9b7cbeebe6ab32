"""Clean and parse raw strings. Malformed values become null instead of failing the job.

Values are validated with regexes before casting. Spark's casts alone would also accept non-ASCII digits, control
characters and year zero, and each failed cast incurs the cost of an exception on the executor.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Only spaces and no-break spaces are trimmed. Tabs and line breaks are preserved.
_NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
_PADDING = f" {_NO_BREAK_SPACE}"

_YEAR = "(?!0000)[0-9]{4}"
# Matches any valid month and day, including 29 February. Leap year validation is left to the cast.
_MONTH_AND_DAY = "(?!023|0[469]31|1131)(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"
_COMPACT_DATE = rf"^[{_PADDING}]*+{_YEAR}{_MONTH_AND_DAY}[{_PADDING}]*+\z"
_ISO_DATE_PREFIX = rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"

_PLAIN_INTEGER = r"^[0-9]{1,9}\z"
_DIGITS = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_ZERO_WITH_EXPONENT = "[0.]++[eE]"
_NUMBER = (
    rf"^\s*+[+-]?(?!{_ZERO_WITH_EXPONENT}){_DIGITS}(?:[eE][+-]?0*[0-9]{{1,4}})?\s*+\z"
)
# Matches zero with any exponent, or a negative exponent so large that expanding it would stall the task.
_UNDERFLOW_NUMBER = rf"^\s*+[+-]?(?:(?={_ZERO_WITH_EXPONENT}){_DIGITS}[eE][+-]?|{_DIGITS}[eE]-)[0-9]++\s*+\z"


def strip_padding(text: Column) -> Column:
    """Trim spaces and no-break spaces. The common spaces-only case uses `trim`, which is several times cheaper."""
    return F.when(
        text.contains(_NO_BREAK_SPACE), F.btrim(text, F.lit(_PADDING))
    ).otherwise(F.trim(text))


def clean_text(text: Column) -> Column:
    """Strip padding and convert empty strings to null."""
    return F.nullif(strip_padding(text), F.lit(""))


def upper_text(text: Column) -> Column:
    """Clean the text and convert it to upper case."""
    return F.upper(clean_text(text))


def lower_text(text: Column) -> Column:
    """Clean the text and convert it to lower case."""
    return F.lower(clean_text(text))


def sentence_text(text: Column) -> Column:
    """Clean the text and convert it to sentence case: 'Bio Methanol' becomes 'Bio methanol'."""
    first_char = F.substring(clean_text(text), 1, 1)
    rest = F.substr(strip_padding(text), F.lit(2))
    return F.concat(F.upper(first_char), F.lower(rest))


def parse_date(text: Column) -> Column:
    """Parse a YYYYMMDD date, ignoring padding. Requires exactly eight digits forming a valid date from year 1 on."""
    dash = F.lit("-")
    iso_date = F.overlay(F.overlay(strip_padding(text), dash, 7, 0), dash, 5, 0)
    return F.when(text.rlike(_COMPACT_DATE), iso_date).try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse the YYYY-MM-DD prefix of an ISO timestamp as a date."""
    return F.when(text.rlike(_ISO_DATE_PREFIX), F.substring(text, 1, 10)).try_cast(
        "date"
    )


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a number with an optional sign, decimal point and exponent, rounding half away from zero."""
    numeric_text = F.when(text.rlike(_NUMBER), text).when(
        text.rlike(_UNDERFLOW_NUMBER), "0"
    )
    return numeric_text.try_cast(DecimalType(precision, scale))


def parse_integer(text: Column) -> Column:
    """Parse a number as a 32-bit integer: '12.5' becomes 13 and '1e3' becomes 1000. Return null on overflow."""
    rounded = parse_decimal(text, 10, 0).try_cast("int")
    return F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("int")).otherwise(rounded)
