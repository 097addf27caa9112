"""Lenient parsers for the text that raw exports hold.

Every parser is a ``Column -> Column`` built from Spark SQL functions, so it
runs inside whole-stage code generation; text that does not parse becomes
null (or zero where the cleaning rules say so) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.columns import col_of

# Tokens a CSV reader takes as a missing value rather than text.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>")

# Accepted time layouts: an ISO instant with a literal Z, or a bare date.
_INSTANT_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
# A plain decimal number, as money text is written (sign and point allowed).
_DECIMAL_RE = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# A finite number as a lenient reader accepts it: sign, decimals, exponent.
_NUMBER_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_WHOLE_RE = r"^[+-]?\d+$"
# Leading or trailing white space of any kind, tabs and Unicode spaces included.
_EDGE_SPACE_RE = r"(?U)^\s+|\s+$"

MONEY_TYPE = "decimal(15,2)"


def _ref(c: str) -> str:
    """SQL reference to a column given by name."""
    if not isinstance(c, str):
        raise TypeError("the text parsers take a column name")
    return "`" + c.replace("`", "``") + "`"


def strip_space_sql(x: str) -> str:
    return f"regexp_replace({x}, r'{_EDGE_SPACE_RE}', '')"


def parse_time_sql(x: str) -> str:
    return (f"CASE WHEN {x} RLIKE r'{_INSTANT_RE}' THEN try_to_timestamp({x}, r\"yyyy-MM-dd'T'HH:mm:ss'Z'\") "
            f"WHEN {x} RLIKE r'{_DATE_RE}' THEN try_to_timestamp({x}, 'yyyy-MM-dd') END")


def parse_money_sql(x: str) -> str:
    return f"CASE WHEN trim({x}) RLIKE r'{_DECIMAL_RE}' THEN try_cast(trim({x}) AS {MONEY_TYPE}) END"


def half_even_sql(x: str, places: int) -> str:
    scale = float(10**places)
    # Adding 0.0 turns a rounded -0.0 into 0.0.
    return f"(rint(({x}) * {scale}) / {scale} + 0.0)"


def lenient_amount_sql(x: str) -> str:
    t = strip_space_sql(x)
    value = f"CASE WHEN {t} RLIKE r'{_NUMBER_RE}' THEN try_cast({t} AS double) END"
    return f"coalesce(try_cast({half_even_sql(value, 2)} AS {MONEY_TYPE}), CAST(0 AS {MONEY_TYPE}))"


def strip_space(c) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.expr(strip_space_sql(_ref(c)))


def trim_blanks(c) -> Column:
    """Remove leading and trailing blanks (spaces only), as ``str.strip(' ')``."""
    return F.trim(col_of(c))


def parse_time(c) -> Column:
    """Read ``YYYY-MM-DDTHH:MM:SSZ`` or ``YYYY-MM-DD`` (midnight) as a UTC timestamp.

    Empty, other or impossible text (``1984-02-30``, ``2020-06-31T10:00:00Z``)
    gives null.  The session time zone must be UTC (see ``ensure_utc``).
    """
    return F.expr(parse_time_sql(_ref(c)))


def parse_date(c) -> Column:
    """Parse as ``parse_time`` and keep the UTC calendar date."""
    return F.expr(f"to_date({parse_time_sql(_ref(c))})")


def time_text_state(c) -> Column:
    """Classify time text as ``missing`` (null or empty), ``parsed`` or ``unparseable``."""
    x = _ref(c)
    return F.expr(f"CASE WHEN {x} IS NULL OR {x} = '' THEN 'missing' "
                  f"WHEN ({parse_time_sql(x)}) IS NOT NULL THEN 'parsed' ELSE 'unparseable' END")


def parse_money(c) -> Column:
    """Money text (a trimmed plain decimal number) as ``decimal(15,2)``; other text null."""
    return F.expr(parse_money_sql(_ref(c)))


def is_decimal_text(c) -> Column:
    """Whether the text is a number as money is written, however large."""
    return F.expr(f"trim({_ref(c)}) RLIKE r'{_DECIMAL_RE}'")


def parse_double(c) -> Column:
    """A trimmed finite number as a double; other text (NaN and infinities too) null."""
    x = _ref(c)
    return F.expr(f"CASE WHEN trim({x}) RLIKE r'{_NUMBER_RE}' "
                  f"AND abs(try_cast(trim({x}) AS double)) < double('Infinity') THEN try_cast(trim({x}) AS double) END")


def parse_whole_number(c) -> Column:
    """A trimmed whole number as a ``bigint``; other text null."""
    x = _ref(c)
    return F.expr(f"CASE WHEN trim({x}) RLIKE r'{_WHOLE_RE}' THEN try_cast(trim({x}) AS bigint) END")


def half_even(x: Column, places: int) -> Column:
    """Round half to even on the scaled double: ``rint(x * 10**n) / 10**n``.

    This is the cleaning stage's rounding, so 0.125 gives 0.12 and 1.015
    (stored just below) gives 1.01.
    """
    scale = float(10**places)
    # Adding 0.0 turns a rounded -0.0 into 0.0.
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def amount_text_state(c) -> Column:
    """Classify amount text as ``missing``, ``readable`` or ``unreadable``."""
    x = _ref(c)
    t = strip_space_sql(x)
    return F.expr(f"CASE WHEN {x} IS NULL OR {x} = '' THEN 'missing' "
                  f"WHEN {t} RLIKE r'{_NUMBER_RE}' AND abs(try_cast({t} AS double)) < double('Infinity') THEN 'readable' "
                  f"ELSE 'unreadable' END")


def parse_lenient_amount(c) -> Column:
    """Ledger amount text as ``decimal(15,2)``, treating bad or missing text as zero.

    Trimmed text that reads as a finite number (ASCII digits; sign, decimals
    and exponent allowed; no thousands separators) is rounded half to even at
    two places; null, empty, unreadable, NaN or infinite text gives 0.00, and
    so does a value too large for the money type.
    """
    return F.expr(lenient_amount_sql(_ref(c)))


def normalize_code(c) -> Column:
    """Trim white space (tabs included) and upper-case; null stays null."""
    return F.expr(f"upper({strip_space_sql(_ref(c))})")


def strip_qualifier(c) -> Column:
    """Drop one final parenthesized group (holding no ``)``) that ends the text.

    The white space before the group goes too, then the result is trimmed:
    ``a (b) (c)`` gives ``a (b)``, ``a (b) `` gives ``a (b)`` and
    ``a (b (c))`` is unchanged.
    """
    inner = f"regexp_replace({_ref(c)}, r'(?U)\\s*\\([^)]*\\)\\z', '')"
    return F.expr(strip_space_sql(inner))


def is_missing_cell(c) -> Column:
    """True when a raw cell is null or one of the reader's missing-value tokens."""
    c = col_of(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)
