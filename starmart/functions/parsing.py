"""Parse timestamps and numbers from a named string column. Invalid values become null.

Spark's casts are both too lenient (``2023-1-5``, zone suffixes, ``NaN``, non-ASCII digits) and
too strict (``12.0`` as an integer), so every cast is guarded by a regex. The expressions are
kept short because the JVM does not JIT-compile a generated method larger than 8,000 bytes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, when

MONEY_TYPE = "decimal(18,2)"

_TIMESTAMP_PATTERN = r"^ *(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)? *\z"

_SIGN_PATTERN = r"^ *[+-]?"
_MANTISSA_PATTERN = r"(?:\d++\.?\d*+|\.\d++)"
# A longer exponent means zero or overflow, and a cast would expand it digit by digit.
_EXPONENT_PATTERN = r"(?:[eE][+-]?0*\d{1,5})? *\z"
_NUMBER_PATTERN = _SIGN_PATTERN + _MANTISSA_PATTERN + _EXPONENT_PATTERN
_ZERO_PATTERN = _SIGN_PATTERN + r"(?:0++\.?0*+|\.0++)(?:[eE][+-]?\d++)? *\z"
_UNDERFLOW_PATTERN = _SIGN_PATTERN + _MANTISSA_PATTERN + r"[eE]-0*+\d{6,} *\z"
_MAX_19_DIGITS_PATTERN = (
    _SIGN_PATTERN
    + r"(?=[0.]*+[1-9](?:\.?\d){0,18}[0.]*+(?!\d))"
    + _MANTISSA_PATTERN
    + _EXPONENT_PATTERN
)
_UNSIGNED_INTEGER_PATTERN = r"^\d{1,18}\z"


def quoted(column: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + column.replace("`", "``") + "`"


def cast_matching(column: str, pattern: str, data_type: str) -> Column:
    """Cast values matching ``pattern`` to ``data_type``; null on a mismatch or failed cast."""
    quoted_col = quoted(column)
    return expr(
        f"CASE WHEN {quoted_col} RLIKE r'{pattern}' THEN try_cast({quoted_col} AS {data_type}) END"
    )


def read_time(column: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (also ``T``-separated or date-only) as ``timestamp_ntz``."""
    return cast_matching(column, _TIMESTAMP_PATTERN, "timestamp_ntz")


def read_whole(column: str) -> Column:
    """Parse an integer as bigint, accepting ``01310``, ``12.0`` and ``1e3`` but not ``12.5``.

    A bigint has at most 19 significant digits, so a scale of 19 detects any fractional part of a
    candidate value, unless the value is so small that it rounds to zero.
    """
    quoted_col = quoted(column)
    decimal_expr = f"try_cast({quoted_col} AS decimal(38,19))"
    return expr(f"""CASE
            WHEN {quoted_col} RLIKE r'{_UNSIGNED_INTEGER_PATTERN}' THEN cast({quoted_col} AS bigint)
            WHEN {quoted_col} RLIKE r'{_MAX_19_DIGITS_PATTERN}' THEN
                CASE WHEN {decimal_expr} % 1 = 0 AND {decimal_expr} <> 0 THEN try_cast({decimal_expr} AS bigint) END
            WHEN {quoted_col} RLIKE r'{_ZERO_PATTERN}' THEN 0
        END""")


def read_money(column: str) -> Column:
    """Parse a monetary amount, rounding half away from zero to two decimal places."""
    return _parse_numeric(column, MONEY_TYPE)


def read_double(column: str) -> Column:
    """Parse a finite floating-point number."""
    return finite_or_null(_parse_numeric(column, "double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def _parse_numeric(column: str, data_type: str) -> Column:
    zero_fallback = expr(
        f"CASE WHEN {quoted(column)} RLIKE r'{_ZERO_PATTERN}|{_UNDERFLOW_PATTERN}' THEN 0 END"
    )
    return coalesce(cast_matching(column, _NUMBER_PATTERN, data_type), zero_fallback)
