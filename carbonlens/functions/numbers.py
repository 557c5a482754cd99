"""Column expressions that read numbers from text and format measures.

All are built-in Spark expressions, so they run inside whole-stage code
generation.  Text is validated with a regular expression before casting:
Spark's own cast accepts forms such as ``NaN``, ``Infinity`` or a trailing
``d`` that a plain decimal reader would reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carbonlens.functions.text import WHITESPACE, strip_ws

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def decimal_number(text: Column) -> Column:
    """The text read as a decimal number; null when it is not one.

    Leading and trailing white space is ignored.  ``NaN``, infinities and any
    other text give null.  Only text that is not a number as it stands is
    trimmed, since trimming takes longer than reading the number.
    """
    trimmed = strip_ws(text)
    value = (F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
             .when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double")))
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(None)).otherwise(value)


def integer_number(text: Column) -> Column:
    """The text read as a 64-bit integer; null when it is not one."""
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def coerce_number(text: Column, zero_fill: bool = False) -> Column:
    """Numeric text as a double; unparsable, NaN or infinite text is null, or 0."""
    value = decimal_number(text)
    return F.coalesce(value, F.lit(0.0)) if zero_fill else value


def dash_to_int(text: Column) -> Column:
    """Metres as whole numbers: ``-`` is 0, a number is truncated toward zero, one beyond 64 bits is null."""
    return F.when(text == "-", F.lit(0).cast("bigint")).otherwise(
        decimal_number(text).try_cast("bigint"))


def parse_spaced_number(text: Column, context: Column | None = None) -> Column:
    """Parse numbers written with space-grouped thousands, such as ``71 260 000``.

    All white space, inner spaces included, is removed first.  Null or blank
    text stays null.  Any other text that does not parse fails the job; the
    error message carries ``context`` so the bad cell can be found.
    """
    compact = F.regexp_replace(text, WHITESPACE + "+", "")
    parsed = F.when(compact.rlike(DECIMAL_PATTERN), compact.try_cast("double"))
    where = context if context is not None else F.lit("")
    failure = F.raise_error(F.concat(
        F.lit("unparsable number '"), F.coalesce(text, F.lit("")), F.lit("' at "), where))
    return (
        F.when(compact.isNull() | (compact == ""), F.lit(None).cast("double"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(failure.cast("double"))
    )


def floor_at_zero(value: Column) -> Column:
    """``max(value, 0)``, keeping a missing value missing.

    ``greatest(NULL, 0)`` would be 0, hence the explicit null branch.
    """
    return F.when(value.isNull(), F.lit(None).cast("double")).when(
        value < 0, F.lit(0.0)).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, ties to even, in double arithmetic.

    ``rint(x * 10^d) / 10^d``: 2.675 gives 2.68, 2.665 gives 2.66 and 0.125
    gives 0.12, as NumPy's rounding does.  Spark's ``round`` rounds half up.
    """
    scale = float(10 ** decimals)
    return F.rint(value * F.lit(scale)) / F.lit(scale)
