"""Scalar column expressions.

The raw zone stores every field as text, so each job reads dates, numbers and
flags through the helpers below.  They never throw on bad input: a value that
does not read cleanly becomes null, which is what the downstream counts and
means expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date is accepted when the text is: optional leading spaces, then
# year-month-day with 4, 1-2 and 1-2 digits, then either the end of the text
# or a non-digit followed by anything (a time, a comment).  The calendar check
# (no 30 February) is left to the date cast.
LENIENT_DATE_PATTERN = r"(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$"

# Band labels of the yearly mean temperature, coldest first, and the two
# edges (in degrees Celsius) that separate them.
BAND_LABELS = ("Frio (<8°C)", "Moderado (8-16°C)", "Calido (>16°C)")
BAND_EDGES = (8.0, 16.0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_lenient_date(c: str | Column) -> Column:
    """Text to ``DateType`` under the lenient rule; anything else is null.

    ``2022-6-1``, `` 2022-06-21`` and ``2022-06-21 00:00:00`` parse;
    ``2022-02-30``, ``21/06/2022``, ``2022-06`` and empty text do not.
    """
    # regexp_extract gives "" when the pattern does not match, and "" casts
    # to null, so a non-match and a bad calendar day both end up null.
    core = F.regexp_extract(_col(c), LENIENT_DATE_PATTERN, 1)
    return _try_cast(core, "date")


def _try_cast(c: Column, type_name: str) -> Column:
    # Column.try_cast gives null instead of an error under ANSI mode.
    return c.try_cast(type_name)


# A plain decimal number, optionally signed, with an optional exponent and
# optional surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Non-finite spellings that also read as numbers.
NON_FINITE_WORDS = ("nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")


def read_number(c: str | Column) -> Column:
    """Text to double when the whole text is a number; ``NaN`` stays NaN.

    Other text, such as ``n/a``, a decimal comma (``1,5``) or a type suffix
    (``1.5d``, which a plain cast would accept), becomes null.
    """
    x = _col(c)
    is_number = x.rlike(NUMBER_PATTERN) | F.lower(F.trim(x)).isin(*NON_FINITE_WORDS)
    return F.when(is_number, _try_cast(x, "double"))


def flag_equals(c: str | Column, value: str) -> Column:
    """Exact, case-sensitive match.  True on a hit, null otherwise.

    Meant for ``count_if``-style counting with ``F.count``: other spellings
    (``yes``, `` Yes``) and nulls never count.
    """
    return F.when(_col(c) == F.lit(value), F.lit(True))


def trimmed_or_null(c: str | Column) -> Column:
    """Text with edge spaces removed; null when nothing is left."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def percent_double(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator * 100`` in double arithmetic, rounded to 2 places.

    A zero denominator gives null.  ``F.round`` rounds half away from zero on
    the shortest decimal form of the value, so 1.005 gives 1.01.
    """
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return F.round(ratio * F.lit(100.0), 2)


def exact_percent(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator * 100 / denominator`` computed exactly in decimal, unrounded."""
    return F.try_divide(_col(numerator) * F.expr("100.0BD"), _col(denominator))


def percent_decimal(numerator: str | Column, denominator: str | Column) -> Column:
    """Exact decimal percentage rounded half up to 2 places (23 of 160 is 14.38)."""
    return F.round(exact_percent(numerator, denominator), 2)


def band_label(c: str | Column, null_label: str | None = None) -> Column:
    """Temperature band of a yearly mean.

    Below 8 is cold, from 8 to below 16 moderate, and everything else warm:
    16 and above, NaN and, unless ``null_label`` is given, null.
    """
    x = _col(c)
    cold, moderate, warm = BAND_LABELS
    low, high = BAND_EDGES
    label = (
        F.when(x < F.lit(low), F.lit(cold))
        .when((x >= F.lit(low)) & (x < F.lit(high)), F.lit(moderate))
        .otherwise(F.lit(warm))
    )
    if null_label is not None:
        label = F.when(x.isNull(), F.lit(null_label)).otherwise(label)
    return label


def safe_correlation(y: str | Column, x: str | Column) -> Column:
    """Pearson r as an aggregate that never throws.

    Pairs with a null on either side are skipped.  Fewer than two pairs or a
    constant side give null; a NaN input gives NaN.  Spark's ``corr`` raises
    on a zero variance under ANSI mode, so the ratio is formed with
    ``try_divide`` over the regression sums instead.
    """
    yc, xc = _col(y), _col(x)
    sxy = F.regr_sxy(yc, xc)
    denom = F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc))
    return F.try_divide(sxy, denom)
