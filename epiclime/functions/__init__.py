"""Column expressions shared by every job: lenient parsing, flags, rates and bands.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it stays inside whole-stage code generation and behaves the same
with ANSI mode on or off.
"""

from epiclime.functions.expressions import (
    BAND_LABELS,
    band_label,
    flag_equals,
    parse_lenient_date,
    percent_decimal,
    percent_double,
    read_number,
    safe_correlation,
    trimmed_or_null,
)

__all__ = [
    "BAND_LABELS",
    "band_label",
    "flag_equals",
    "parse_lenient_date",
    "percent_decimal",
    "percent_double",
    "read_number",
    "safe_correlation",
    "trimmed_or_null",
]
