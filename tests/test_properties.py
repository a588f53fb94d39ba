"""Property checks: parsers against a plain-Python statement of their rules,
and results that do not depend on row order or partition count."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import same_rows
from epiclime.functions import parse_lenient_date, read_number
from epiclime.plans.annual import yearly_outcomes
from epiclime.plans.regional import regional_outcomes
from epiclime.operators.outcomes import ANNUAL_RULES
from epiclime.sources.tables import read_cases, read_points, read_weather


def python_date(text):
    """The lenient date rule, written out in Python."""
    if text is None:
        return None
    m = re.fullmatch(r" *(\d{4})-(\d{1,2})-(\d{1,2})(\D.*)?", text, flags=re.S)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def python_number(text):
    """The strict number rule, written out in Python."""
    if text is None:
        return None
    if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text):
        return float(text)
    if text.strip().lower() in {"nan", "inf", "+inf", "-inf", "infinity", "+infinity",
                                "-infinity"}:
        return float(text.strip())
    return None


date_like = st.one_of(
    st.builds(lambda sp, y, m, d, tail: f"{' ' * sp}{y:04d}-{m}-{d}{tail}",
              st.integers(0, 2), st.integers(1, 2999), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", " 00:00:00", "T10:00", "x", "1", "/", "\n"])),
    st.text(alphabet="0123456789-/: T", max_size=14),
    st.none(),
)

number_like = st.one_of(
    st.builds(lambda a, b: f"{a}{b}", st.sampled_from(["", " ", "-", "+"]),
              st.sampled_from(["1.5", "10", ".5", "5.", "1e3", "2,5", "NaN", "n/a", "1.5d",
                               "Infinity", "1_000", "", "0x1A", "--1"])),
    st.text(alphabet="0123456789.,eE+- na", max_size=8),
    st.none(),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(date_like, min_size=1, max_size=40))
def test_date_parse_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_lenient_date("t")).collect()]
    assert got == [python_date(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(number_like, min_size=1, max_size=40))
def test_number_read_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(read_number("t")).collect()]
    want = [python_number(t) for t in texts]
    for g, w in zip(got, want):
        assert (g is None and w is None) or (g != g and w != w) or g == w


def test_results_do_not_depend_on_partitioning(spark, odd):
    cases, weather = read_cases(spark, odd), read_weather(spark, odd)
    points = read_points(spark, odd)
    base_annual = [tuple(r) for r in yearly_outcomes(cases, weather, ANNUAL_RULES).collect()]
    base_regional = [tuple(r) for r in regional_outcomes(cases, weather, points).collect()]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in (1, 3, 13):
            spark.conf.set("spark.sql.shuffle.partitions", str(n))
            c = cases.repartition(n).sortWithinPartitions("landed_at", ascending=n % 2 == 0)
            w = weather.repartition(n)
            ok, why = same_rows([tuple(r) for r in yearly_outcomes(c, w, ANNUAL_RULES).collect()],
                                base_annual)
            assert ok, why
            ok, why = same_rows([tuple(r) for r in regional_outcomes(c, w, points).collect()],
                                base_regional)
            assert ok, why
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
