"""Outcome counts and period means, the building blocks of every case/weather table.

Counts and means are grouped aggregates, so Spark runs them as a partial
(map-side) aggregation followed by a shuffle of one small row per group and
task.  A hot key, such as one region holding a third of the cases, is already
collapsed on the map side and never lands whole in one reducer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiclime.functions import flag_equals, percent_double


@dataclass(frozen=True)
class OutcomeRules:
    """What counts as a hit in the yearly outcome tables.

    The annual table treats ``High`` as severe and keeps every weather row in
    its means; the multi-year table treats ``Severe`` as severe and drops rows
    without a year or a reading first, so years with no reading vanish.
    """

    severe_value: str = "High"
    hospitalized_value: str = "Yes"
    icu_value: str = "Yes"
    drop_invalid_readings: bool = False


ANNUAL_RULES = OutcomeRules(severe_value="High", drop_invalid_readings=False)
MULTIYEAR_RULES = OutcomeRules(severe_value="Severe", drop_invalid_readings=True)

OUTCOME_COLUMNS = ("total_cases", "hospitalized_cases", "severe_cases", "icu_cases")


def outcome_aggregates(rules: OutcomeRules = ANNUAL_RULES,
                       names: tuple[str, str, str, str] = OUTCOME_COLUMNS) -> list[Column]:
    """Total, hospitalized, severe and ICU counts, in one pass.

    The total counts non-null patient IDs, repeats included; the three flag
    counts include rows whose ID is null.
    """
    total, hosp, severe, icu = names
    return [
        F.count("Patient_ID").alias(total),
        F.count(flag_equals("Hospitalized", rules.hospitalized_value)).alias(hosp),
        F.count(flag_equals("Severity", rules.severe_value)).alias(severe),
        F.count(flag_equals("ICU_Admission", rules.icu_value)).alias(icu),
    ]


def outcome_counts(dated: DataFrame, keys: list[str | Column],
                   rules: OutcomeRules = ANNUAL_RULES,
                   names: tuple[str, str, str, str] = OUTCOME_COLUMNS) -> DataFrame:
    """Outcome counts of dated case rows per group."""
    return dated.groupBy(*keys).agg(*outcome_aggregates(rules, names))


def mean_reading(readings: DataFrame, keys: list[str | Column], value: str = "tavg",
                 out: str = "avg_temp", drop_invalid: bool = False) -> DataFrame:
    """Mean of the non-null readings per group; NaN readings make the mean NaN.

    With ``drop_invalid`` rows with a null key or a null reading are dropped
    first, so a group without any reading disappears instead of holding null.
    """
    if drop_invalid:
        cond = F.col(value).isNotNull()
        for k in keys:
            cond = cond & (F.col(k) if isinstance(k, str) else k).isNotNull()
        readings = readings.where(cond)
    return readings.groupBy(*keys).agg(F.avg(value).alias(out))


def regional_rates(counts: DataFrame) -> DataFrame:
    """Hospitalization and ICU percentages of a regional count table."""
    return counts.withColumns(
        {
            "pct_hospitalized": percent_double("hospitalized", "total_cases"),
            "pct_icu": percent_double("icu", "total_cases"),
        }
    )


def regional_counts(dated: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Total, hospitalized and ICU counts (no severe count) per group."""
    return dated.groupBy(*keys).agg(
        F.count("Patient_ID").alias("total_cases"),
        F.count(flag_equals("Hospitalized", "Yes")).alias("hospitalized"),
        F.count(flag_equals("ICU_Admission", "Yes")).alias("icu"),
    )
