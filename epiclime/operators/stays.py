"""Hospital stays: intervals of days, counted without a row for each patient and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def new_days(stays: DataFrame, patient: list[str], first: str, last: str) -> DataFrame:
    """``patient..., first, last``: the days of each stay that no earlier stay of the patient covers.

    The results never overlap, so a patient counts once a day however often and
    however far stays repeat or overlap.  Stays that start on one day are reduced
    to the longest before the shuffle, which leaves one row per patient and day
    at most.
    """
    longest = stays.groupBy(*patient, first).agg(F.max(last).alias(last))
    earlier = Window.partitionBy(*patient).orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    covered = F.date_add(F.max(last).over(earlier), 1)
    # greatest() skips the null that the first stay of a patient has for earlier ones.
    return longest.withColumn(first, F.greatest(first, covered)).where(F.col(first) <= F.col(last))


def daily_counts(intervals: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
    """``date, keys..., present``: how many intervals cover each day, for days with any.

    Arrivals and departures are summed up per day and then added up along the
    calendar; a count holds until the next day with a change.
    """
    changes = intervals.select(*keys, F.inline(F.array(
        F.struct(F.col(first).alias("date"), F.lit(1).alias("change")),
        F.struct(F.date_add(last, 1).alias("date"), F.lit(-1).alias("change")))))
    days = changes.groupBy(*keys, "date").agg(F.sum("change").alias("change"))
    calendar = Window.partitionBy(*keys).orderBy("date")
    held = days.select(*keys, "date", F.sum("change").over(calendar).alias("present"),
                       F.date_sub(F.lead("date").over(calendar), 1).alias("until")).where("present > 0")
    return held.select(F.explode(F.sequence("date", "until")).alias("date"), *keys, "present")


def grouped_percentiles(lengths: DataFrame, keys: list[str], value: str, shares: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact percentiles from counted values: per ``keys`` the smallest ``value`` that enough rows don't exceed.

    ``lengths`` has one row per key and value with its number of rows, ``n``;
    ``shares`` names each percentile and gives its share as a fraction, such as
    ``(9, 10)``.  Null values are left out.
    """
    counted = lengths.where(F.col(value).isNotNull())
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy(value))
    total = F.sum("n").over(Window.partitionBy(*keys))
    ranked = counted.select(*keys, value, upto.alias("upto"), total.alias("total"))
    return ranked.groupBy(*keys).agg(*[
        F.min(F.when(F.col("upto") * below >= F.col("total") * above, F.col(value))).alias(name)
        for name, (above, below) in shares.items()])
