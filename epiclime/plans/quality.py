"""Data-quality censuses of the raw inputs.

These jobs explain what the cleaning rules do to the raw text: which values
parse, which flags count, how complete each file and weather point is.  Each
is one grouped aggregate over the raw table; the groups are values, files or
points, and partial aggregation keeps hot groups from landing whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiclime.functions import parse_lenient_date, read_number
from epiclime.operators.cleaning import (
    SEVERITY_LEVELS,
    dated_cases,
    dated_readings,
    patient_key,
    region_key,
    with_reading_date,
)
from epiclime.sources.tables import read_cases, read_weather


def approx_patients_by_year(cases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients (trimmed, non-blank IDs) per infection year."""
    dated = dated_cases(cases.select("Patient_ID", "Date_of_Infection"))
    keyed = dated.select("year", patient_key().alias("pid")).where(F.col("pid").isNotNull())
    return keyed.groupBy("year").agg(
        F.approx_count_distinct("pid", rsd).alias("distinct_patients"))


def approx_distinct_patients_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct patients per infection year (within 5%)."""
    return approx_patients_by_year(read_cases(spark, tables_dir))


def approx_quantiles_by_year(weather: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of valid ``tavg`` per year.

    ``percentile_approx`` keeps a mergeable sketch per group whose rank error
    is at most ``n / accuracy``.
    """
    valid = dated_readings(weather.select("date", "tavg")).where(
        F.col("tavg").isNotNull() & ~F.isnan("tavg"))
    q = F.percentile_approx("tavg", [0.1, 0.5, 0.9], accuracy)
    return valid.groupBy("year").agg(q.alias("q")).select(
        "year", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_tavg_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of valid daily mean temperature per year."""
    return approx_quantiles_by_year(read_weather(spark, tables_dir))


def file_quality(cases: DataFrame) -> DataFrame:
    """Per uploaded file: rows, missing IDs, bad dates, unknown severities, date range."""
    d = parse_lenient_date("Date_of_Infection")
    return cases.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(patient_key().isNull(), True)).alias("missing_ids"),
        F.count(F.when(d.isNull(), True)).alias("bad_dates"),
        F.count(F.when(~F.coalesce(F.col("Severity").isin(*SEVERITY_LEVELS), F.lit(False)), True))
        .alias("unknown_severity"),
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
    )


def case_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded case file: rows, missing IDs, bad dates, unknown severities, date range."""
    return file_quality(read_cases(spark, tables_dir))


def point_year_quality(weather: DataFrame) -> DataFrame:
    """Completeness of each point's readings per year.

    ``days`` counts distinct dates; ``repeated = rows - days``.  A tavg text is
    valid when it reads as a number other than NaN, missing when null, and
    invalid when it is other text.
    """
    dated = with_reading_date(weather.select("point_id", "date", "tavg")).where(
        F.col("reading_date").isNotNull())
    value = read_number("tavg")
    return dated.groupBy("point_id", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("reading_date").alias("days"),
        F.count(F.when(value.isNotNull() & ~F.isnan(value), True)).alias("valid_tavg"),
        F.count(F.when(F.isnan(value), True)).alias("nan_tavg"),
        F.count(F.when(F.col("tavg").isNull(), True)).alias("missing_tavg"),
        F.count(F.when(F.col("tavg").isNotNull() & value.isNull(), True)).alias("invalid_tavg"),
    ).select("point_id", "year", "rows", "days", (F.col("rows") - F.col("days")).alias("repeated"),
             "valid_tavg", "nan_tavg", "missing_tavg", "invalid_tavg")


def weather_point_year_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of each weather point's readings per year."""
    return point_year_quality(read_weather(spark, tables_dir))


def date_text_census(cases: DataFrame) -> DataFrame:
    """Every distinct raw infection-date text, its parse, year and frequency."""
    counts = cases.groupBy(F.col("Date_of_Infection").alias("raw_text")).agg(
        F.count(F.lit(1)).alias("row_count"))
    d = parse_lenient_date("raw_text")
    return counts.select("raw_text", d.alias("parsed_date"), F.year(d).alias("year"), "row_count")


def infection_date_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw infection-date text with its parse and frequency."""
    return date_text_census(read_cases(spark, tables_dir))


def reading_text_census(weather: DataFrame, column: str = "tavg") -> DataFrame:
    """Every distinct raw reading text, the number it reads as, and its frequency."""
    counts = weather.groupBy(F.col(column).alias("raw_text")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return counts.select("raw_text", read_number("raw_text").alias("value"), "row_count")


def tavg_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw mean-temperature text with the number it reads as and its frequency."""
    return reading_text_census(read_weather(spark, tables_dir))


# The raw flag columns and the one value of each that the annual counts treat
# as a hit.
COUNTED_FLAGS = (("Severity", "High"), ("Hospitalized", "Yes"), ("ICU_Admission", "Yes"))


def flag_census(cases: DataFrame) -> DataFrame:
    """Raw flag values, their frequency, and whether the annual counts count them.

    The three columns are unpivoted into one (column, value) pair per row, a
    generator in the scan's stage, and counted in one aggregation.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
        for c, _ in COUNTED_FLAGS
    ])
    counts = cases.select(F.inline(pairs)).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("row_count"))
    hit = F.lit(False)
    for c, v in COUNTED_FLAGS:
        hit = hit | ((F.col("column_name") == c) & F.coalesce(F.col("raw_value") == v, F.lit(False)))
    return counts.withColumn("counted", hit)


def flag_value_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flag values, their frequency and whether the annual counts count them."""
    return flag_census(read_cases(spark, tables_dir))


def region_spellings(cases: DataFrame) -> DataFrame:
    """Spellings of each region name, grouped by the trimmed lower-case key.

    ``array_sort`` on strings compares UTF-8 bytes, which is code point order.
    ``collect_list`` skips nulls, so the null key's row has no spellings.
    """
    per_spelling = cases.groupBy(region_key("Region").alias("region_key"),
                                 F.col("Region").alias("spelling")).agg(
        F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("region_key").agg(
        F.array_sort(F.collect_list("spelling")).alias("spellings"),
        F.sum("n").cast("bigint").alias("row_count"),
    )


def region_name_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of each region name, grouped without regard to case and edge spaces."""
    return region_spellings(read_cases(spark, tables_dir))


def row_digest(rows: DataFrame) -> Column:
    """16 bytes that tell whole rows apart: half of the SHA-256 digest of a row as JSON.

    A null column is missing there and so differs from any text.
    """
    whole = F.struct(*[F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c)
                       for c, kind in rows.dtypes])
    return F.unhex(F.left(F.sha2(F.to_json(whole), 256), F.lit(32)))


def exact_duplicates(cases: DataFrame) -> DataFrame:
    """Groups of case rows identical in every column, with their number of copies.

    Rows are told apart by the four columns returned and a digest of the whole
    row.  One scan; repeats collapse before the shuffle.  A digest doesn't
    compress, so it is most of what is shuffled and is kept short.
    """
    shown = ["Patient_ID", "Date_of_Infection", "source_path", "landed_at"]
    return (cases.groupBy(*shown, row_digest(cases).alias("row_digest"))
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1).select(*shown, "copies"))


def case_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows repeated identically in every column, with their number of copies."""
    return exact_duplicates(read_cases(spark, tables_dir))


def severity_mix(cases: DataFrame) -> DataFrame:
    """Rows per (year, raw severity) and their share of the year's rows.

    The year total is summed from the (year, severity) groups with a window
    over years, so the fact rows are aggregated once.
    """
    dated = dated_cases(cases.select("Date_of_Infection", "Severity"))
    counts = dated.groupBy("year", F.col("Severity").alias("severity")).agg(
        F.count(F.lit(1)).alias("cases"))
    year_total = F.sum("cases").over(Window.partitionBy("year"))
    return counts.select("year", "severity", "cases", (F.col("cases") / year_total).alias("share"))


def severity_mix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per infection year and raw severity, with their share of the year."""
    return severity_mix(read_cases(spark, tables_dir))


def year_coverage(weather: DataFrame) -> DataFrame:
    """Per year: points reporting, rows, and days with a usable mean temperature."""
    dated = dated_readings(weather.select("point_id", "date", "tavg"))
    usable = F.when(F.col("tavg").isNotNull() & ~F.isnan("tavg"), F.col("reading_date"))
    return dated.groupBy("year").agg(
        F.count_distinct("point_id").alias("points"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(usable).alias("valid_days"),
    )


def weather_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: points reporting, rows and days with a usable mean temperature."""
    return year_coverage(read_weather(spark, tables_dir))


def reinfections(cases: DataFrame) -> DataFrame:
    """Patients with more than one distinct infection date, with first and last date.

    Rows are first reduced to distinct (patient, date) pairs, a partial
    aggregation, so a patient with very many rows never reaches one task whole.
    """
    dated = dated_cases(cases.select("Patient_ID", "Date_of_Infection"))
    pairs = dated.select(patient_key().alias("patient_id"), "infection_date").where(
        F.col("patient_id").isNotNull()).distinct()
    return pairs.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("infections"),
        F.min("infection_date").alias("first_infection"),
        F.max("infection_date").alias("last_infection"),
    ).where(F.col("infections") > 1)


def patient_reinfections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with more than one distinct infection date."""
    return reinfections(read_cases(spark, tables_dir))


LATE_AFTER_DAYS = 30


def landing_lateness(cases: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per infection month: rows landing on time, rows landing late, and the largest lag.

    A row is late when it lands more than ``late_after_days`` days after the
    end of its (UTC) infection day, the rule the daily case stream applies;
    this report shows how much that stream leaves out.  ``max_lag_days`` is the
    largest number of whole days between the end of the infection day and the
    landing time (negative when a file landed before the day ended).
    """
    dated = dated_cases(cases.select("Date_of_Infection", "landed_at"))
    micros_per_day = 86_400_000_000
    day_end = (F.unix_date("infection_date").cast("long") + F.lit(1)) * F.lit(micros_per_day)
    lag = F.unix_micros("landed_at") - day_end
    late = lag > F.lit(late_after_days * micros_per_day)
    return dated.groupBy("year", F.month("infection_date").alias("month")).agg(
        F.count(F.when(~late, True)).alias("on_time_rows"),
        F.count(F.when(late, True)).alias("late_rows"),
        F.floor(F.max(lag) / F.lit(micros_per_day)).cast("bigint").alias("max_lag_days"),
    )


def late_case_rows_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per infection month: case rows landing on time and late, with the largest lag."""
    return landing_lateness(read_cases(spark, tables_dir))
