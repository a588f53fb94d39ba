"""Hospital jobs over the raw case rows: occupancy, length of stay, and who is admitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiclime.functions import flag_equals, parse_lenient_date
from epiclime.operators.cleaning import dated_cases, patient_key, region_key
from epiclime.operators.stays import daily_counts, grouped_percentiles, new_days
from epiclime.sources.storage import shared_dir, sink_parquet, zone_path, zone_root
from epiclime.sources.tables import read_cases

ADMISSION, DISCHARGE = "Hospital_Admission_Date", "Hospital_Discharge_Date"


def daily_census(cases: DataFrame) -> DataFrame:
    """``date, region, patients``: patients in hospital on each day, admission and discharge days included.

    A stay needs a patient and two valid dates in order.  Repeated rows,
    re-uploads and overlapping stays of one patient count once a day.
    """
    stays = cases.select(
        region_key("Region").alias("region"), patient_key().alias("patient"),
        parse_lenient_date(ADMISSION).alias("first"), parse_lenient_date(DISCHARGE).alias("last"),
    ).where("patient IS NOT NULL AND first <= last")
    present = daily_counts(new_days(stays, ["region", "patient"], "first", "last"), ["region"], "first", "last")
    return present.select("date", "region", F.col("present").cast("bigint").alias("patients"))


def hospital_census_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many patients were in hospital on each day in each region."""
    return daily_census(read_cases(spark, tables_dir))


def dated_stays(cases: DataFrame) -> DataFrame:
    """Case rows with all three dates valid, with ``admitted``, ``discharged`` and ``disagrees``."""
    rows = dated_cases(cases).withColumns({
        "admitted": parse_lenient_date(ADMISSION), "discharged": parse_lenient_date(DISCHARGE)})
    wrong = F.col("discharged") < F.greatest("admitted", "infection_date")
    return rows.where("admitted IS NOT NULL AND discharged IS NOT NULL").withColumn("disagrees", wrong)


def stay_lengths(stays: DataFrame) -> DataFrame:
    """Per infection year and raw severity: stays, rows whose dates disagree, and the distribution of days.

    Rows are first counted by length; means and percentiles come from these
    counts, so they are exact and no group is ever gathered.
    """
    keys = ["year", "Severity"]
    days = F.when(~F.col("disagrees"), F.date_diff("discharged", "admitted"))
    counted = stays.groupBy(*keys, days.alias("days")).agg(F.count("*").alias("n"))
    stay = F.col("days").isNotNull()
    summary = counted.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(stay, F.col("n"))), F.lit(0)).alias("stays"),
        F.coalesce(F.sum(F.when(~stay, F.col("n"))), F.lit(0)).alias("disagreeing"),
        F.sum(F.col("days") * F.col("n")).alias("all_days"), F.max("days").alias("max_days"))
    shares = grouped_percentiles(counted, keys, "days", {"median_days": (1, 2), "p90_days": (9, 10)})
    same = [summary[k].eqNullSafe(shares[k]) for k in keys]
    return summary.join(shares, same, "left").select(
        summary["year"], summary["Severity"].alias("severity"), "stays", "disagreeing",
        F.try_divide(F.col("all_days").cast("double"), F.col("stays")).alias("mean_days"), "median_days", "p90_days", "max_days")


def hospital_stay_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of hospital stays per infection year and severity.

    Rows discharged before their admission or infection are set apart, in
    ``trusted/hospital_stay_disagreements``.
    """
    stays = dated_stays(read_cases(spark, tables_dir))
    apart = stays.where("disagrees").select(
        "Patient_ID", "infection_date", "admitted", "discharged", "Severity", "source_path", "landed_at")
    sink_parquet(apart, zone_path(zone_root(spark, tables_dir), "trusted", "hospital_stay_disagreements"))
    return stay_lengths(stays)


RISK_FACTORS = ("Age", "Gender", "Preexisting_Condition", "COVID_Strain", "Vaccine_Type", "Smoking_Status", "Occupation")


def age_decade(age: str = "Age") -> Column:
    """``0-9`` to ``90-99`` for an age of one or two digits, else null."""
    tens = F.floor(F.col(age).try_cast("int") / 10) * 10
    return F.when(F.col(age).rlike(r"^[0-9]{1,2}\z"), F.concat_ws("-", tens, tens + 9))


def conditions(text: str = "Preexisting_Condition") -> Column:
    """The distinct conditions of a row, written with ``;`` between them; null is one of its own."""
    named = F.array_distinct(F.transform(F.split(text, ";"), lambda x: F.trim(x)))
    return F.coalesce(named, F.array(F.lit(None).cast("string")))


def factor_counts(cases: DataFrame) -> DataFrame:
    """``factor, value, total_cases, hospitalized, icu`` for every value of ``RISK_FACTORS``, in one pass.

    Each row counts once for each of its values, before anything is shuffled.
    """
    values = {"Age": F.array(age_decade()), "Preexisting_Condition": conditions()}
    pairs = [F.arrays_zip(F.array_repeat(F.lit(c), F.size(v)).alias("factor"), v.alias("value"))
             for c in RISK_FACTORS for v in [values.get(c, F.array(c))]]
    rows = dated_cases(cases).select("Patient_ID", "Hospitalized", "ICU_Admission", F.inline(F.concat(*pairs)))
    return rows.groupBy("factor", "value").agg(
        F.count("Patient_ID").alias("total_cases"), F.count(flag_equals("Hospitalized", "Yes")).alias("hospitalized"),
        F.count(flag_equals("ICU_Admission", "Yes")).alias("icu"))


def relative_risks(counts: DataFrame) -> DataFrame:
    """``factor_counts`` with each group's hospitalization rate over that of all rows outside it.

    Every row has exactly one gender (null is one), so those groups add up to all rows.
    """
    everyone = counts.where("factor = 'Gender'").agg(F.sum("total_cases").alias("n"), F.sum("hospitalized").alias("h")).first()
    rate = lambda hits, rows: F.try_divide(hits.cast("double"), rows.cast("double"))
    inside = rate(F.col("hospitalized"), F.col("total_cases"))
    outside = rate(F.lit(everyone.h or 0) - F.col("hospitalized"), F.lit(everyone.n or 0) - F.col("total_cases"))
    return counts.withColumn("relative_risk", F.try_divide(inside, outside))


def outcome_risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospitalization and ICU counts for every value of seven attributes, with the relative risk."""
    shared_dir(spark)  # the counts are checkpointed there, so that the case rows are read once
    return relative_risks(factor_counts(read_cases(spark, tables_dir)).checkpoint(eager=True))


def times_to_recovery(cases: DataFrame) -> DataFrame:
    """``Vaccination_Status, days, seen, recovered``: rows last seen ill or recovering after so many days.

    Days run from infection to recovery or, without a recovery date, to the UTC
    day on which the row landed.
    """
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    recovery = parse_lenient_date("Date_of_Recovery")
    rows = dated_cases(cases.select("Vaccination_Status", "Date_of_Infection", "Date_of_Recovery", "landed_at")).select(
        "Vaccination_Status", recovery.isNotNull().alias("well"),
        F.date_diff(F.coalesce(recovery, landed), "infection_date").alias("days"))
    return rows.where("days >= 0").groupBy("Vaccination_Status", "days").agg(
        F.count("*").alias("seen"), F.count_if("well").alias("recovered"))


def shares_still_ill(times: DataFrame) -> DataFrame:
    """The Kaplan-Meier curve of each status, from ``times_to_recovery``; days without a recovery are left out.

    The windows run over counted days, never over patients.
    """
    status = Window.partitionBy("Vaccination_Status")
    at_risk = F.sum("seen").over(status.orderBy(F.desc("days")))
    staying = 1 - F.col("recovered") / F.col("at_risk")
    return times.withColumn("at_risk", at_risk).where("recovered > 0").select(
        "Vaccination_Status", "days", "at_risk", "recovered",
        F.product(staying).over(status.orderBy("days")).alias("share_ill"))


def recovery_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of patients still ill after each number of days, by vaccination status."""
    return shares_still_ill(times_to_recovery(read_cases(spark, tables_dir)))
