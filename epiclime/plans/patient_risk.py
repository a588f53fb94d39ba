"""How likely each patient is to be hospitalized, learned from earlier cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.functions import flag_equals
from epiclime.operators.classification import errors, fit_classifier, with_probability
from epiclime.operators.cleaning import dated_cases
from epiclime.plans.hospital import age_decade, conditions
from epiclime.sources.storage import sink_parquet_single_file, zone_path, zone_root
from epiclime.sources.tables import read_cases

LAST_TRAIN_YEAR = 2023
BMI_STEP = 5


def risk_tokens() -> Column:
    """What the model knows of a patient: one token for each attribute, and for each condition.

    Age and BMI count by decade and by steps of five; unreadable and missing
    values are tokens too.
    """
    bmi = F.col("BMI").try_cast("double")
    named = {"Age": age_decade(), "BMI": F.floor(F.when(~F.isnan(bmi), bmi) / BMI_STEP) * BMI_STEP}
    named |= {c: F.col(c) for c in ("Gender", "COVID_Strain", "Vaccination_Status", "Doses_Received", "Smoking_Status")}
    token = lambda name, value: F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("")))
    return F.concat(F.array(*[token(name, value) for name, value in named.items()]),
                    F.transform(conditions(), lambda x: token("Condition", x)))


def labelled_cases(cases: DataFrame) -> DataFrame:
    """Dated case rows as ``Patient_ID, infection_date, hospitalized, split, tokens``."""
    return dated_cases(cases).select(
        "Patient_ID", "infection_date", F.coalesce(flag_equals("Hospitalized", "Yes"), F.lit(False)).alias("hospitalized"),
        F.when(F.col("year") <= LAST_TRAIN_YEAR, "train").otherwise("test").alias("split"), risk_tokens().alias("tokens"))


def scored_cases(cases: DataFrame) -> DataFrame:
    """Every dated case row with its ``risk``, by a model of the train rows alone."""
    rows = labelled_cases(cases)
    model = fit_classifier(rows.where("split = 'train'"), "tokens", "hospitalized")
    return with_probability(rows, model, "tokens", "risk").drop("tokens")


def hospitalization_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every case, and stores the model's errors on train and test rows as ``hospitalization_risk_errors``."""
    scored = scored_cases(read_cases(spark, tables_dir))
    path = zone_path(zone_root(spark, tables_dir), "refined", "ml_analysis", "hospitalization_risk_errors")
    sink_parquet_single_file(errors(scored, "split", "risk", "hospitalized"), path)
    return scored
