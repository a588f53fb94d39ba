"""Temperature regressions of the outcome counts, and their stored reports.

Four one-feature models (total, hospitalized, severe and ICU counts on the
mean temperature) are fitted together with one grouped aggregate; see
:mod:`epiclime.operators.regression`.  Metrics are in-sample: they are
measured on the rows the models were fitted on.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.operators.regression import (
    OUTCOME_MODELS,
    assemble_features,
    fit,
    fit_and_evaluate,
    evaluate,
    long_form,
    predicted_value,
    score,
)
from epiclime.plans.annual import annual_table, multiyear_table
from epiclime.plans.periods import daily_outcomes
from epiclime.plans.reports import as_long_form
from epiclime.plans.regional import regional_annual_table
from epiclime.sources.storage import sink_parquet, sink_parquet_single_file, zone_path, zone_root
from epiclime.sources.tables import read_cases, read_weather

ML_FOLDER = "ml_analysis"

# Temperatures (°C) and names of the five what-if scenarios, coldest first.
TEMPERATURE_SCENARIOS = (
    (6.0, "Muy frio"),
    (8.0, "Frio"),
    (10.0, "Moderado"),
    (12.0, "Templado"),
    (14.0, "Calido"),
)

TRAINING_TARGETS = (
    ("target_total_cases", "total_cases"),
    ("target_hospitalized", "hospitalized_cases"),
    ("target_severe", "severe_cases"),
    ("target_icu", "icu_cases"),
)


def training_rows(annual: DataFrame) -> DataFrame:
    """``year, temperature`` and the four target counts of each annual row."""
    return annual.select(
        "year",
        F.col("avg_temp").alias("temperature"),
        *[F.col(src).alias(dst) for dst, src in TRAINING_TARGETS],
    )


def training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regression training rows of the annual table."""
    return training_rows(annual_table(spark, tables_dir))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The temperature of each usable training row as a one-element MLlib vector.

    Returned as ``array<double>`` for inspection; rows whose temperature is
    null or NaN are skipped by the assembler.
    """
    assembled = assemble_features(annual_table(spark, tables_dir), ["avg_temp"])
    return assembled.select("year", vector_to_array("features").alias("features"))


MODEL_COLUMNS = ("model_name", "n", "slope", "intercept", "rmse", "r2")


def outcome_fits(annual: DataFrame) -> DataFrame:
    """The four models fitted on a yearly table with an ``avg_temp`` column."""
    return fit_and_evaluate(annual, "avg_temp", OUTCOME_MODELS).select(*MODEL_COLUMNS)


def outcome_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four temperature regressions fitted on the annual table."""
    return outcome_fits(annual_table(spark, tables_dir))


def multiyear_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four temperature regressions fitted on the multi-year table."""
    return outcome_fits(multiyear_table(spark, tables_dir))


def daily_case_temperature_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four models fitted on daily counts against the day's mean temperature."""
    daily = daily_outcomes(read_cases(spark, tables_dir), read_weather(spark, tables_dir))
    return outcome_fits(daily)


def regional_outcome_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four models fitted separately for each region."""
    regional = regional_annual_table(spark, tables_dir)
    return fit_and_evaluate(regional, "avg_temp", OUTCOME_MODELS, keys=("region",)).select(
        "region", *MODEL_COLUMNS)


def predictions(annual: DataFrame) -> DataFrame:
    """Per model and training year: actual, fitted and rounded fitted values with metrics."""
    long = long_form(annual, "avg_temp", OUTCOME_MODELS, extra=("year",))
    coefficients = fit(long)
    scored = score(long, coefficients)
    metrics = evaluate(scored, coefficients).select("model_name", "rmse", "r2")
    # One row per model (four), so the broadcast is bounded.
    return scored.join(F.broadcast(metrics), "model_name").select(
        "model_name",
        "year",
        F.col("x").alias("temperature"),
        F.col("y").cast("bigint").alias("actual"),
        "predicted",
        F.round("predicted", 0).alias("predicted_rounded"),
        "rmse",
        "r2",
    )


def regression_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores one predictions table per model, each as one file, and returns them.

    The four tables are written in one job: rows are partitioned by model and
    each model's partition folder holds a single file.
    """
    result = predictions(annual_table(spark, tables_dir))
    path = zone_path(zone_root(spark, tables_dir), "refined", ML_FOLDER, "predictions")
    sink_parquet(result.repartition(1, "model_name"), path, partition_by=["model_name"])
    stored = spark.read.schema(result.schema).parquet(path)
    return stored.select("model_name", "year", "temperature", "actual", "predicted",
                         "predicted_rounded", "rmse", "r2")


def summary_of_models(fits: DataFrame) -> DataFrame:
    """One ``(model_name, rmse, r2)`` row per fitted model."""
    return fits.select("model_name", "rmse", "r2")


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores ``ml_analysis/model_summary`` as one file and returns it."""
    result = summary_of_models(outcome_fits(annual_table(spark, tables_dir)))
    path = zone_path(zone_root(spark, tables_dir), "refined", ML_FOLDER, "model_summary")
    sink_parquet_single_file(result, path)
    return spark.read.parquet(path)


def scenario_column() -> Column:
    """The scenario table as an array literal, to expand next to each model."""
    return F.array(*[
        F.struct(F.lit(t).alias("temperature"), F.lit(name).alias("scenario_name"))
        for t, name in TEMPERATURE_SCENARIOS
    ])


def scenario_table(spark: SparkSession) -> DataFrame:
    """``temperature, scenario_name`` rows of the five what-if scenarios."""
    return spark.createDataFrame(list(TEMPERATURE_SCENARIOS), "temperature double, scenario_name string")


def scenario_scores(fits: DataFrame) -> DataFrame:
    """Each model's prediction at each scenario temperature.

    The scenarios are expanded from a literal array next to each model row,
    a generator rather than a join.
    """
    return fits.select("model_name", "slope", "intercept", F.inline(scenario_column())).select(
        "model_name", "scenario_name", "temperature",
        predicted_value("temperature").alias("predicted"))


def scenario_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each annual model's prediction at the five scenario temperatures."""
    return scenario_scores(outcome_fits(annual_table(spark, tables_dir)))


def regression_reports(spark: SparkSession, tables_dir: str,
                       annual: DataFrame | None = None) -> DataFrame:
    """Fits the four regressions and stores predictions, scenarios and a model summary.

    ``annual`` is the stored annual table when a refresh has just written it;
    by default it is computed from the raw tables.  Returns every stored row as
    ``(report, row_json)``.
    """
    annual = (annual if annual is not None else annual_table(spark, tables_dir)).persist()
    root = zone_root(spark, tables_dir)
    try:
        preds = predictions(annual)
        pred_path = zone_path(root, "refined", ML_FOLDER, "predictions")
        sink_parquet(preds.repartition(1, "model_name"), pred_path, partition_by=["model_name"])
        scen_path = zone_path(root, "refined", ML_FOLDER, "temperature_scenarios")
        sink_parquet_single_file(scenario_table(spark), scen_path)
        summary_path = zone_path(root, "refined", ML_FOLDER, "model_summary")
        sink_parquet_single_file(summary_of_models(outcome_fits(annual)), summary_path)
    finally:
        annual.unpersist()
    return as_long_form({
        "predictions": spark.read.schema(preds.schema).parquet(pred_path),
        "temperature_scenarios": spark.read.parquet(scen_path),
        "model_summary": spark.read.parquet(summary_path),
    })
