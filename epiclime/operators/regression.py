"""Many one-feature least-squares fits in one grouped aggregate.

The training table is turned into long form, one row per (group, model,
observation) with ``x`` and ``y``; one ``groupBy`` then fits every model of
every group at once with Spark's ``regr_*`` aggregates.  A second grouped
pass over the same rows measures the in-sample errors.  Nothing is collected
to the driver, so the same code fits four models or four million.

The fit is ordinary least squares with an intercept and no regularization,
the same as MLlib's ``LinearRegression`` defaults.  Degenerate inputs are
handled as MLlib does: with one distinct ``x`` the slope is 0 and the
intercept the mean of ``y``.  R² is null when ``y`` is constant.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from pyspark.ml import PipelineModel

# The four models of the yearly outcome tables: model name and target column.
OUTCOME_MODELS = (
    ("total_cases_model", "total_cases"),
    ("hospitalized_model", "hospitalized_cases"),
    ("severe_model", "severe_cases"),
    ("icu_model", "icu_cases"),
)


def valid_feature(c: str) -> Column:
    """A usable feature value: neither null nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def long_form(df: DataFrame, feature: str, models: tuple[tuple[str, str], ...],
              keys: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per observation and model: ``keys, extra, model_name, x, y``.

    Rows whose feature is null or NaN are left out.  The unpivot is a
    generator inside the scan's stage, so it adds no shuffle.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("model_name"), F.col(target).cast("double").alias("y"))
        for name, target in models
    ])
    return (
        df.where(valid_feature(feature))
        .select(*keys, *extra, F.col(feature).cast("double").alias("x"),
                F.inline(pairs))
        .select(*keys, *extra, "model_name", "x", "y")
    )


def fit(long: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Slope and intercept per (keys, model_name), with the row count ``n``."""
    return long.groupBy(*keys, "model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("y", "x"), F.avg("y")).alias("intercept"),
        F.regr_syy("y", "x").alias("sst"),
    )


def predicted_value(x: str | Column) -> Column:
    """``intercept + slope * x`` over a row holding coefficients; negatives are kept."""
    xc = F.col(x) if isinstance(x, str) else x
    return F.col("intercept") + F.col("slope") * xc


def score(long: DataFrame, coefficients: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Training rows with their fitted value ``predicted``.

    Without group keys the coefficient table has exactly one row per model,
    so it is broadcast; with keys adaptive execution picks the join from
    the coefficient table's runtime size.
    """
    coef = coefficients.select(*keys, "model_name", "slope", "intercept")
    if not keys:
        coef = F.broadcast(coef)
    joined = long.join(coef, [*keys, "model_name"], "inner")
    return joined.withColumn("predicted", predicted_value("x"))


def evaluate(scored: DataFrame, coefficients: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """In-sample ``rmse = sqrt(SSE / n)`` and ``r2 = 1 - SSE / SST`` per model."""
    errors = scored.groupBy(*keys, "model_name").agg(
        F.sum(F.pow(F.col("y") - F.col("predicted"), 2)).alias("sse"))
    out = coefficients.join(errors, [*keys, "model_name"], "inner")
    return out.select(
        *keys,
        "model_name",
        "n",
        "slope",
        "intercept",
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
    )


def fit_and_evaluate(df: DataFrame, feature: str,
                     models: tuple[tuple[str, str], ...] = OUTCOME_MODELS,
                     keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys, model_name, n, slope, intercept, rmse, r2``: one row per fitted model."""
    long = long_form(df, feature, models, keys)
    coefficients = fit(long, keys)
    return evaluate(score(long, coefficients, keys), coefficients, keys)


def assemble_features(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """MLlib feature vectors; rows with a null or NaN feature are skipped."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="skip").transform(df)


def fit_with_mllib(df: DataFrame, features: list[str], target: str) -> PipelineModel:
    """The same fit as an MLlib pipeline, for feature vectors of any width.

    Returns the fitted ``PipelineModel``; its last stage holds the
    coefficients and the training summary.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip")
    lr = LinearRegression(featuresCol="features", labelCol=target, regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True)
    return Pipeline(stages=[assembler, lr]).fit(df)
