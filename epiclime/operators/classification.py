"""A calibrated yes-or-no classifier over categorical columns.

Each row is a set of tokens such as ``Gender=Female``.  Rows with equal tokens
are summed up before the fit, so training costs what the different combinations
cost, however many rows there are.  Logistic regression with an unpenalised
intercept makes the mean probability equal the share of hits.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that the model tells apart, the most frequent ones; all others have no effect on a row.
MOST_TOKENS = 1000
#: A small penalty keeps the weight of a token finite when all of its rows are hits.
PENALTY = 1e-5


def fit_classifier(rows: DataFrame, tokens: str, hit: str) -> PipelineModel | None:
    """A model of how likely ``hit`` (boolean) is, given ``tokens`` (array of strings); none without rows."""
    weighted = (rows.groupBy(F.array_sort(tokens).alias("tokens"), F.col(hit).cast("double").alias("label"))
                .agg(F.count("*").cast("double").alias("weight"))).persist()
    try:
        if weighted.isEmpty():
            return None
        vectors = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=MOST_TOKENS, binary=True)
        regression = LogisticRegression(weightCol="weight", regParam=PENALTY, tol=1e-8, maxIter=200)
        return Pipeline(stages=[vectors, regression]).fit(weighted)
    finally:
        weighted.unpersist()


def with_probability(rows: DataFrame, model: PipelineModel | None, tokens: str, out: str) -> DataFrame:
    """``rows`` with the probability of a hit as ``out``, null without a model; unseen tokens are passed over."""
    if model is None:
        return rows.withColumn(out, F.lit(None).cast("double"))
    scored = model.transform(rows.withColumn("tokens", F.array_sort(tokens)))
    return scored.select(*[scored[c] for c in rows.columns], vector_to_array("probability")[1].alias(out))


def log_loss(probability: Column, hit: Column) -> Column:
    """The row's log loss; probabilities of exactly 0 and 1 count as almost that."""
    p = F.least(F.greatest(probability, F.lit(1e-15)), F.lit(1 - 1e-15))
    return -F.log(F.when(hit, p).otherwise(1 - p))


def errors(scored: DataFrame, by: str, probability: str, hit: str) -> DataFrame:
    """Per ``by``: rows, share of hits, mean probability, log loss, Brier score, and the log loss of the share alone."""
    p, y = F.col(probability), F.col(hit)
    share = F.avg(y.cast("double"))
    sure = F.least(F.greatest(share, F.lit(1e-15)), F.lit(1 - 1e-15))
    return scored.groupBy(by).agg(
        F.count("*").alias("n"), share.alias("share"), F.avg(p).alias("mean_probability"),
        F.avg(log_loss(p, y)).alias("log_loss"), F.avg(F.pow(p - y.cast("double"), 2)).alias("brier"),
        (-share * F.log(sure) - (1 - share) * F.log(1 - sure)).alias("share_log_loss"))
