"""Document quality: a text classifier combined with what its host and path are like.

A logistic regression on features of the whole text gives each document's own
evidence.  Hosts and their paths have a share of good documents, estimated by
empirical Bayes: a path is drawn towards its host and a host towards the whole
corpus, the more so the fewer documents it has and the less such groups differ.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.llm.stored import stored
from epiclime.llm.text import WORD

#: Most labelled documents that the classifier is fitted on.
MOST_LABELLED = 20_000
#: Documents less likely to be good are rejected.
THRESHOLD = 0.5
#: The columns that stand for host and path.
HOST, PATH = "source", "lang"
FEATURES = ("words", "distinct", "variety", "word_length", "symbols", "capitals", "digits", "stops")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it and wherever the plan moves it."""
    return F.transform(F.array(value), use)[0]


def text_features(text: Column) -> Column:
    """Numbers that tell prose from lists, markup debris, shouting and repetition."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    sizes = once(words, lambda w: F.struct(
        F.greatest(F.size(w), F.lit(1)).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    counts = once(sizes, lambda n: F.struct(
        F.log1p(n["all"]).alias("words"), (n["distinct"] / n["all"]).alias("distinct"),
        (F.log1p(n["distinct"]) / F.log1p(n["all"])).alias("variety"), F.log(length / n["all"]).alias("word_length")))
    share = lambda pattern: F.sqrt(F.regexp_count(text, F.lit(pattern)) / length)
    return once(counts, lambda c: F.struct(
        *[c[name].alias(name) for name in ("words", "distinct", "variety", "word_length")],
        share(r"[^\p{L}\p{N}\s.,;:'\"()?-]").alias("symbols"),
        share(r"\p{Lu}").alias("capitals"),
        share(r"\p{N}").alias("digits"),
        share(r"[.!?]").alias("stops")))


def with_features(documents: DataFrame) -> DataFrame:
    """``documents`` with their text features in ``__features``."""
    return documents.withColumn("__features", text_features(F.col("text")))


def fitted_evidence(featured: DataFrame, labels: DataFrame, most: int) -> Callable[[Column], Column]:
    """The log-odds that a document is good, as a function of its features.

    Fitted on at most ``most`` labelled documents, picked by a hash of their id.
    Without labels of both kinds every document has even odds.
    """
    marks = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("label"))
    sample = stored(
        featured.select("doc_id", "__features.*").join(marks, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "quality-sample")
    if sample.select("label").distinct().count() < 2:
        return lambda features: F.lit(0.0)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
    model = LogisticRegression(regParam=1e-4, maxIter=100).fit(vectors)
    weights = dict(zip(FEATURES, map(float, model.coefficients), strict=True))
    return lambda features: sum((features[name] * w for name, w in weights.items()), F.lit(float(model.intercept)))


def prior_strength(groups: DataFrame) -> float:
    """How many documents the prior of a group weighs, by the method of moments.

    ``groups`` has ``good`` of ``n`` documents and the same for what each group is
    drawn towards, ``around_good`` of ``around_n``.  Groups that differ from it
    little beyond chance have a strong prior.
    """
    share, around = F.col("good") / F.col("n"), F.col("around_good") / F.col("around_n")
    even = around * (1 - around)
    n, spread, chance, evens = groups.agg(
        F.sum("n"), F.sum(F.col("n") * F.pow(share - around, 2)), F.sum(even * (1 - F.col("n") / F.col("around_n"))),
        F.sum(F.col("n") * even)).first()
    if not n:
        return 1.0
    return max(evens / n / max((spread - chance) / n, 1e-6) - 1, 1.0)


@dataclass
class Grading:
    """A fitted classifier with the group shares of one corpus."""

    evidence: Callable[[Column], Column]
    groups: DataFrame
    mean: float
    host_strength: float
    path_strength: float

    def grade(self, documents: DataFrame, features: Column) -> DataFrame:
        """Adds ``__grade``: ``evidence`` (log-odds), ``prior`` and ``quality`` (probabilities).

        A document's prior comes from the other documents of its path and host.
        """
        group = F.col("__group")

        def graded(evidence: Column) -> Column:
            own = 1 / (1 + F.exp(-evidence))
            host = (group.host_good - own + self.host_strength * self.mean) / (group.host_n - 1 + self.host_strength)
            prior = (group.good - own + self.path_strength * host) / (group.n - 1 + self.path_strength)
            prior = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), prior))
            odds = evidence + F.log(prior / (1 - prior)) - math.log(self.mean / (1 - self.mean))
            return F.struct(evidence.alias("evidence"), prior.alias("prior"), (1 / (1 + F.exp(-odds))).alias("quality"))

        same = F.col(HOST).eqNullSafe(F.col("__host")) & F.col(PATH).eqNullSafe(F.col("__path"))
        return (documents.join(self.groups, same)
                .withColumn("__grade", once(once(features, self.evidence), graded)).drop("__host", "__path", "__group"))


def fit(featured: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Grading:
    """Fits the classifier and sums up its results over all documents by host and path."""
    evidence = fitted_evidence(featured, labels, most)
    good = F.sum(1 / (1 + F.exp(-evidence(F.col("__features"))))).alias("good")
    paths = stored(featured.groupBy(F.col(HOST).alias("__host"), F.col(PATH).alias("__path"))
                   .agg(good, F.count("*").alias("n")), "paths")
    hosts = stored(paths.groupBy("__host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n")), "hosts")
    good, n = hosts.agg(F.sum("host_good"), F.sum("host_n")).first()
    mean = min(max(good / n, 1e-6), 1 - 1e-6) if n else 0.5
    groups = stored(
        paths.join(hosts.withColumnRenamed("__host", "__of"), F.col("__host").eqNullSafe(F.col("__of")))
        .select("__host", "__path", F.struct("good", "n", "host_good", "host_n").alias("__group")), "groups")
    # Hosts are drawn towards the whole corpus, and paths towards their host.
    host_strength = prior_strength(hosts.select(
        F.col("host_good").alias("good"), F.col("host_n").alias("n"), F.lit(mean * (n or 0)).alias("around_good"),
        F.lit(n).alias("around_n")))
    path_strength = prior_strength(groups.select(
        "__group.good", "__group.n", F.col("__group.host_good").alias("around_good"), F.col("__group.host_n").alias("around_n")))
    return Grading(evidence, groups, mean, host_strength, path_strength)


def measured(documents: DataFrame) -> DataFrame:
    """Ids, groups and features of the documents, written once."""
    return stored(with_features(documents).select("doc_id", HOST, PATH, "__features"), "features")


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that are at least ``threshold`` likely to be good.

    Null and empty texts are judged like any other text, by features of nothing.
    """
    grading = fit(measured(documents), labels)
    graded = grading.grade(documents, text_features(F.col("text")))
    return graded.where(F.col("__grade").quality >= threshold).drop("__grade")


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its evidence, prior and quality, and whether it is kept."""
    documents = measured(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return fit(documents, labels).grade(documents, F.col("__features")).select(
        "doc_id", "__grade.*", (F.col("__grade").quality >= THRESHOLD).alias("kept"))
