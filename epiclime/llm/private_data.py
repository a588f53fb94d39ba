"""Personal data in text: generous candidates, boosted trees, calibrated thresholds.

Four kinds are sought: email, ip, card and phone.  Strict patterns with their
checks (octets, Luhn digits) settle the plain cases.  Generous patterns propose
further spans, overlapping ones included.  Boosted trees that see only a
candidate's format and context, never what the strict rules test, learn what
personal data looks like in looser writing: every strict span of the corpus is
rewritten in looser forms as an example, and as dates, amounts and phrases of
like shape as counter-examples, all in its own context.  Candidates that may be
personal data in yet unlabelled form are examples of neither sort.  A threshold
calibrated on held-out examples selects what is taken.  All of it runs as
expressions on the text column.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")

#: Possessive repeats and look-behinds keep a long run of letters or digits from being tried again and again.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What every text with such a span of digits contains: cheap to test before the pattern is tried.
HINT = {"ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: One of these is in every text with an email, strict or looser.
AT_SIGNS = ("@", "(at)", "[at]")
GENEROUS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{3,6}(?:[\x20.-]?[0-9]{2,6}){2,5}(?![0-9])",
    # Three groups or more; or a leading zero and one or two groups.
    "phone": r"(?<![\p{L}0-9+])(?:(?:\+|00)?\(?[0-9]{1,5}+\)?(?:(?:[\x20./-]{1,2}|(?<=\))|(?=\())\(?[0-9]{2,5}+\)?){2,6}+"
             r"|\(?0[0-9]{1,4}+\)?[\x20/-][0-9]{5,8}+|0[0-9]{8,11}+)(?![\p{L}0-9])",
}
SPANS = "array<struct<start:int,end:int,found:string>>"
#: Characters of context on each side of a candidate.
CONTEXT = 24
#: Most candidates that the trees are fitted on, and the precision that a threshold must show on the others.
MOST_CANDIDATES, PRECISION = 20_000, 0.98
FEATURES = ("length", "digits", "groups", "longest", "brackets", "spaces", "dots", "dashes",
            "word_before", "word_after", "digit_near", "symbol_near", "cue")
_CUE = {"email": "mail|contact|write", "ip": r"\bip\b|address|host|server",
        "card": "card|visa|credit|payment", "phone": "phone|tel|call|mobile|fax"}


def found_spans(text: Column, pattern: str) -> Column:
    """``start, end, found`` of each match, leftmost first, in code points.

    What lies between the matches gives their places.  The last piece has no
    match after it; the span made of it is dropped.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(between, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("found")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(so_far: Column, next_: Column) -> Column:
        start = so_far["at"] + next_["gap"]
        end = start + F.length(next_["found"])
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), next_["found"].alias("found")))).alias("spans"))

    spans = F.aggregate(steps, empty, step, lambda done: F.slice(done["spans"], 1, F.size(done["spans"]) - 1))
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(SPANS))


def passes(kind: str, found: Column) -> Column:
    """The check that a strict match of ``kind`` must pass."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        octet = lambda part: F.concat(F.lit("0"), F.ltrim(part, F.lit("0"))).try_cast("int")
        return F.forall(F.split(found, r"\."), lambda part: F.coalesce(octet(part), F.lit(256)) <= 255)
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def strict_spans(text: Column, kind: str) -> Column:
    """``start, end, found`` of the strict matches of ``kind`` that pass their check."""
    spans = F.filter(found_spans(text, STRICT[kind]), lambda s: passes(kind, s["found"]))
    hint = F.contains(text, F.lit("@")) if kind == "email" else F.col("__digits") & F.regexp_like(text, F.lit(HINT[kind]))
    return F.when(hint, spans).otherwise(F.array().cast(SPANS))


def possible(kind: str, found: Column) -> Column:
    """Whether a generous match can be of ``kind`` at all."""
    if kind == "email":
        return F.regexp_like(found, F.lit(r"\p{L}{2}$"))
    return passes(kind, F.replace(found, F.lit("[.]"), F.lit(".")))


def in_context(text: Column, spans: Column) -> Column:
    """``start, end, found, before, after`` of each span: also the text on both sides of it."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"),
        F.substring(text, F.greatest(s["start"] - CONTEXT + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT))).alias("before"),
        F.substring(text, s["end"] + 1, F.lit(CONTEXT)).alias("after")))


def features(kind: str, found: Column, before: Column, after: Column) -> Column:
    """Format and context of a candidate, as numbers named in ``FEATURES``."""
    count = lambda pattern: F.regexp_count(found, F.lit(pattern))
    flag = lambda where, pattern: F.regexp_like(where, F.lit(pattern)).cast("int")
    longest = F.array_max(F.transform(F.split(found, "[^0-9]+"), F.length))
    values = (F.length(found), count("[0-9]"), count("[0-9]+"), longest, count(r"[()\[\]]"), count(r"\x20"),
              count(r"\."), count("-"), flag(before, r"\p{L}[\s]?$"), flag(after, r"^[\s]?\p{L}"),
              flag(before, r"[0-9][\s.]?$"), flag(before, r"[#$%&*=/]\s?$"), flag(F.lower(before), _CUE[kind]))
    return F.struct(*[v.cast("double").alias(n) for n, v in zip(FEATURES, values, strict=True)])


def candidates(text: Column, kind: str) -> Column:
    """``start, end, found`` of the generous matches that can be of ``kind``, outside all strict spans."""
    hint = F.col("__digits") if kind != "email" else reduce(lambda a, b: a | b, (
        F.contains(text, F.lit(sign)) for sign in AT_SIGNS))
    free = lambda s: reduce(lambda a, b: a & b, (
        ~F.exists(f"__{k}", lambda t: (t["start"] < s["end"]) & (t["end"] > s["start"])) for k in KINDS))
    spans = F.filter(found_spans(text, GENEROUS[kind]), lambda s: possible(kind, s["found"]) & free(s))
    return F.when(hint, spans).otherwise(F.array().cast(SPANS))


def rewritten(kind: str, found: Column) -> tuple[list[Column], list[Column]]:
    """A strict match in looser forms of its kind, and as text of like shape that isn't of its kind."""
    swap = lambda text, pattern, by: F.regexp_replace(text, pattern, by)
    digits = swap(found, "[^0-9]", "")
    if kind == "email":
        name, host = F.split_part(found, F.lit("@"), F.lit(1)), F.split_part(found, F.lit("@"), F.lit(2))
        word = F.split_part(host, F.lit("."), F.lit(1))
        return ([F.concat(name, F.lit(" (at) "), swap(host, r"\.", " (dot) ")), F.concat(name, F.lit("(at)"), host),
                 F.concat(name, F.lit(" [at] "), swap(host, r"\.", " [dot] ")), F.concat(name, F.lit(" @ "), host),
                 F.concat(name, F.lit(" (at) "), host), F.concat(name, F.lit("(at)"), swap(host, r"\.", "(dot)"))],
                [F.concat(name, F.lit(at), word, F.lit(". "), word) for at in (" (at) ", " @ ", " [at] ")])
    if kind == "ip":
        return [swap(found, r"\.", "[.]"), swap(found, r"\.(?=[0-9]+$)", "[.]")], [swap(found, r"([0-9])[0-9]*", "$1")]
    if kind == "card":
        return [swap(digits, r"(.{4})(?=.)", "$1.")], [swap(digits, r"(.{3})(?=.)", "$1."), swap(digits, r"(.{3})(?=.)", "$1 ")]
    national = F.concat(F.lit("0"), F.right(digits, F.lit(9)))
    return ([F.substring(found, 2, 1000), swap(found, r"^\+[0-9]{1,3}[\x20.-]+", ""), national,
             *[swap(national, "(..)(?=.)", f"$1{gap}") for gap in " .-"], swap(national, "^(....)", "$1 "),
             *[swap(national, "^(...)(...)", f"$1{gap}$2{gap}") for gap in " .-"]],
            [swap(digits, "^.*(..)(..)(..)$", date) for date in (
                "20$1-$2-$3", "$1.$2.20$3", "$1/$2/20$3", "20$1-$2-$3 $1", "20$1 20$2 20$3", "19$1-20$2 20$3")]
            + [swap(F.right(digits, F.lit(n)), "(?<=.)(?=(?:...)+$)", gap) for n in (8, 10) for gap in " ."])


def examples(text: Column, kind: str) -> Column:
    """``good, features, draw`` of each strict span of ``kind`` and of its rewritten forms, in its context."""
    def each(span: Column) -> Column:
        before, after = span["before"], span["after"]
        good, bad = rewritten(kind, span["found"])
        # An amount, or a part of a longer row of numbers.
        misplaced = [(good[0], F.concat(before, F.lit(sign))) for sign in ("$ ", "12 ")] if kind == "phone" else []
        rows = [(True, f, before) for f in (span["found"], *good)] + [(False, f, before) for f in bad] + [
            (False, f, b) for f, b in misplaced]
        return F.array(*[F.struct(
            F.lit(is_good).alias("good"), features(kind, f, b, after).alias("features"),
            F.xxhash64(f, b, after).alias("draw")) for is_good, f, b in rows])

    return F.flatten(F.transform(in_context(text, F.col(f"__{kind}")), each))


def tree_expression(description: list[str], features: Column) -> Column:
    """A decision tree, given by the lines of its printed form, as an expression."""
    line = description.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = tree_expression(description, features)
    description.pop(0)  # the Else line
    return F.when(features[FEATURES[int(feature)]] <= float(limit), below).otherwise(
        tree_expression(description, features))


class Trees:
    """Boosted trees for one kind, with the threshold above which a candidate is taken."""

    def __init__(self, trees: list[list[str]], weights: list[float], threshold: float):
        self.trees, self.weights, self.threshold = trees, weights, threshold

    def score(self, features: Column) -> Column:
        return reduce(lambda a, b: a + b, (
            tree_expression(list(tree), features) * w for tree, w in zip(self.trees, self.weights, strict=True)))

    def takes(self, features: Column) -> Column:
        return self.score(features) >= self.threshold


def fitted_trees(sample: DataFrame) -> Trees | None:
    """Trees fitted on ``good, features, held_out`` rows of one kind.

    The threshold is the lowest score from which at least ``PRECISION`` of the
    held-out examples are good.  None, when there are no examples or no score is
    precise enough: then strict spans stand alone.
    """
    rows = sample.select(F.col("good").cast("double").alias("label"), "held_out", "features.*")
    if rows.where("NOT held_out").select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(rows.where("NOT held_out"))
    model = GBTClassifier(featuresCol="vector", maxIter=8, maxDepth=3, stepSize=0.3, seed=3).fit(vectors)
    trees = [[line for line in tree.toDebugString.splitlines()[1:] if line.strip()] for tree in model.trees]
    out = Trees(trees, list(model.treeWeights), 0.0)
    # At most as many different scores as the trees have combinations of leaves on the sample.
    levels = (rows.where("held_out").select("label", F.struct(*FEATURES).alias("f"))
              .select("label", F.round(out.score(F.col("f")), 6).alias("score"))
              .groupBy("score").agg(F.sum("label").alias("good"), F.count("*").alias("n"))
              .orderBy(F.desc("score")).collect())
    good = n = 0
    best = None
    for level in levels:
        good, n = good + level["good"], n + level["n"]
        if good >= PRECISION * n and n >= 20:
            best = level["score"]
    if best is None:
        return None
    out.threshold = best - 1e-6
    return out


def with_strict(documents: DataFrame) -> DataFrame:
    """``documents`` with ``__text`` (a null text is empty), whether it has ``__digits``, and the strict spans of each kind."""
    out = documents.withColumn("__text", F.coalesce("text", F.lit("")))
    out = out.withColumn("__digits", F.regexp_like("__text", F.lit("[0-9]")))
    return out.withColumns({f"__{kind}": strict_spans(F.col("__text"), kind) for kind in KINDS})


def fit(documents: DataFrame) -> dict[str, Trees]:
    """Trees by kind, fitted on the strict spans of the documents and their rewritten forms.

    At most ``MOST_CANDIDATES`` of each kind are used, picked by a hash of their context.
    """
    strict = stored(with_strict(documents.select("text")).where(" OR ".join(f"size(__{k}) > 0" for k in KINDS)), "strict")
    trees = {}
    for kind in KINDS:
        own = strict.select(F.inline(examples(F.col("__text"), kind))).orderBy("draw").limit(MOST_CANDIDATES)
        own = stored(own.withColumn("held_out", F.pmod("draw", F.lit(3)) == 0), "candidate-sample")
        if model := fitted_trees(own):
            trees[kind] = model
    return trees


def personal_spans(documents: DataFrame, trees: dict[str, Trees] | None = None) -> DataFrame:
    """``documents`` with ``strict`` and ``spans``: arrays of ``kind, start, end`` by kind, then start.

    ``spans`` holds the strict spans and the candidates that the trees take
    beyond them.  Null and empty texts have none.
    """
    trees = fit(documents) if trees is None else trees
    plain = lambda kind, spans: F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    strict, more = [], []
    for kind in KINDS:
        own = F.col(f"__{kind}")
        strict.append(plain(kind, own))
        more.append(strict[-1])
        if kind in trees:
            # The trees ask for features again and again, so these are worked out first.
            found = in_context(F.col("__text"), candidates(F.col("__text"), kind))
            described = F.transform(found, lambda s: F.struct(
                s["start"].alias("start"), s["end"].alias("end"),
                features(kind, s["found"], s["before"], s["after"]).alias("features")))
            taken = F.filter(described, lambda s: trees[kind].takes(s["features"]))
            more[-1] = F.array_sort(F.concat(strict[-1], plain(kind, taken)))
    return (with_strict(documents).withColumns({"strict": F.concat(*strict), "spans": F.concat(*more)})
            .drop("__text", "__digits", *[f"__{kind}" for kind in KINDS]))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first names all."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        return F.when(span["start"] >= so_far["at"], F.struct(
            span["end"].alias("at"), F.concat(so_far["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("out"),
        )).otherwise(F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), so_far["out"].alias("out")))

    whole = F.aggregate(ordered, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def without_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data replaced in their texts; ``n_chars`` follows where it is a column."""
    names = documents.columns
    marked = personal_spans(documents.select(F.struct("*").alias("__row"), "text"))
    text = redacted(F.col("text"), F.col("spans"))
    marked = marked.select("__row", text.alias("__new"))
    return marked.select(*[
        F.col("__new").alias("text") if c == "text" else
        F.when(F.col("__new").isNotNull(), F.length("__new").cast("long")).otherwise(F.col("__row.n_chars")).alias(c)
        if c == "n_chars" else F.col("__row")[c].alias(c) for c in names])


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data by kind, and a digest of the strict spans."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    return personal_spans(documents).select(
        "doc_id",
        *[F.size(F.filter("strict", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
          for kind in KINDS],
        F.sha2(written(F.col("strict")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
