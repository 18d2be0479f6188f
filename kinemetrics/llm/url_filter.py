"""Decide which web addresses to crawl: rules first, a learned score for the rest.

A rule names a host, with its subdomains, and the start of a path; the longest fitting rule
wins. Addresses that no rule fits are judged by logistic regression on hashed character
n-grams of host and path, trained from a small labelled table of addresses. Rules, features
and scores are SQL expressions and Spark ML stages; no row passes through Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every rule is a part of the expression that judges a row.
MAX_RULES = 500
NGRAM = 4
FEATURES = 1 << 14


@dataclass(frozen=True)
class Rule:
    """``where`` is a host and the start of a path, such as ``example.com/en/``."""

    allow: bool
    where: str


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; the limit is {MAX_RULES}")
    cases = []
    for rule in sorted(rules, key=lambda r: (-len(r.where), r.where)):
        name, slash, rest = rule.where.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + rest)
        verdict = F.lit("allow" if rule.allow else "block")
        cases.append(F.when(fits, F.struct(F.lit(rule.where).alias("rule"), verdict.alias("verdict"))))
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _features(rows: DataFrame, host: str, path: str) -> DataFrame:
    """Hashed n-grams of ``^host^`` and ``path``, both marked so that they don't mix."""

    def grams(text: Column, mark: str) -> Column:
        at = F.sequence(F.lit(1), F.greatest(F.length(text) - NGRAM + 1, F.lit(1)))
        return F.transform(at, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(NGRAM))))

    # Numbers name single pages; their digits say nothing about others.
    shape = F.regexp_replace(F.col(path), "[0-9]+", "0")
    marked = F.concat(F.lit("^"), F.col(host), F.lit("^"))
    grams_of = rows.withColumn("_grams", F.concat(grams(marked, "h"), grams(shape, "p")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features").transform(grams_of)


def fit_url_model(labelled: DataFrame, url: str = "url", blocked: str = "blocked") -> LogisticRegressionModel:
    """Train on a small table of addresses with a label: blocked (1) or not (0)."""
    rows = labelled.where(F.col(blocked).isNotNull()).select(
        host_of(F.col(url)).alias("_host"),
        path_of(F.col(url)).alias("_path"),
        F.col(blocked).cast("double").alias("_label"),
    )
    features = _features(rows, "_host", "_path").coalesce(1)
    return LogisticRegression(
        featuresCol="_features", labelCol="_label", regParam=0.01, maxIter=50
    ).fit(features)


def judge_urls(
    pages: DataFrame, keep: list[str], rules: list[Rule], model: LogisticRegressionModel, url: str = "url"
) -> DataFrame:
    """Per page: the kept columns, ``host``, ``path``, the fitting ``rule`` (or null), the
    ``verdict`` (allow or block) and ``block_score``, the model's probability of a block.

    An address that is null or has no ``://`` has an empty host and path, fits no rule and is
    judged by the model like any other.
    """
    kept = [F.col(k).alias(f"_kept{i}") for i, k in enumerate(keep)]
    parts = pages.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    model = model.copy().setFeaturesCol("_features").setProbabilityCol("_probability")
    scored = model.setPredictionCol("").setRawPredictionCol("").transform(_features(parts, "host", "path"))
    score = vector_to_array("_probability")[1]
    fits = fitting_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(fits["verdict"], F.when(score >= 0.5, "block").otherwise("allow"))
    return scored.select(
        *[F.col(f"_kept{i}").alias(k) for i, k in enumerate(keep)],
        "host",
        "path",
        fits["rule"].alias("rule"),
        verdict.alias("verdict"),
        score.alias("block_score"),
    )
