"""Forecasts of collisions from what a ball did up to a position report.

A logistic regression learns from the reports in the first half of every session whether the
ball collided soon after them. It looks at the ball's event-time analytics only, which see
nothing later than the report. Measures are rounded on a logarithmic scale, so that learning
reads one weighted row for each combination of them, however many reports there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinemetrics.operators.motion import BALL, BUCKET_MS, reached_buckets
from kinemetrics.operators.ordered import part_of
from kinemetrics.operators.windows import event_time_analytics
from kinemetrics.sources.tables import shared_dir

MEASURES = ["hits", "quiet", "speed", "mean_speed", "reports"]

#: How strongly weights are drawn to zero, as a number of reports that weigh against them.
PRIOR = 20


def _rounded(measure: str) -> Column:
    return F.round(F.log1p(measure) * 4) / 4


def reports_with_outcome(updates: DataFrame, horizon_ms: int = 5_000, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per position update, copies once: ``seq``, the ball, ``timestampMs``, the measures
    and ``collided``: whether the ball has a collision later than that and at most ``horizon_ms``
    after it, or null if its session ends too early to say.

    ``early`` marks reports whose outcome is known before the middle of their session, ``late``
    those from the middle on. A busy ball is spread over many tasks by time.
    """
    single, bucket_ms = updates.dropDuplicates(["seq", "side"]), max(bucket_ms, horizon_ms)
    seen = event_time_analytics(single, samples=True, kinds=True).select(
        *BALL,
        "timestampMs",
        "seq",
        "collision",
        _rounded("collisionsCount30s").alias("hits"),
        (F.col("collisionsCount30s") == 0).cast("double").alias("quiet"),
        _rounded("currentSpeed").alias("speed"),
        _rounded("avgSpeed10s").alias("mean_speed"),
        _rounded("speedSamples").alias("reports"),
        reached_buckets([0, -horizon_ms], bucket_ms),
    )
    later = Window.partitionBy(*BALL, "_bucket").orderBy(F.desc("timestampMs"))
    next_hit = F.min(F.when(F.col("collision"), F.col("timestampMs"))).over(
        later.rangeBetween(Window.unboundedPreceding, -1)
    )
    reports = seen.withColumn("_next_hit", next_hit).where(
        ~F.col("collision") & (F.col("_bucket") == part_of("timestampMs", bucket_ms))
    )
    spans = updates.groupBy(F.col("sessionId").alias("_session")).agg(
        F.min("timestampMs").alias("_first"), F.max("timestampMs").alias("_last")
    )
    # Doubled times, since the middle may lie between two milliseconds.
    time, middle = F.col("timestampMs"), F.col("_first") + F.col("_last")
    hit = F.coalesce(F.col("_next_hit") - time <= horizon_ms, F.lit(False))
    return reports.join(spans, F.col("sessionId").eqNullSafe(F.col("_session"))).select(
        "seq",
        *BALL,
        "timestampMs",
        *MEASURES,
        F.when(hit, True).when(F.col("_last") - time >= horizon_ms, False).alias("collided"),
        ((time + horizon_ms) * 2 < middle).alias("early"),
        (time * 2 >= middle).alias("late"),
    )


@dataclass(frozen=True)
class Forecast:
    """The log odds of a collision: a constant and a weight for each of the measures."""

    constant: float
    weights: tuple[float, ...] = (0.0,) * len(MEASURES)

    def probability(self) -> Column:
        terms = [F.col(m) * w for m, w in zip(MEASURES, self.weights)]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.constant))))


def fit_forecast(reports: DataFrame) -> Forecast:
    """Learn from reports with a known outcome. Where all had the same one, or there are none,
    every forecast is their share of collisions, with one of either outcome added. The fewer there
    are, the more the weights are held back."""
    known = reports.where("collided IS NOT NULL").groupBy(*MEASURES, F.col("collided").cast("double").alias("label"))
    counts = known.agg(F.count("*").cast("double").alias("weight"))
    hits, misses = counts.agg(
        *[F.coalesce(F.sum(F.when(F.col("label") == x, F.col("weight"))), F.lit(0.0)) for x in (1, 0)]
    ).first()
    if not hits or not misses:
        return Forecast(math.log((hits + 1) / (misses + 1)))
    rows = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(counts)
    model = LogisticRegression(weightCol="weight", regParam=PRIOR / (hits + misses)).fit(rows)
    return Forecast(float(model.intercept), tuple(model.coefficients.toArray().tolist()))


def collision_forecast(updates: DataFrame, horizon_ms: int = 5_000) -> DataFrame:
    """For every position update from the middle of its session on, the ``probability`` that the
    ball collides within ``horizon_ms``, and whether it has ``collided`` (null if unknown)."""
    shared_dir(updates.sparkSession)
    reports = reports_with_outcome(updates, horizon_ms).checkpoint()
    model = fit_forecast(reports.where("early"))
    return reports.where("late").select("seq", *BALL, "timestampMs", model.probability().alias("probability"), "collided")
