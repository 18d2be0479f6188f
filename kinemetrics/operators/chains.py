"""Chain reactions: collisions that follow one another from ball to ball."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemetrics.functions.columns import valid_collision
from kinemetrics.operators.ordered import part_of, previous_value
from kinemetrics.sources.tables import shared_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for every node of the links (``a``,
    ``b``).

    Each round ties the greater neighbours of every node, then the smaller ones, to the smallest
    of them. That keeps groups whole and shortens paths, so the number of rounds grows with the
    logarithm of the longest path. Rounds are written to the shared folder.
    """
    shared_dir(links.sparkSession)

    def tie(edges: DataFrame, greater: bool) -> DataFrame:
        """Edges point from a node (``a``) to a smaller one (``b``)."""
        if greater:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        tied = edges.join(smallest, "a").where(F.col("b") > F.col("a" if greater else "root"))
        tied = tied.select(F.col("b").alias("a"), F.col("root").alias("b"))
        if not greater:
            tied = tied.unionByName(smallest.select("a", F.col("root").alias("b")))
        return tied.where("a > b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    pointed = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = pointed.distinct().checkpoint()
    last = None
    while (now := state(edges)) != last:
        last = now
        edges = tie(tie(edges, True), False).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def collision_chains(collisions: DataFrame, link_ms: int = 100, bucket_ms: int = 3_600_000) -> DataFrame:
    """Groups of at least two collisions of a session, linked where they share a ball and are at
    most ``link_ms`` apart: ``first_seq``, ``sessionId``, ``start_ms``, ``end_ms``, ``collisions``,
    ``balls``.

    Collisions of the same balls (in either order) at the same time are one. In time order, a
    ball's collisions form runs without a longer pause, and a run hangs together by itself. So
    it is enough to link each collision to the first one of the runs that it is in, at most two.
    """
    balls = F.array_sort(F.array("ballAId", "ballBId"))
    single = (
        collisions.where(valid_collision())
        .groupBy("sessionId", "timestampMs", balls.alias("pair"))
        .agg(F.min("seq").alias("seq"))
    )
    hits = single.select("sessionId", "timestampMs", "seq", F.explode(F.array_distinct("pair")).alias("ballId"))
    hits = hits.where(F.col("ballId").isNotNull()).withColumn("_part", part_of("timestampMs", bucket_ms))
    ball, order = ["sessionId", "ballId"], ["timestampMs", "seq"]
    timed = previous_value(hits, ball, "_part", order, F.col("timestampMs"), how="max", out="_before")
    pause = F.coalesce(F.col("timestampMs") - F.col("_before") > link_ms, F.lit(True))
    timed = timed.withColumn("_begin", F.when(pause, F.struct(*order)))
    runs = previous_value(timed, ball, "_part", order, F.col("_begin"), how="max", out="_run")
    links = runs.select(F.col("seq").alias("a"), F.coalesce("_begin", "_run")["seq"].alias("b"))
    groups = connected_groups(links)
    members = single.join(groups, F.col("seq") == F.col("node"))
    return (
        members.select("root", "sessionId", "timestampMs", "seq", F.explode("pair").alias("ballId"))
        .groupBy("root")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min("sessionId").alias("sessionId"),
            F.min("timestampMs").alias("start_ms"),
            F.max("timestampMs").alias("end_ms"),
            F.count_distinct("seq").alias("collisions"),
            F.count_distinct("ballId").alias("balls"),
        )
        .drop("root")
    )
