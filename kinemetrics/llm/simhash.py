"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has a bit for the majority of its shingles' hashes. Fingerprints within the
wanted distance are found through structured bit masks: every bit position gets a non-zero
binary code of radius + 1 digits, and table v masks out the positions whose code is
orthogonal to v. For any ``radius`` positions some v is orthogonal to all their codes, so two
fingerprints that differ only there agree in that table: no pair is missed.

Work is done on distinct fingerprints, so groups of copies cost nothing extra.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemetrics.llm.rows import map_texts
from kinemetrics.sources.tables import shared_dir

BITS = 64
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles; 0 without words.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer words than a
    shingle is one shingle. A bit is 1 if more than half of the hashes have it.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def add_fingerprints(documents: DataFrame, keep: list[str], text: str = "text", shingle: int = 3):
    """The kept columns and the ``fingerprint`` (a signed 64-bit integer) of every document."""
    return map_texts(
        documents,
        keep,
        text,
        lambda: lambda texts: [(fingerprint(t, shingle),) for t in texts],
        "fingerprint long",
    )


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two values differing in at most ``radius`` bits agree under
    one of them."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    return [
        sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def link_fingerprints(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links (``low``, ``high``) that connect all distinct fingerprints within ``radius`` bits.

    Members of a shared bucket are compared through the values half-way between them: each
    emits the values up to radius / 2 flips away within the masked bits, and those that meet
    in one value are linked to its lowest member. A value can only be met by the fingerprints
    around it, so these groups stay small however large a bucket is. For an odd radius one
    side goes a flip further, and the distance is checked.
    """
    tables = []
    near = (radius + 1) // 2
    for number, mask in enumerate(covering_masks(radius)):
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        flips = [sum(c) for k in range(near + 1) for c in combinations(free, k)]
        tables.append(
            F.struct(
                F.lit(number).alias("number"),
                F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("kept"),
                F.lit([_signed(f) for f in flips]).alias("flips"),
            )
        )
    entries = distinct.select(
        "fingerprint", F.posexplode(F.array([t.dropFields("flips") for t in tables]))
    ).select("fingerprint", "col.number", "col.kept")
    shared = (
        entries.groupBy("number", "kept")
        .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low < high")
        .select("number", "kept")
    )
    flips = F.element_at(F.array([t["flips"] for t in tables]), F.col("number") + 1)
    met = (
        entries.join(shared, ["number", "kept"])
        .withColumn("flip", F.explode(flips))
        .groupBy("number", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between"))
        .agg(F.collect_set("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    if radius % 2:
        pairs = met.withColumn("low", F.explode("members")).withColumn("high", F.explode("members"))
    else:
        pairs = met.withColumn("low", F.array_min("members")).withColumn("high", F.explode("members"))
    distance = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    return pairs.where((F.col("low") < F.col("high")) & (distance <= radius)).select("low", "high").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For every linked value (``node``) the lowest one it is connected to (``root``).

    Alternates two steps until nothing changes: hang every node's higher neighbours on its
    lowest one, then its lower neighbours. Both keep components whole and shorten paths, so
    the number of rounds grows with the logarithm of the longest path. Every round is
    written to the shared checkpoint folder, which also cuts the lineage.
    """
    shared_dir(links.sparkSession)

    def stars(pairs: DataFrame, higher: bool) -> DataFrame:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other"))
        if higher:
            both = both.unionByName(both.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        hung = both.join(lowest, "node").where("other > node" if higher else "other > root")
        out = hung.select(F.col("root").alias("low"), F.col("other").alias("high"))
        if not higher:
            out = out.unionByName(lowest.select(F.col("root").alias("low"), F.col("node").alias("high")))
        return out.where("low < high").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())

    links = links.checkpoint()
    before = state(links)
    while before[0]:
        links = stars(stars(links, True), False).checkpoint()
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())


def near_duplicate_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Per document: its id, ``fingerprint`` and ``component_id``, the smallest id reachable
    over links between fingerprints that differ in at most ``radius`` bits.

    Texts without words share fingerprint 0 and are linked like any others. A null id stays
    in its group but never names it; a group of null ids has a null component. Repeated rows
    each give a row.
    """
    shared_dir(documents.sparkSession)
    prints = add_fingerprints(documents, [doc_id], text, shingle).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first"))
    members = connected_components(link_fingerprints(groups.select("fingerprint"), radius))
    linked = groups.join(members, F.col("fingerprint") == F.col("node"))
    named = linked.groupBy("root").agg(F.min("first").alias("reached"))
    linked = linked.join(named, "root").select("fingerprint", "reached")
    # Written, so that the last join has a shuffle of its own: Spark can then split a fingerprint
    # that many documents share.
    names = (
        groups.join(linked, "fingerprint", "left")
        .select("fingerprint", F.coalesce("reached", "first").alias("component_id"))
        .checkpoint()
    )
    return prints.join(names, "fingerprint", "left").select(doc_id, "fingerprint", "component_id")
