"""The corpus operators applied to the stored tables, one compact row per document or page.

Every job is a function of (spark, tables_dir). Long results (token ids, spans, texts) are
reduced to counts and digests here; the operators themselves return them whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemetrics.llm import (
    byte_bpe,
    class_lm,
    collocations,
    decontamination,
    html_text,
    line_dedup,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    url_filter,
    whitening,
)
from kinemetrics.sources.tables import read_table, shared_dir


#: Parts of the web that are crawled or left alone whatever the model says.
URL_RULES = [
    url_filter.Rule(True, "com/"),
    url_filter.Rule(False, "example.com/en/"),
    url_filter.Rule(True, "www.example.com/en/"),
    url_filter.Rule(False, "net/es/"),
    url_filter.Rule(False, "net/fr/"),
]


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    documents = read_table(spark, tables_dir, "documents")
    counts = token_counts.count_tokens(documents, ["doc_id"], tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    documents = read_table(spark, tables_dir, "documents")
    benchmark = read_table(spark, tables_dir, "benchmark")
    found = decontamination.find_benchmark_text(documents, benchmark, ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
        "spans",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, posterior quality and the decision to keep every document."""
    shared_dir(spark)
    documents = read_table(spark, tables_dir, "documents")
    measured = quality.measure_quality(documents, ["doc_id"]).checkpoint()
    return quality.judge_quality(measured, quality.fit_quality_model(measured))


def _null_unless(name: str) -> Callable[[Column], Column]:
    return lambda kind: F.when(kind == name, kind)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the certain kinds, all spans."""
    documents = read_table(spark, tables_dir, "documents")
    found = secret_scan.scan_secrets(documents, ["doc_id"])
    names = [kind.name for kind in secret_scan.BASE_KINDS]
    base = F.filter("spans", lambda x: x["kind"].isin(names))
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [
        F.size(F.array_compact(F.transform(kinds, _null_unless(name)))).cast("long").alias(f"n_{name}")
        for name in names
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x["live"])).cast("long").alias("n_live"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _digest(text: str, ids: bytes, decoded: bytes) -> tuple:
    return len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded).hexdigest()


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    return byte_bpe.encode_texts(
        read_table(spark, tables_dir, "documents"),
        ["doc_id"],
        tokenizer_path("byte_bpe_50k.tiktoken"),
        digest=_digest,
        values="n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under word frequencies and under the class model,
    both learned from six sevenths of the documents."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = class_lm.fold(F.col("doc_id"), 7) == 2
    model, counts = class_lm.fit(documents.where(~held_out).select("text"))
    scored = class_lm.score(documents, model, counts, "doc_id")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is toxic, learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = class_lm.fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity_model(documents, labels.where(~held_out))
    scored = toxicity.score_toxicity(documents, model, ["doc_id"])
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))


def _kept_digest(text: str, stays: np.ndarray) -> tuple:
    kept = line_dedup.kept_text(text, stays)
    return len(stays), int((~stays).sum()), sha256(kept.encode()).hexdigest()


def unshared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them ten or more documents share, and a digest of
    the text without those."""
    return line_dedup.deduplicate_lines(
        read_table(spark, tables_dir, "documents"),
        ["doc_id"],
        least=10,
        result=_kept_digest,
        values="n_lines long, n_dropped long, kept_sha256 string",
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")


def page_main_text(spark: SparkSession, tables_dir: str, model: html_text.BlockModel) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return html_text.extract_main_text(pages, model, ["page_id", "url"])


def page_url_verdicts(spark: SparkSession, tables_dir: str, labelled: DataFrame) -> DataFrame:
    """Whether to crawl every page's address: by ``URL_RULES``, else by a model trained on the
    ``labelled`` addresses (``url``, ``blocked``)."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, ["page_id"], URL_RULES, url_filter.fit_url_model(labelled))
