"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables_dir) and returns what is left of the documents, which
is written as Parquet and read again for the next one. Documents may have columns of any
name besides those used here; repeated rows and null ids are handled row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemetrics.llm import byte_bpe, decontamination, jobs, quality, secret_scan, simhash
from kinemetrics.sources.tables import new_work_dir, read_table

#: Names for what is added to documents on the way; they don't leave a stage.
ROW, DOCUMENT = "_pipeline_row", "_pipeline_document"


def _packed(docs: DataFrame) -> DataFrame:
    """Each document as one value beside what stages read, so that no column name can clash."""
    return docs.select(F.struct("*").alias(DOCUMENT), "text", "lang", "source")


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the base rules or the voting rules judge to be bad."""
    model = quality.fit_quality_model(quality.measure_quality(docs, []))
    judged = quality.judge_quality(quality.measure_quality(_packed(docs), [DOCUMENT]), model)
    return judged.where("kept").select(f"{DOCUMENT}.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group whose fingerprints differ by two bits at most."""
    # Written once: numbers given anew by a second scan can differ, as its splits depend on the
    # cores that are there at that moment.
    path = f"{new_work_dir(spark, 'numbered')}/documents"
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicate_groups(rows.select(ROW, "text"), ROW, shingle=3, radius=2)
    first = groups.where(F.col(ROW) == F.col("component_id")).select(ROW)
    return rows.join(first, ROW, "left_semi").drop(ROW)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents of which benchmark items make up a twentieth or more."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    found = decontamination.find_benchmark_text(_packed(docs), benchmark, [DOCUMENT])
    return found.where(~decontamination.contaminated()).select(f"{DOCUMENT}.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; ``n_chars`` follows the new text."""
    # Documents travel with their spans, so no offset can meet another document's text.
    found = secret_scan.scan_secrets(_packed(docs), [DOCUMENT])
    old, spans = F.col(DOCUMENT), F.col("spans")
    new = {"text": secret_scan.redact(old["text"], spans)}
    if "n_chars" in docs.columns:
        length = F.length(new["text"]).cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.size(spans) > 0, length).otherwise(old["n_chars"])
    return found.select(*[new.get(name, old[name]).alias(name) for name in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the token ids (little-endian unsigned 32-bit integers)."""
    return byte_bpe.encode_texts(
        docs,
        ["doc_id"],
        jobs.tokenizer_path("byte_bpe_50k.tiktoken"),
        digest=_ids_if_exact,
        values="n_tokens long, ids binary, exact boolean",
    )


def _ids_if_exact(text: str, ids: bytes, decoded: bytes) -> tuple:
    return len(ids) // 4, ids, decoded == text.encode()


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole documents table; intermediate tables go to the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
