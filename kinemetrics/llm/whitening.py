"""Whiten embeddings: strongest components first, each with variance one and no correlation.

Vectors are read as whole numbers (256ths), and every different vector counts once towards the
covariance. Centred rows are indexed into the blocks of a distributed block matrix; the matrix
times its transpose gives the scatter, whose eigenvectors are found on one machine (it has as
many rows as a vector has entries), and the rows times the whitening matrix are the result.

Block matrices send whole blocks over the network. Two steps keep that small: for the scatter,
a block is replaced by its triangular factor, which has the same scatter and as few rows as
columns; for the result, rows travel less the whole part of the mean, as small whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinemetrics.sources.sinks import write_and_read
from kinemetrics.sources.tables import new_work_dir

#: Entries are multiplied by this and rounded down.
SCALE = 256
#: Rows of a block.
BLOCK_ROWS = 2_048


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length, one to a row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whole_vectors(embeddings: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``part`` and ``at`` (the row's number in its part), ``id`` and ``x``, the vector in whole
    256ths. Rows with a null vector, an entry that is null, not finite or beyond 2^22, or no entry are
    left out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            column = batch.column(1)
            lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
            with np.errstate(invalid="ignore"):
                x = np.floor(entries * SCALE)
                good = np.abs(x) < 2**30
            ends = np.cumsum(lengths)
            bad = np.concatenate([[0], np.cumsum(~good)])
            rows = np.flatnonzero((lengths > 0) & (bad[ends] == bad[ends - lengths]))
            chosen = np.isin(np.repeat(np.arange(len(lengths)), lengths), rows)
            offsets = np.concatenate([[0], np.cumsum(lengths[rows])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(x[chosen].astype(np.int32)))
            columns = [pa.array(np.full(len(rows), part, np.int32)), pa.array(np.arange(at, at + len(rows)))]
            at += len(rows)
            yield pa.RecordBatch.from_arrays([*columns, batch.column(0).take(pa.array(rows)), lists], names)

    names = ["part", "at", "id", "x"]
    kind = embeddings.schema[vec_id].dataType.simpleString()
    source = embeddings.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return source.mapInArrow(read, f"part int, at long, id {kind}, x array<int>")


@dataclass(frozen=True)
class Whitening:
    """``n`` different vectors with ``sums`` per entry; ``matrix`` turns a centred vector into its
    strongest components, whose shares of all variance are ``explained``."""

    n: int
    sums: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _matrix(batch.column(0)).sum(0, dtype=np.int64)
            entry = pa.array(np.arange(len(sums)), pa.int32())
            rows = pa.array(np.full(len(sums), batch.num_rows))
            yield pa.RecordBatch.from_arrays([entry, pa.array(sums), rows], ["entry", "s", "n"])

    found = vectors.select("x").mapInArrow(add, "entry int, s long, n long")
    rows = found.groupBy("entry").agg(F.sum("s"), F.sum("n")).orderBy("entry").collect()
    return rows[0][2], np.array([r[1] for r in rows])


def _block_matrix(blocks: DataFrame, rows: int, columns: int, last: int) -> BlockMatrix:
    """``block`` numbers with their ``data`` by column, one below the other."""
    matrices = blocks.rdd.map(lambda b: ((b["block"], 0), DenseMatrix(rows, columns, b["data"])))
    return BlockMatrix(matrices, rows, columns, (last + 1) * rows, columns)


def _scatter(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The centred vectors' matrix, transposed, times itself."""
    size = len(mean)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = np.zeros((size, size))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = _matrix(batch.column(0).slice(at, BLOCK_ROWS)) - mean
                left = np.linalg.qr(np.concatenate([left, rows]), mode="r")
        block = pa.array([TaskContext.get().partitionId()], pa.int32())
        yield pa.RecordBatch.from_arrays([block, pa.array([left.ravel("F")])], ["block", "data"])

    factors = vectors.select("x").mapInArrow(reduce, "block int, data array<double>")
    parts = vectors.rdd.getNumPartitions()
    matrix = _block_matrix(factors, size, size, parts - 1)
    # The whole product is one block. Splitting the sum over the rows, which only the JVM's
    # method offers, keeps one task from getting all of them.
    wrapper = matrix.transpose()._java_matrix_wrapper
    product = wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, max(1, round(parts**0.5)))
    return BlockMatrix(product, size, size).toLocalMatrix().toArray()


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Learn from a table of different vectors ``x`` of one length, read three times."""
    n, sums = _sums(vectors)
    values, directions = np.linalg.eigh(_scatter(vectors, sums / n) / n)
    strongest = np.argsort(-values, kind="stable")[:components]
    total = np.maximum(values, 0).sum()
    chosen = values[strongest]
    varied = chosen > 1e-12 * total
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, chosen, 1)), 0)
    share = np.where(varied, chosen, 0) / (total or 1)
    return Whitening(n, sums, directions[:, strongest] * scale, share)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    size = model.matrix.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = (_matrix(batch.column(0)) - model.mean) @ model.matrix
            y = np.concatenate([y, np.ones((len(y), 1))], axis=1)
            sums = (y.T @ y).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["at", "s"])

    rows = vectors.select("x").mapInArrow(products, "at long, s double").groupBy("at").agg(F.sum("s")).collect()
    sums = np.array([s for _, s in sorted(map(tuple, rows))]).reshape(size + 1, size + 1) / model.n
    covariance = sums[:size, :size] - np.outer(sums[size, :size], sums[size, :size])
    return float(np.abs(covariance - np.eye(size)).max())


def _project(rows: DataFrame, model: Whitening, parts: int) -> DataFrame:
    """``part``, ``at`` and ``y``, the components of every row, by block matrix multiplication."""
    size, components = model.matrix.shape
    whole = np.round(model.mean)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block may arrive in pieces. Their missing rows are zero, and products are added up.
        current, data = None, np.zeros((BLOCK_ROWS, size))
        for batch in batches:
            part, at = (batch.column(i).to_numpy().astype(np.int64) for i in (0, 1))
            number = part + parts * (at // BLOCK_ROWS)
            x = _matrix(batch.column(2)) - whole
            cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
            for low, high in zip(cuts, cuts[1:]):
                if number[low] != current:
                    if current is not None:
                        yield block(current, data)
                    current, data = number[low], np.zeros((BLOCK_ROWS, size))
                data[at[low:high] % BLOCK_ROWS] = x[low:high]
        if current is not None:
            yield block(current, data)

    def block(number: int, data: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([data.ravel("F")])], ["block", "data"])

    spark = rows.sparkSession
    last = rows.agg(F.max(F.col("part") + parts * F.floor(F.col("at") / BLOCK_ROWS))).first()[0]
    made = rows.select("part", "at", "x").mapInArrow(blocks, "block int, data array<double>")
    whitening = DenseMatrix(size, components, model.matrix.ravel("F"))
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), size, components, size, components)
    product = _block_matrix(made, BLOCK_ROWS, size, last).multiply(right)
    rest = (model.mean - whole) @ model.matrix

    def components_of(entry: tuple) -> tuple:
        (number, _), found = entry
        return number % parts, number // parts * BLOCK_ROWS, (found.toArray() - rest).tolist()

    found = spark.createDataFrame(product.blocks.map(components_of), "part int, first long, y array<array<double>>")
    return found.select("part", "first", F.posexplode("y").alias("place", "y")).select(
        "part", (F.col("first") + F.col("place")).alias("at"), "y"
    )


def _deviations(rows: DataFrame, model: Whitening) -> DataFrame:
    """``part``, ``at``, ``id`` and the squared distance from the mean, times n squared."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _matrix(batch.column(3)).astype(np.int64) * model.n - model.sums
            columns = [*batch.columns[:3], pa.array((apart * apart).sum(1))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "at", "id", "deviation"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("part", "at", "id", "x").mapInArrow(measure, f"part int, at long, id {kind}, deviation long")


def whiten(embeddings: DataFrame, vec_id: str, vector: str, components: int = 4) -> DataFrame:
    """One row per vector and component (from 1, by falling variance): the id, ``component``,
    ``n`` (different vectors), ``deviation`` (squared distance of n times the vector from the sum
    of all), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (see there).

    Vectors without a finite number in every entry are left out, and so are those of another
    length than most have (of equally frequent lengths the greatest counts). Repeated rows each
    give rows. Components without variance are 0. No usable vector gives no rows.
    """
    spark: SparkSession = embeddings.sparkSession
    folder = new_work_dir(spark, "whitening")
    rows = write_and_read(spark, whole_vectors(embeddings, vec_id, vector), f"{folder}/rows")
    lengths = rows.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n"), F.max("part").alias("part")).collect()
    fields = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not lengths:
        id_field = T.StructField(vec_id, embeddings.schema[vec_id].dataType)
        return spark.createDataFrame([], T.StructType([id_field, *T._parse_datatype_string(fields).fields]))
    length = max(lengths, key=lambda r: (r["n"], r["length"]))["length"]
    rows = rows.where(F.size("x") == length)
    different = write_and_read(spark, rows.select("x").distinct(), f"{folder}/different")
    model = fit_whitening(different, components)
    found = _deviations(rows, model).join(_project(rows, model, 1 + max(r["part"] for r in lengths)), ["part", "at"])
    shares = F.array(*[F.lit(float(x)) for x in model.explained])
    return found.select("id", "deviation", F.posexplode("y").alias("place", "whitened")).select(
        F.col("id").alias(vec_id),
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(identity_error(different, model)).alias("identity_error"),
    )
