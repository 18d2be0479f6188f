"""Run a Python function over the texts of a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Texts turned into Python strings at a time, which bounds a task's memory.
TEXTS_AT_ONCE = 256


def map_texts(
    rows: DataFrame,
    keep: Sequence[str],
    text: str,
    start: Callable[[], Callable[[list[str]], list[tuple]]],
    values: str,
) -> DataFrame:
    """The ``keep`` columns of every row, then the ``values`` computed from its text.

    ``start`` runs once per task and returns the function that turns a list of texts into
    one tuple per text; ``values`` is the DDL schema of those tuples. A null text is passed
    as an empty one. Values are placed after the kept columns and read by position, so the
    input may have columns of any name. An empty table gives an empty result.
    """
    added = T._parse_datatype_string(values)
    fields = [T.StructField(k, rows.schema[k].dataType, True) for k in keep] + added.fields
    names = [f"c{i}" for i in range(len(fields))]
    types = [to_arrow_type(f.dataType) for f in added.fields]
    kept = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = function([x or "" for x in part.column(kept).to_pylist()])
                made = [pa.array(v, t) for v, t in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays(part.columns[:kept] + made, names)

    source = rows.select(
        *[F.col(k).alias(f"c{i}") for i, k in enumerate(keep)],
        F.col(text).cast("string").alias("text"),
    )
    positional = T.StructType([T.StructField(n, f.dataType, True) for n, f in zip(names, fields)])
    return source.mapInArrow(run, positional).toDF(*[f.name for f in fields])
