"""Reading document tables and running text functions over them in bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moatline.session import run_dir

#: Characters of text handed to a text function at once (a longer text goes alone).
SLICE_CHARS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``; the path may be in any store that Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that its last column (the text) stays within ``SLICE_CHARS`` a piece."""
    lengths = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(batch.num_columns - 1)), 0))
    start = held = 0
    for row, length in enumerate(lengths):
        if row > start and held + length > SLICE_CHARS:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += int(length)
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(df: DataFrame, keep: list[str], text_col: str, schema: str,
              make: Callable[[], Callable[[list], dict]]) -> DataFrame:
    """One output row per document: the ``keep`` columns and what a text function computes.

    ``make()`` runs once per task and returns ``fn(texts) -> {column: values}``
    with one value per text, for the columns named in ``schema``.  Only the
    named columns are read, so other columns of ``df`` can have any name.
    """
    wanted = df.select(*keep, text_col)
    out = StructType(wanted.schema.fields[:len(keep)] + StructType.fromDDL(schema).fields)
    names = out.names[len(keep):]
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make()
        for batch in batches:
            for part in slices(batch):
                made = fn(part.column(len(keep)).to_pylist())
                arrays = [part.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                arrays += [pa.array(made[n], type=arrow.field(n).type) for n in names]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return wanted.mapInArrow(run, out)


def explode_texts(df: DataFrame, keep: list[str], text_col: str, schema: str,
                  make: Callable[[], Callable[[list], tuple[np.ndarray, dict]]]) -> DataFrame:
    """Several output rows per document.

    ``fn(texts)`` returns the row's document (its index in ``texts``) for
    every output row, and the columns named in ``schema``.
    """
    wanted = df.select(*keep, text_col)
    out = StructType(wanted.schema.fields[:len(keep)] + StructType.fromDDL(schema).fields)
    names = out.names[len(keep):]
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make()
        for batch in batches:
            for part in slices(batch):
                rows, made = fn(part.column(len(keep)).to_pylist())
                rows = pa.array(rows, type=pa.int64())
                arrays = [part.column(i).cast(arrow.field(i).type).take(rows) for i in range(len(keep))]
                arrays += [pa.array(made[n], type=arrow.field(n).type) for n in names]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return wanted.mapInArrow(run, out)


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text: runs without ASCII white space (a null text has none)."""
    return text.encode().split() if text else []


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Cuts the lineage so that later steps, and repeats after a lost executor,
    read the stored rows instead of computing them again.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
