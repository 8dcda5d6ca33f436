"""Helpers shared by the text operators: per-batch Python steps and stored intermediate tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tradewind.session import scratch_path, ship_library


BYTES_AT_ONCE = 1 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Cuts the lineage: a lost executor rereads the table instead of recomputing
    it, and the planner knows the table's real size when it picks a join.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _plain_files(df: DataFrame) -> bool:
    """Whether ``df`` is a table that one Spark job wrote, as the numbers in its file names tell."""
    if df._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        return False
    named = [re.search(r"/part-(\d+)-[^/]*-c(\d+)[^/]*$", f) for f in df.inputFiles()]
    numbers = {(int(m[1]), int(m[2])) for m in named if m}
    return len(numbers) == len(named) and all(part < 1 << 24 and more < 1 << 7 for part, more in numbers)


def numbered(df: DataFrame, key: str) -> DataFrame:
    """Add column ``key``, a number for each row that stays the same whenever the rows are read again.

    For a stored table it is made of the file's number and the row's place in
    the file, so that nothing is copied.  Any other input is stored first.
    """
    if _plain_files(df):
        file = F.col("_metadata.file_name")
        number = F.regexp_extract(file, r"^part-(\d+)-", 1).cast("long") * (1 << 39)
        number += F.regexp_extract(file, r"-c(\d+)[^-]*$", 1).cast("long") * (1 << 32)
        return df.select("*", (number + F.col("_metadata.row_index")).alias(key))
    return stored(df.withColumn(key, F.monotonically_increasing_id()), "numbered-rows")


def pieces(batch: pa.RecordBatch, text: str, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; a longer text is a run of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths, dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def map_texts(df: DataFrame, text: str, compute: Callable[[list[str]], Sequence[list]], fields: str) -> DataFrame:
    """Replace column ``text`` by the columns ``fields`` (a DDL string) computed from it.

    ``compute`` gets about a megabyte of texts at a time, null as the empty text,
    and returns one list of values per field.  The other columns pass through.
    """
    ship_library(df.sparkSession)
    new = StructType.fromDDL(fields)
    kept = [f for f in df.schema.fields if f.name != text]
    types = [to_arrow_type(f.dataType) for f in new.fields]
    names = [f.name for f in kept] + [f.name for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in pieces(whole, text)):
            columns = [batch.column(f.name) for f in kept]
            texts = [t or "" for t in batch.column(text).to_pylist()]
            values = compute(texts)
            columns += [pa.array(v, type=t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return df.mapInArrow(run, StructType(kept + new.fields))


def runs_of(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Cut sorted batches into one table per run of equal ``keys``, across batch borders."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        values = list(zip(*(table.column(k).to_pylist() for k in keys)))
        start = 0
        for i, value in enumerate(values):
            if value != last:
                if i > start:
                    held.append(table.slice(start, i - start))
                if held:
                    yield pa.concat_tables(held)
                held, start, last = [], i, value
        if start < len(values):
            held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held)
