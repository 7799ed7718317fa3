"""Helpers for stages that work on Arrow batches of documents inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_ROWS = 256


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or with underscores appended while ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so little text is unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def append_column(
    df: DataFrame,
    field: StructField,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Array]],
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with one more column, computed from the text column batch by batch.

    ``compute`` gets one-column batches of texts and yields one array for each.
    ``keep`` names the columns to return beside the new one (all by default).
    """
    kept = list(df.columns if keep is None else keep)
    read = df.select(*kept, *([] if text in kept else [text]))
    schema = StructType([*(read.schema[c] for c in kept), field])
    where = read.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def texts() -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                waiting.append(batch)
                yield pa.RecordBatch.from_arrays([batch.column(where)], ["text"])

        for column in compute(texts()):
            batch = waiting.pop(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], column], [*kept, field.name])

    return read.mapInArrow(run, schema)
