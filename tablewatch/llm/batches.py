"""Add columns to a DataFrame by a function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

#: Rows handled at once, so that a task holds little beside its batch of input.
SLICE_ROWS = 500


def add_columns(rows: DataFrame, columns: str, start: Callable[[], Callable], *,
                keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns of ``rows`` and the new ``columns`` (a schema string).

    Each task calls ``start()`` once; what it returns maps a record batch to the
    new columns' arrays. An empty table gives an empty result."""
    added = _parse_datatype_string(columns)
    fields = [rows.schema[name] for name in keep] + list(added)
    names = [field.name for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                new = list(compute(part))
                yield pa.RecordBatch.from_arrays([part[name] for name in keep] + new, names)

    return rows.mapInArrow(run, StructType(fields))
