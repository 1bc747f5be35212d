"""Running a Python function over the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Texts handed to a function at once hold about this many bytes; a longer text comes alone.
SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Splits a string array into (start, end) stretches of about ``limit`` bytes."""
    start = size = 0
    for i, n in enumerate(pyarrow.compute.binary_length(texts).to_pylist()):
        if size and size + (n or 0) > limit:
            yield start, i
            start, size = i, 0
        size += n or 0
    if start < len(texts):
        yield start, len(texts)


def map_texts(
    df: DataFrame, text_col: str, schema: str, prepare: Callable[[], Callable[[list[str]], list[list]]]
) -> DataFrame:
    """The other columns of ``df`` next to what a function makes of its texts.

    ``prepare`` runs once per task and returns the function. That takes a list of texts,
    null ones as '', and returns one list of values per column of ``schema``. Columns of ``df`` with these names are replaced.
    """
    made_fields = T._parse_datatype_string(schema).fields
    kept = [c for c in df.columns if c not in (text_col, *[f.name for f in made_fields])]
    out = T.StructType([*df.select(*kept).schema.fields, *made_fields])
    types = [to_arrow_type(f.dataType) for f in made_fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            texts = batch.column(text_col)
            for start, end in slices(texts):
                part = batch.slice(start, end - start)
                made = function([t or "" for t in part.column(text_col).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(*x) for x in zip(made, types)], names=out.names
                )

    return df.mapInArrow(run, out)
