"""Run a vectorised Python function over DataFrame columns, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

CHUNK_BYTES = 4 << 20


def text_slices(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """(start, end) row ranges of a string column holding about ``most`` bytes each.

    A single longer text makes a range of its own, so texts are never cut.
    """
    start = held = 0
    for i, size in enumerate(pa.compute.fill_null(pa.compute.binary_length(column), 0).to_pylist()):
        if i > start and held + size > most:
            yield start, i
            start, held = i, 0
        held += size
    if len(column) > start:
        yield start, len(column)


def with_text_columns(
    df: DataFrame, text_col: str, new_columns: str, make: Callable[[], Callable[[list[str]], Sequence[pa.Array]]]
) -> DataFrame:
    """``df`` with columns computed from one text column by Python, in bounded chunks.

    ``make`` runs once per task and returns the function that turns a list of
    texts (NULL as '') into one Arrow array per column of ``new_columns``, a DDL
    string. Columns of ``df`` that have the name of a new one are replaced.
    """
    added = _parse_datatype_string(new_columns)
    names = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in names]
    feed = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("__text"))
    schema = StructType([*[df.schema[c] for c in kept], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            texts = batch.column(len(kept))
            for a, b in text_slices(texts):
                new = compute([t or "" for t in texts.slice(a, b - a).to_pylist()])
                columns = [batch.column(i).slice(a, b - a) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, *new], names=schema.names)

    return feed.mapInArrow(run, schema)
