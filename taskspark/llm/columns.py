"""Columns computed from whole texts in Arrow batches, beside the columns of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string


def with_text_columns(docs: DataFrame, added: str, make: Callable[[Iterator[bytes]], list[pa.Array]],
                      keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` (all by default) and the ``added`` ones.

    ``make`` gets the UTF-8 texts of a batch, empty for null, and returns the
    added columns.  An input column that has the name of an added one is
    replaced.
    """
    new = _parse_datatype_string(added)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    source = docs.select(*keep, *[c for c in ["text"] if c not in keep])
    text = source.columns.index("text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_py() or b"" for x in batch.column(text).cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *make(texts)], [*keep, *new.names])

    return source.mapInArrow(each, StructType([source.schema[c] for c in keep] + new.fields))
