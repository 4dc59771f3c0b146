"""Apply Python functions to texts in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_LENGTH = 2_000_000


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def map_chunks(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply ``kernel`` to chunks of texts or lists with a total length of about ``CHUNK_LENGTH``.

    Individual values are never split across chunks.
    """

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_nested(batch.type)
                else pc.binary_length
            )
            chunk_ids = (
                np.cumsum(length_func(batch).fill_null(0).to_numpy()) // CHUNK_LENGTH
            )
            starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
            yield from (
                kernel(batch[start:end])
                for start, end in pairwise([*starts, len(batch)])
            )

    return apply(column)


def map_texts(
    func: Callable[[bytes], object], return_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each full text, treating null as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return map_chunks(
        lambda texts: pa.array([func(raw) for raw in texts.to_pylist()], arrow_type),
        return_type,
        to_utf8_bytes(text_col),
    )
