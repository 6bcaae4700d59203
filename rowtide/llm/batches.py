"""Apply Python functions to Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.texts import null_to_empty

# Intermediate arrays scale with the slice size, so this bounds a Python worker's memory usage.
SLICE_BYTES = 3 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Split rows by size into contiguous slices that exceed ``SLICE_BYTES`` by at most one row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF returning one value of SQL type ``return_type`` per full text.

    Nulls are passed as empty strings, and invalid UTF-8 is replaced with U+FFFD. If the session has
    no Arrow batch size configured, it is set to ``SLICE_BYTES``, because both the JVM and the Python
    worker buffer several batches.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)

    @F.arrow_udf(return_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts).to_numpy()):
                yield func(texts[row_slice])

    return map_texts_udf(F.make_valid_utf8(null_to_empty(text)))


def to_utf8_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
