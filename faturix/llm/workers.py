"""Helpers for running vectorized Arrow UDFs over a text column in size-bounded slices."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from faturix.llm.columns import sanitize_text
from faturix.runtime.shipping import ship_package

# A task holds one batch and processes it by slice, so memory use is a small multiple of these or of its longest text.
BATCH_BYTES = 8 << 20
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def resolve_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``slice_bytes`` from non-null string, binary or list values, never splitting a value."""
    lengths = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )(values).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
    )
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set a small Arrow batch size unless one is already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_slices(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply ``func`` to each slice in an Arrow UDF. It must return one ``return_type`` result per input value."""
    prepare_workers(SparkSession.active())

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch_slice) for batch_slice in iter_slices(batch)]
        )

    return F.arrow_udf(process_batch, return_type)(values)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply :func:`map_slices` to a text column, treating null as an empty string."""
    return map_slices(func, sanitize_text(text), return_type)
