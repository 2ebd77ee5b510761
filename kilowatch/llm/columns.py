"""Column expressions for text, and helpers for wrapping Arrow functions as UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kilowatch.workspace import distribute_library

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 2048


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def content_hash(text: Column | str) -> Column:
    """Return the text's SHA-256 truncated to 128 bits, as a shuffle key. Null hashes as empty."""
    return F.unhex(F.substring(F.sha2(or_empty(text), 256), 1, 32))


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in a UDF that receives its arguments as Arrow arrays."""
    distribute_library(SparkSession.active())

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(apply_to_batch, return_type)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
    block_rows: int = BLOCK_ROWS,
) -> Column:
    """Apply ``func`` to blocks of texts to get one value per text. Nulls are passed as empty.

    To bound memory use, a block holds about ``block_bytes`` of whole texts, or one longer text.
    """

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(map(func, _blocks(texts, block_bytes, block_rows)))

    return make_arrow_udf(apply_to_blocks, return_type)(or_empty(text))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def _blocks(texts: pa.Array, block_bytes: int, block_rows: int) -> Iterator[pa.Array]:
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    start = 0
    while start < len(texts):
        rows_in_budget = (
            np.searchsorted(offsets, offsets[start] + block_bytes, "right") - 1 - start
        )
        n_rows = int(np.clip(rows_in_budget, 1, block_rows))
        yield texts.slice(start, n_rows)
        start += n_rows
