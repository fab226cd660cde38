"""Vectorized helpers for processing batches of text as one byte array, and for building Arrow UDFs on them."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from earshot.functions.batches import find_runs

# Approximate bytes of text processed at a time, regardless of Spark's batch size. Longer texts are not split.
CHUNK_BYTES = 1 << 19

WHITE_SPACE = b" \t\n\v\f\r"
NON_ASCII = bytes(range(128, 256))
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# 2^64 divided by the golden ratio, the standard constant for multiplicative (Fibonacci) hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps a chunk of non-null texts to one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)]
        )

    # Mark as nondeterministic so the optimizer cannot duplicate the call in a filter and process each text twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices that split non-null texts into chunks of about ``chunk_bytes``."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    for start, length in zip(*find_runs((np.cumsum(sizes) - sizes) // chunk_bytes)):
        yield slice(start, start + length)


def encode_texts(texts: pa.Array) -> list[bytes]:
    """Convert non-null texts to UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def decode_texts(texts: pa.Array) -> list[str]:
    """Convert non-null texts to Python strings, substituting the replacement character for invalid UTF-8."""
    return [text.decode(errors="replace") for text in encode_texts(texts)]


def concat_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a newline after each, returning the byte array and the text boundary offsets."""
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), np.cumsum(
        [0, *(len(text) + 1 for text in texts)]
    )


def build_byte_class_table(*classes: bytes) -> np.ndarray:
    """Build a lookup table from each byte to a bitmask of the classes it belongs to (up to eight)."""
    table = np.zeros(256, np.uint8)
    for bit, members in enumerate(classes):
        table[list(members)] |= 1 << bit
    return table


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of every maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index by its count, returning the indices and each repeat's zero-based position in its group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def uint64_windows(data: np.ndarray | bytes) -> np.ndarray:
    """Return the zero-padded 8-byte sliding window at every offset, including the end, as a little-endian uint64."""
    return np.ndarray(len(data) + 1, "<u8", bytes(data) + bytes(8), strides=(1,))


def mixed(*parts: np.ndarray | int) -> np.ndarray:
    """Compute an element-wise 64-bit hash of integer arrays or scalars. The first argument must be an array."""
    state = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        state += np.asarray(part).astype(np.uint64, copy=False)
        state *= HASH_MULTIPLIER
        state ^= state >> 32
    return state


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a feature hash for each byte span from its length and its first and last eight bytes."""
    windows = uint64_windows(data)
    unused_bits = (8 * np.maximum(8 - (ends - starts), 0)).astype(np.uint64)
    return mixed(
        ends - starts,
        *(
            (windows[offsets] << unused_bits) >> unused_bits
            for offsets in (starts, np.maximum(starts, ends - 8))
        )
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ``(start, end)`` spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def parts_between(text: AnyStr, spans: list[tuple[int, int]]) -> list[AnyStr]:
    """Return the substrings before, between and after the given sorted, disjoint spans."""
    boundaries = [0, *chain.from_iterable(spans), len(text)]
    return [text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])]
