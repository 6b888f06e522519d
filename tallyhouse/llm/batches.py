"""Array helpers for the work that tasks do on Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on this much text at a time, or on one document where that is longer.
BLOCK_BYTES = 2 << 20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices, each under ``limit`` in size apart from its last item."""
    cuts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(sizes)]))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of about ``size`` bytes of their non-null column ``text``."""
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), size):
            yield batch[rows]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive items starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive items, the number of its item."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and each that differs from the one before in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash per row of integer ``columns`` that is the same in every process."""
    state = np.full(len(columns[0]), GOLDEN_RATIO)
    for column in columns:
        state ^= column.astype(np.uint64, copy=False)
        state *= GOLDEN_RATIO
        state ^= state >> np.uint64(32)
    return state


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null string or binary ``values`` end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """``values`` cut into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def decode_code_points(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of well-formed UTF-8 ``values`` end to end, and their offsets."""
    data, offsets = flatten_bytes(values)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    return points, lengths_to_offsets(is_utf8_start_byte(data))[offsets]


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Marks the bytes that begin a UTF-8 character."""
    return (data & 0xC0) != 0x80


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space of all ``texts``, and how many each text has."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    empty = pc.binary_length(words).to_numpy() == 0
    offsets = parts.offsets.to_numpy()
    counts = np.diff(offsets - np.searchsorted(np.flatnonzero(empty), offsets))
    return (words.filter(~empty) if empty.any() else words), counts
