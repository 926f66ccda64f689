"""Small helpers for the ragged NumPy and Arrow arrays that tasks work on."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return where each of some consecutive items starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Number the members of each of some consecutive groups from zero."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def iter_batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into consecutive runs of at most ``budget``; a larger item is a run by itself."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def build_list_array(
    values: pa.Array | np.ndarray, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given ``sizes``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return np.diff(lists.offsets.to_numpy())


def concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Join each group of consecutive lists into one list."""
    bounds = lists.offsets.to_numpy()[sizes_to_offsets(group_sizes)]
    return build_list_array(lists.flatten(), np.diff(bounds))


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """View non-null texts as all their bytes and the offsets between them, without copying."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_python_strings(texts: pa.Array) -> list:
    """Convert texts to Python, several times faster than ``to_pylist`` does."""
    return texts.to_numpy(zero_copy_only=False).tolist()
