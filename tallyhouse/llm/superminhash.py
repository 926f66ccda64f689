"""Shingle sets and their SuperMinHash signatures (Ertl, arXiv:1706.05698), for a block of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import sizes_to_offsets, list_lengths, to_python_strings

EMPTY_SLOT = np.iinfo(np.uint64).max

# The increment and the two multipliers of the SplitMix64 generator.
GAMMA = 0x9E3779B97F4A7C15
FIRST_FACTOR = 0xBF58476D1CE4E5B9
SECOND_FACTOR = 0x94D049BB133111EB


def compute_shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields a single shingle of all its words, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_strings(encoded.dictionary)), np.uint64
    )
    word_hashes = hashes[encoded.indices.to_numpy()[is_word]]
    offsets = sizes_to_offsets(is_word)[sizes_to_offsets(list_lengths(tokens))]
    word_counts = np.diff(offsets)

    remaining_words = np.repeat(offsets[1:], word_counts) - np.arange(len(word_hashes))
    shingles = word_hashes
    for shift in range(1, width):
        extended = mix64(shingles) + np.roll(word_hashes, -shift)
        shingles = np.where(remaining_words > shift, extended, shingles)
    stops = offsets[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_unique(shingles[start:stop])
        for start, stop in zip(offsets[:-1], stops, strict=True)
    ]


def compute_signatures(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Return ``num_slots`` values per set, whose collision probability is the Jaccard similarity.

    Each element generates its own permutation of the slots and assigns the slot at rank j a random
    value between j and j + 1. Each slot keeps its minimum. This stops one element from dominating
    many slots by chance, which lowers the variance. All elements are processed rank by rank, and a
    set stops early once its slots are filled, since later ranks only produce larger values.
    """
    signatures = np.full((len(sets), num_slots), EMPTY_SLOT, np.uint64)
    set_sizes = np.array([len(elements) for elements in sets])
    active_sets, elements = np.flatnonzero(set_sizes), np.concatenate(sets)
    swaps = np.empty((0, len(elements)), np.uint16)
    while len(active_sets):
        rank = len(swaps)
        random_bits = mix64(elements + np.uint64(GAMMA * (rank + 1) % 2**64))
        swap = (rank + ((random_bits & 0xFFFFFFFF) * (num_slots - rank) >> 32)).astype(
            np.uint16
        )
        # Undo the earlier Fisher-Yates swaps to avoid storing a permutation table per element.
        slot = swap.copy()
        for prev_rank in reversed(range(rank)):
            slot[slot == swaps[prev_rank]] = prev_rank
        flat_indices = np.repeat(active_sets * num_slots, set_sizes[active_sets]) + slot
        np.minimum.at(
            signatures.reshape(-1),
            flat_indices,
            random_bits >> 32 | np.uint64(rank << 32),
        )

        has_empty_slot = signatures[active_sets].max(axis=1) == EMPTY_SLOT
        active_indices = np.flatnonzero(
            np.repeat(has_empty_slot, set_sizes[active_sets])
        )
        active_sets, elements = active_sets[has_empty_slot], elements[active_indices]
        swaps = np.vstack([swaps, swap]).take(active_indices, axis=1)
    return signatures


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands, and hash each with its band index."""
    hashes = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for values in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        hashes = mix64(hashes + values)
    return hashes.view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit values."""
    mixed = values ^ values >> 30
    mixed *= np.uint64(FIRST_FACTOR)
    mixed ^= mixed >> 27
    mixed *= np.uint64(SECOND_FACTOR)
    mixed ^= mixed >> 31
    return mixed


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
