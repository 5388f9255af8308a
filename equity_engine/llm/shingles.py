"""Build shingle (word n-gram) sets for a batch of texts and compute their exact intersection sizes."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from equity_engine.llm.batches import TokenizedTexts, lengths_to_offsets, split_words

_CELLS_PER_PRODUCT = 1 << 22


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function using the SplitMix64 constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are stable across tasks.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return _shingle_sets(
        words,
        hashes[words.codes],
        width,
        lambda prefix, word: mix64(mix64(prefix) + word),
    )


def numbered_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the same sets as ``hashed_shingles``, using collision-free ids that are valid only within this batch."""
    words = split_words(pc.ascii_lower(texts))

    def encode_pairs(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (
            pa.array(prefix << 32 | word)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    return _shingle_sets(words, words.codes.astype(np.int64) + 1, width, encode_pairs)


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of the shingle id sets at the disjoint indices ``left`` and ``right``."""
    shingles = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    is_shared = np.bincount(shingles) > 1
    for side in (left, right):
        is_shared &= (
            np.bincount(shingles[np.isin(set_ids, side)], minlength=len(is_shared)) > 0
        )
    set_ids = set_ids[is_shared[shingles]]
    columns = (is_shared.cumsum() - 1)[shingles[is_shared[shingles]]]

    counts = np.zeros((len(left), len(right)), np.int64)
    n_columns = is_shared.sum()
    chunk_size = max(1, _CELLS_PER_PRODUCT // len(sets))
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def _shingle_sets(
    words: TokenizedTexts, values: np.ndarray, width: int, combine: Callable
) -> list[np.ndarray]:
    """Build shingle sets with a sliding window, zero-padding each text so that no shingle spans two texts."""
    n_words = words.total()
    n_shingles = np.maximum(n_words - (width - 1), n_words > 0)
    padded = np.zeros(len(values) + (width - 1) * (words.n_texts + 1), values.dtype)
    padded[np.arange(len(values)) + (width - 1) * words.owners] = values
    shingles = padded[: len(padded) - (width - 1)]
    for shift in range(1, width):
        shingles = combine(shingles, padded[shift : shift + len(shingles)])
    offsets = lengths_to_offsets(n_words + (width - 1)).tolist()
    return [
        _distinct(shingles[start : start + count])
        for start, count in zip(offsets, n_shingles.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))
