"""Vectorised word and n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoplake.llm.batches import lengths_to_offsets, run_starts, split_words

_MINHASH_BLOCK = 1 << 16


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijection on 64-bit integers in which each input bit affects all output bits."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def string_hashes(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(strings),
    )


def ngram_hashes(
    word_hashes: np.ndarray, text_idx: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``width``-word n-gram starting at each word, and whether that n-gram is complete.

    Near the end of a text, the hash covers only the remaining words.
    """
    remaining = np.cumsum(np.bincount(text_idx))[text_idx] - np.arange(len(word_hashes))
    padded = np.append(word_hashes, np.zeros(width, np.uint64))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset, factor in enumerate(splitmix64(np.arange(width)) | np.uint64(1)):
        hashes += (
            padded[offset : offset + len(word_hashes)] * factor * (remaining > offset)
        )
    return splitmix64(hashes), remaining >= width


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle; a text with no words has none.
    """
    vocab, word_ids, text_idx = split_words(pc.ascii_lower(texts))
    hashes, is_shingle = ngram_hashes(string_hashes(vocab)[word_ids], text_idx, width)
    is_shingle[run_starts(text_idx)] = True
    hashes = hashes[is_shingle]
    text_idx = text_idx[is_shingle]
    for text_hashes in np.split(hashes, run_starts(text_idx)):
        text_hashes.sort()
    is_first = np.zeros(len(hashes), bool)
    is_first[run_starts(hashes)] = is_first[run_starts(text_idx)] = True
    return hashes[is_first], lengths_to_offsets(
        np.bincount(text_idx[is_first], minlength=len(texts))
    )


def reduce_per_set(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce the values of each set with ``ufunc``, returning 0 for empty sets."""
    nonempty = np.diff(offsets) > 0
    result = np.zeros(len(offsets) - 1, values.dtype)
    result[nonempty] = ufunc.reduceat(values, offsets[:-1][nonempty])
    return result


def minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_perm: int, seed: int, dtype: type
) -> np.ndarray:
    """Compute each set's MinHash signature using ``num_perm`` permutations. Narrower dtypes are faster."""
    factors = (
        splitmix64(splitmix64(np.array([seed])) + np.arange(num_perm, dtype=np.uint64))
        | np.uint64(1)
    ).astype(dtype)
    signatures = np.zeros((len(offsets) - 1, num_perm), dtype)
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    # Process sets in blocks so each block stays in the CPU cache across all permutations.
    for set_idx in np.split(
        nonempty_idx, run_starts(offsets[nonempty_idx] // _MINHASH_BLOCK)
    )[1:]:
        block_start = offsets[set_idx[0]]
        block_end = offsets[set_idx[-1] + 1]
        block, starts = (
            shingles[block_start:block_end].astype(dtype),
            offsets[set_idx] - block_start,
        )
        signatures[set_idx] = np.column_stack(
            [np.minimum.reduceat(block * factor, starts) for factor in factors]
        )
    return splitmix64(signatures)
