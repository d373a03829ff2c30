"""Array helpers for the work that tasks do on Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths begin, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive stretches of these lengths, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and its length, joined."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries, joined, and the offset of each in them. Null counts as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The stretches of ``data`` between neighbouring offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the ``text`` of each exceeds ``max_bytes`` by one row at most. Texts stay whole."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for first, end in pairwise([*run_starts(starts // max_bytes), len(batch)]):
            yield batch.slice(first, end - first)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Re-cut batches that are sorted by ``key`` so that no group spans two; each comes with its groups' offsets.

    For very many small groups this is far cheaper than a call of ``applyInArrow`` for each.
    """
    unfinished = None
    for batch in batches:
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        starts = run_starts(rows[key].to_numpy())
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
        unfinished = rows.slice(starts[-1]) if len(starts) else None
    if unfinished is not None:
        yield unfinished, np.array([0, len(unfinished)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space: the distinct words, and for each occurrence its word's number and its text's."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    real = pc.binary_length(words).to_numpy() > 0
    coded = words.dictionary_encode()
    return (
        coded.dictionary,
        coded.indices.to_numpy()[real],
        lengths_to_segment_ids(lists.value_lengths().to_numpy())[real],
    )


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the least node that edges between ``a`` and ``b`` connect it to."""
    least = np.arange(size)
    while len(a):
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(shortened := least[least], least):
            least = shortened
        a, b = least[a], least[b]
        a, b = a[a != b], b[a != b]
    return least
