"""Hash-based deduplication of lines, paragraphs and passages.

Each unit (a line or paragraph) is normalised and hashed. Digests are grouped across the corpus, the first occurrence by
rank is kept, and the rest are removed from the original text.

A passage pasted into the middle of a line shares no line with its source, so word n-grams are also hashed as units.
They are selected by winnowing (Schleimer, Wilkerson and Aiken, 2003), which selects the same n-grams in every copy of
a passage, with no gaps. A duplicate n-gram is removed only as part of a contiguous run long enough to be a passage.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, dense_rank, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shoplake.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
    split_words,
    split_batches_by_bytes,
)
from shoplake.llm.shingles import (
    reduce_per_set,
    ngram_hashes,
    splitmix64,
    string_hashes,
)
from shoplake.operators.joins import lookup

_SEPARATORS = {"line": r"\n", "paragraph": r"\n\s*\n"}
_WORD = re.compile(r"([^\x20\x09-\x0D]+)")
_SLICE_BYTES = 4 << 20

# "place" is a packed span: first word index in the high 32 bits, word count (0 for an n-gram) in the low 32 bits.
_UNIT_SCHEMA = "digest long, rank long, document long, place long, outranked boolean, short boolean"
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "removed_chars": pa.int64(),
        "repeated_units": pa.int64(),
        "repeated_passages": pa.int64(),
    }
)


@dataclass(frozen=True)
class _DedupConfig:
    separator: str
    min_chars: int
    chance_count: int
    passage_words: int | None

    @property
    def window(self) -> int:
        """Winnowing window size: one n-gram is selected from this many consecutive n-grams."""
        return self.passage_words // 5

    @property
    def phrase_words(self) -> int:
        return self.passage_words // 4

    @property
    def run_words(self) -> int:
        """Minimum number of words in a passage covered by its selected n-grams."""
        return self.passage_words - 2 * (self.window - 1)


def remove_repeats(
    docs: DataFrame,
    *,
    unit: str = "line",
    min_chars: int = 20,
    chance_count: int = 2,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the ``removed`` spans for each row of ``docs``.

    ``removed`` holds the ``start`` and ``end`` of each span as zero-based code point offsets into the original text.
    Totals are in ``removed_chars``, ``repeated_units`` and ``repeated_passages``. Each span includes the whitespace
    on one side.

    ``unit`` is ``"line"`` or ``"paragraph"``. Non-blank units are compared after NFKC, lowercase and whitespace
    normalisation. A unit shorter than ``min_chars`` can recur by chance, so it is kept if it occurs at most
    ``chance_count`` times in the corpus. Otherwise all its later copies are removed; 1 disables this exemption.

    Later copies of a passage of ``passage_words`` words are also removed, leaving less than a fifth of that length at
    either end. N-gram runs under three fifths of that length are kept; ``None`` compares whole units only. Occurrences
    are ordered by the integer ``rank`` (default ``doc_id``), then position, so repeats within a document also count.

    Null and empty texts are unchanged. Null ranks sort last, and ties are broken by hash. Rows with the same id, rank
    and text are treated as one document and get the same result. Empty input returns an empty DataFrame.
    """
    if unit not in _SEPARATORS or (passage_words is not None and passage_words < 10):
        raise ValueError(
            "The unit is 'line' or 'paragraph', and a passage has at least 10 words."
        )
    rules = _DedupConfig(
        _SEPARATORS[unit], min_chars, max(chance_count, 1), passage_words
    )
    rank = coalesce(
        (col("doc_id") if rank is None else rank).cast("long"), lit(2**63 - 1)
    )
    texts = docs.select(
        col("doc_id").cast("long"),
        "text",
        rank.alias("rank"),
        xxhash64(rank, "doc_id", "text").alias("document"),
    )
    units = texts.drop("doc_id").mapInArrow(
        partial(_hash_units, rules=rules), _UNIT_SCHEMA
    )
    digest_window = Window.partitionBy("digest")
    # Identical rows share a dense rank, so the maximum rank is the number of distinct occurrences.
    occurrence_rank = dense_rank().over(
        digest_window.orderBy("outranked", "rank", "document", "place")
    )
    duplicates = (
        units.withColumn("standing", occurrence_rank)
        .filter(col("outranked") | (col("standing") > 1))
        .withColumn("occurrences", F.max("standing").over(digest_window))
        .filter(
            col("outranked") | ~col("short") | (col("occurrences") > rules.chance_count)
        )
        .groupBy("rank", "document")
        .agg(collect_set("place").alias("places"))
    )
    with_spans = lookup(texts, duplicates, ["rank", "document"]).select(
        "doc_id", "text", "places"
    )
    return with_spans.mapInArrow(
        partial(_remove_spans_from_batches, rules=rules),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _hash_units(
    batches: Iterator[pa.RecordBatch], rules: _DedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        batch = batch.take(
            np.unique(batch["document"].to_numpy(), return_index=True)[1]
        )
        batch = batch.sort_by([("rank", "ascending"), ("document", "ascending")])
        digests, text_idx, spans, is_short = _extract_units(batch["text"], rules)
        doc_keys = batch["document"].to_numpy()[text_idx]
        # Duplicates within the batch are already resolved. Give each its own digest so common lines cause no key skew.
        # For short units, just enough copies keep their digest to show that the count exceeds chance_count.
        is_duplicate = _count_prior_occurrences(digests) > np.where(
            is_short, rules.chance_count, 0
        )
        digests[is_duplicate] = splitmix64(doc_keys[is_duplicate] ^ spans[is_duplicate])
        columns = (
            digests.view(np.int64),
            batch["rank"].to_numpy()[text_idx],
            doc_keys,
            spans,
            is_duplicate,
            is_short,
        )
        yield pa.record_batch(
            list(columns), ["digest", "rank", "document", "place", "outranked", "short"]
        )


def _count_prior_occurrences(digests: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each digest in the array."""
    order = np.argsort(digests, kind="stable")
    starts = run_starts(digests[order])
    prior_counts = np.empty(len(order), np.int64)
    prior_counts[order] = concat_ranges(
        np.zeros_like(starts), np.diff(starts, append=len(order))
    )
    return prior_counts


def _extract_units(
    texts: pa.Array, rules: _DedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the digest, text index, packed span and short flag of all lines or paragraphs, then n-grams, in order."""
    units = pc.split_pattern_regex(texts.fill_null(""), rules.separator)
    vocab, word_ids, word_to_unit = split_words(units.flatten())
    vocab = pc.utf8_lower(pc.utf8_normalize(vocab, "NFKC"))
    word_hashes = string_hashes(vocab)[word_ids]
    unit_to_text = lengths_to_segment_ids(units.value_lengths().to_numpy())
    word_to_text = unit_to_text[word_to_unit]

    lengths = np.bincount(word_to_unit, minlength=len(unit_to_text))
    offsets = lengths_to_offsets(lengths)
    pos_hashes = splitmix64(
        word_hashes
        + (np.arange(len(word_hashes)) - offsets[word_to_unit]).astype(np.uint64)
    )
    char_counts = (
        reduce_per_set(np.add, pc.utf8_length(vocab).to_numpy()[word_ids] + 1, offsets)
        - 1
    )
    nonempty = lengths > 0
    digests = reduce_per_set(np.add, pos_hashes, offsets)[nonempty]
    starts = offsets[:-1][nonempty]
    lengths = lengths[nonempty]
    is_short = char_counts[nonempty] < rules.min_chars

    if rules.passage_words and len(word_hashes) >= rules.window:
        ngrams, is_complete = ngram_hashes(
            word_hashes, word_to_text, rules.phrase_words
        )
        window_starts = np.arange(len(word_hashes) - rules.window + 1)
        window_ends = window_starts + rules.window - 1
        within_text = is_complete[window_ends] & (
            word_to_text[window_ends] == word_to_text[window_starts]
        )
        selected = (
            window_starts + sliding_window_view(ngrams, rules.window).argmin(axis=1)
        )[within_text]
        selected = selected[run_starts(selected)]
        selected = selected[
            ~_find_self_overlaps(ngrams[selected], selected, rules.phrase_words)
        ]
        digests = np.append(digests, ngrams[selected])
        starts = np.append(starts, selected)
        lengths = np.append(lengths, np.zeros_like(selected))
        is_short = np.append(is_short, np.zeros(len(selected), bool))

    text_idx = word_to_text[starts]
    return (
        digests,
        text_idx,
        (starts - np.searchsorted(word_to_text, text_idx)) << 32 | lengths,
        is_short,
    )


def _find_self_overlaps(
    digests: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Flag n-grams that overlap the first copy in their run, as in "la la la". Removing them would truncate it."""
    order = np.argsort(digests, kind="stable")
    digests, starts = digests[order], starts[order]
    continues_run = np.zeros(len(order), bool)
    continues_run[1:] = (digests[1:] == digests[:-1]) & (np.diff(starts) < ngram_size)
    first_copy_starts = starts[
        np.maximum.accumulate(np.where(continues_run, 0, np.arange(len(order))))
    ]
    is_overlap = np.empty(len(order), bool)
    is_overlap[order] = continues_run & (starts - first_copy_starts < ngram_size)
    return is_overlap


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch], rules: _DedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        rows = [
            (
                _remove_spans(text, spans.values.to_numpy(), rules)
                if spans.is_valid
                else (text, [], 0, 0, 0)
            )
            for text, spans in zip(batch["text"].to_pylist(), batch["places"])
        ]
        yield pa.record_batch(
            [batch["doc_id"], *map(list, zip(*rows))], schema=_RESULT_SCHEMA
        )


def _remove_spans(
    text: str, spans: np.ndarray, rules: _DedupConfig
) -> tuple[str, list[tuple[int, int]], int, int, int]:
    """Return the remaining text, the removed spans, and the counts of removed characters, units and passages."""
    tokens = _WORD.split(text)
    offsets = lengths_to_offsets(list(map(len, tokens))).tolist()
    n_words = len(tokens) // 2
    span_starts = spans >> 32
    lengths = spans & 0xFFFFFFFF
    n_units, n_passages = np.count_nonzero(lengths), 0
    if n_units < len(spans):
        starts, ends = _merge_intervals(
            span_starts[lengths == 0],
            np.full(len(spans) - n_units, rules.phrase_words),
            n_words,
        )
        is_passage = ends - starts >= rules.run_words
        span_starts = np.append(span_starts, starts[is_passage])
        lengths = np.append(lengths, (ends - starts)[is_passage])
        n_passages = np.count_nonzero(is_passage)

    removed_spans = []
    for first, end in zip(*_merge_intervals(span_starts, lengths, n_words)):
        # Keep the whitespace on whichever side of the span has more newlines.
        trim_leading = first > 0 and (
            end == n_words
            or tokens[2 * first].count("\n") < tokens[2 * end].count("\n")
        )
        removed_spans.append(
            (offsets[2 * first + 1 - trim_leading], offsets[2 * end + 1 - trim_leading])
        )
    bounds = [0, *(bound for span in removed_spans for bound in span), len(text)]
    remaining = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return remaining, removed_spans, len(text) - len(remaining), n_units, n_passages


def _merge_intervals(
    starts: np.ndarray, lengths: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word intervals and return their starts and ends."""
    covered = np.zeros(n_words + 2, bool)
    covered[concat_ranges(starts + 1, lengths)] = True
    edges = np.flatnonzero(np.diff(covered))
    return edges[::2], edges[1::2]
