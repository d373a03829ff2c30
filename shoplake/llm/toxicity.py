"""Toxicity scoring with k-nearest neighbours (k-NN) over labelled examples, using exact TF-IDF cosine similarity.

Abusive content is often a few words in a long text, so with a full vocabulary a document's neighbours would only share
its topic. The vectors therefore have one dimension per word or stem associated with the toxic label, plus one for the
total word count. With square-root term frequencies, cosine similarity then reflects which of those terms two documents
use and at what density, regardless of document length.

The examples are stored in a block-max index that is shipped to every task. A document's nearest neighbours cast a vote
weighted by inverse squared distance. Platt scaling, fitted on the examples' leave-one-out votes, calibrates that vote
to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    log,
    posexplode_outer,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoplake.llm.batches import (
    list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    split_words,
    split_batches_by_bytes,
)
from shoplake.llm.block_max import BlockMaxIndex
from shoplake.llm.corpus import (
    KEY_TYPE,
    drop_rows,
    releases_scratch,
    row_key,
    deterministic_uniform,
)
from shoplake.llm.shingles import minhashes, shingle_sets
from shoplake.operators.ranking import first_per_key
from shoplake.scratch import materialize

_SLICE_BYTES = 4 << 20
_STEM_LENGTHS = (4, 6)
_ALL_WORDS_TERM_ID = 0
# A term is selected as toxic if its G-test is significant at p = 0.0001 and its odds ratio is at least 4.
_LEAST_G, _LEAST_ODDS_RATIO = 15.1, 4
# Both the cap on a term's occurrences per example and the minimum number of toxic examples that must contain it.
_COUNTED_USES = 3
# An example is dropped as a near-duplicate unless it is the first with its label for at least 10 of its 16 minhashes.
_MINHASHES, _OWN_MINHASHES = 16, 10
_MIN_DISTANCE = 0.01
_MAX_EVIDENCE_ITEMS = 3

_SCORE_SCHEMA = pa.schema(
    {
        "key": pa.struct(
            {"no_id": pa.bool_(), "id": pa.int64(), "content": pa.int64()}
        ),
        "vote": pa.float64(),
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "evidence": pa.list_(
            pa.struct(
                {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.float64()}
            )
        ),
    }
)


@dataclass(frozen=True)
class _ExampleIndex:
    """k-NN index of labelled examples. Identical vectors are merged into one entry that votes with their toxic rate."""

    vocabulary: list[str]
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    sizes: np.ndarray
    toxic: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    def judge(
        self, terms: np.ndarray, counts: np.ndarray, held_out_label: int | None = None
    ) -> tuple:
        """Return a document's vote, score, top terms and evidence.

        If ``held_out_label`` is given, the document is an indexed example and is scored leave-one-out.
        """
        weights = _unit_weights(terms, counts, self.idf)
        matches, cosines = self.index.nearest(terms, weights, self.neighbours + 1)
        sizes = self.sizes[matches]
        toxic_counts = self.toxic[matches]
        if held_out_label is not None:
            sizes[0], toxic_counts[0] = sizes[0] - 1, max(
                toxic_counts[0] - held_out_label, 0
            )
        top_k = np.flatnonzero(sizes)[: self.neighbours]
        matches = matches[top_k]
        cosines = cosines[top_k]
        toxic_rates = toxic_counts[top_k] / sizes[top_k]
        vote = (
            np.average(toxic_rates, weights=(1 - cosines + _MIN_DISTANCE) ** -2)
            if len(top_k)
            else 0.0
        )
        top_terms = [
            self.vocabulary[term]
            for term in terms[np.argsort(-weights, kind="stable")]
            if term != _ALL_WORDS_TERM_ID
        ]
        evidence = list(
            zip(self.doc_ids[matches[:_MAX_EVIDENCE_ITEMS]], cosines, toxic_rates)
        )
        return (
            vote,
            _logistic(self.curve[0] * vote + self.curve[1]),
            top_terms[:_MAX_EVIDENCE_ITEMS],
            evidence,
        )


@releases_scratch
def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 15,
    max_examples: int = 30_000,
    max_terms: int = 10_000,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``score``, the top-weighted ``terms`` and ``evidence`` for each row of ``docs``.

    ``labels`` provides ``toxic`` (0 or 1) for a subset of ``doc_id`` values. The classifier is fitted on a random
    sample of at most ``max_examples`` of them, with at most ``max_terms`` terms; document frequencies come from all of
    ``docs``. A row's score depends only on its full text. ``evidence`` lists the nearest examples with their cosine
    similarity and label.

    Null text is treated as empty and scores like any text without toxic terms. Null labels are ignored, and conflicting
    labels resolve to 1. Rows with a null id are still scored, and at most one row per id is used as an example. Ties
    between neighbours are broken deterministically by vector order. With no examples, every score is 0. Empty input
    returns an empty result.
    """
    texts = docs.select(row_key(docs).cast(KEY_TYPE).alias("key"), "text")
    sample = _deduplicate_examples(
        materialize(_sample_examples(texts, labels, max_examples))
    )
    vocabulary = ["", *_select_toxic_terms(sample, max_terms)]
    count_terms = partial(_count_terms, vocabulary=vocabulary)
    doc_vectors = materialize(
        texts.mapInArrow(
            count_terms, f"key {KEY_TYPE}, terms array<int>, counts array<int>"
        )
    )

    doc_freqs = np.zeros(len(vocabulary))
    for term, doc_count in (
        doc_vectors.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_freqs[term] = doc_count
    idf = np.log((1 + doc_freqs[_ALL_WORDS_TERM_ID]) / (1 + doc_freqs)) + 1
    labelled = first_per_key(
        doc_vectors.join(broadcast(sample.select("key", "toxic")), "key"),
        ["key"],
        ["toxic"],
    )
    examples = _build_example_index(labelled.toArrow(), vocabulary, idf, neighbours)

    def score_vectors(df: DataFrame, model: _ExampleIndex) -> DataFrame:
        return df.mapInArrow(
            partial(_score_batches, examples=model), from_arrow_schema(_SCORE_SCHEMA)
        )

    votes = (
        score_vectors(labelled, examples)
        .join(sample, "key")
        .groupBy("vote", "toxic")
        .count()
        .collect()
    )
    scores = score_vectors(
        doc_vectors,
        replace(
            examples, curve=_fit_platt_scaling(np.array(sorted(votes)).reshape(-1, 3))
        ),
    )
    return scores.select(
        "key", col("key.id").alias("doc_id"), "score", "terms", "evidence"
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, *, threshold: float = 0.5, **options
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    return drop_rows(
        docs, score_toxicity(docs, labels, **options).filter(col("score") >= threshold)
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic"))
    )
    sample_key = deterministic_uniform("doc_id")
    sampled = (
        doc_labels.filter(sample_key * doc_labels.count() < 2 * max_examples)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = texts.join(broadcast(sampled), col("key.id") == col("doc_id"))
    return first_per_key(examples, ["doc_id"], ["text", "key"])


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates using MinHash. Hundreds of copies of one toxic text would make all its words look toxic."""

    @arrow_udf("array<long>")
    def compute_minhashes(texts: pa.Array) -> pa.Array:
        hashes = minhashes(*shingle_sets(texts, 5), _MINHASHES, 0, np.uint64)
        return list_array(
            np.arange(len(texts) + 1) * _MINHASHES, hashes.view(np.int64).ravel()
        )

    hashes = sample.select(
        "doc_id",
        "toxic",
        posexplode_outer(compute_minhashes("text")).alias("order", "minhash"),
    )
    first_seen = (
        hashes.groupBy("order", "minhash", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    return sample.join(
        broadcast(materialize(first_seen.filter(col("count") >= _OWN_MINHASHES))),
        "doc_id",
        "left_semi",
    )


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the terms significantly overrepresented in toxic examples, by descending G statistic."""
    term_stats = sample.select("text", "toxic").mapInArrow(
        _count_terms_by_label, "term string, toxic long, clean long, witnesses long"
    )
    term_stats = materialize(
        term_stats.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in term_stats.columns[1:])
        )
    )
    total_toxic, total_clean = term_stats.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return []
    toxic, clean = col("toxic"), col("clean")

    def g_contribution(observed: Column, class_total: int) -> Column:
        expected = (toxic + clean) * (class_total / (total_toxic + total_clean))
        return coalesce(2 * observed * log(observed / expected), lit(0.0))

    g_stat = g_contribution(toxic, total_toxic) + g_contribution(clean, total_clean)
    meets_odds_ratio = toxic >= clean * (_LEAST_ODDS_RATIO * total_toxic / total_clean)
    toxic_terms = term_stats.filter(
        (g_stat >= _LEAST_G) & meets_odds_ratio & (col("witnesses") >= _COUNTED_USES)
    )
    return [
        row.term for row in toxic_terms.orderBy(g_stat.desc(), "term").take(max_terms)
    ]


def _term_counts(texts: pa.Array, vocabulary: pa.Array | None = None) -> tuple:
    """Build a sparse document-term matrix of words and stems.

    Returns the vocabulary (derived from ``texts`` by default), parallel arrays of document indices, term ids and
    counts, and the word count of each text.
    """
    tokens, token_ids, doc_indices = split_words(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")
    words = parts.flatten()
    word_to_token = lengths_to_segment_ids(parts.value_lengths().to_numpy())
    lengths = pc.utf8_length(words).to_numpy()
    stems = (
        pc.utf8_replace_slice(words.filter(lengths >= n), n, 2**30, "-")
        for n in _STEM_LENGTHS
    )
    terms = pa.concat_arrays([words.filter(lengths > 0), *stems])
    term_to_token = np.concatenate(
        [word_to_token[lengths >= n] for n in (1, *_STEM_LENGTHS)]
    )

    vocabulary = terms.unique() if vocabulary is None else vocabulary
    terms = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    terms, term_to_token = terms[terms >= 0], term_to_token[terms >= 0]
    terms_per_token = np.bincount(term_to_token, minlength=len(tokens))
    occurrences = terms[np.argsort(term_to_token)][
        concat_ranges(
            lengths_to_offsets(terms_per_token)[token_ids], terms_per_token[token_ids]
        )
    ]
    pairs, counts = np.unique(
        np.repeat(doc_indices, terms_per_token[token_ids]) << 32 | occurrences,
        return_counts=True,
    )
    return (
        vocabulary,
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        counts,
        np.bincount(doc_indices, minlength=len(texts)),
    )


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        vocabulary, doc_indices, terms, counts, _ = _term_counts(batch["text"])
        label = batch["toxic"].to_numpy()[doc_indices]
        capped_counts = np.minimum(counts, _COUNTED_USES)
        weights = {
            "toxic": capped_counts * label,
            "clean": capped_counts * (1 - label),
            "witnesses": label,
        }
        sums = {
            name: np.bincount(terms, values, len(vocabulary)).astype(np.int64)
            for name, values in weights.items()
        }
        yield pa.record_batch({"term": vocabulary, **sums})


def _count_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted term ids and counts of each text.

    The all-words term comes first and holds the word count plus one, so that no vector is zero.
    """
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        _, doc_indices, terms, counts, n_words = _term_counts(
            batch["text"], pa.array(vocabulary)
        )
        starts = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        offsets = starts + np.arange(len(batch) + 1)
        terms, counts = np.insert(terms, starts[:-1], _ALL_WORDS_TERM_ID), np.insert(
            counts, starts[:-1], n_words + 1
        )
        terms, counts = (
            list_array(offsets, values.astype(np.int32)) for values in (terms, counts)
        )
        yield pa.record_batch({"key": batch["key"], "terms": terms, "counts": counts})


def _unit_weights(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.sqrt(counts / counts[0]) * idf[terms]
    return weights / np.sqrt(weights @ weights)


def _unit_vector_key(
    terms: list[int], counts: list[int]
) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """Return a hashable key that two documents share if and only if their unit vectors are equal."""
    return tuple(terms), tuple(count / counts[0] for count in counts)


def _build_example_index(
    labelled: pa.Table, vocabulary: list[str], idf: np.ndarray, neighbours: int
) -> _ExampleIndex:
    groups = {}
    for row in labelled.to_pylist():
        groups.setdefault(_unit_vector_key(row["terms"], row["counts"]), []).append(
            (row["key"]["id"], row["toxic"])
        )
    # Sort by terms so that similar examples end up in the same index blocks.
    vector_keys = sorted(groups)
    terms = [np.array(term_ids) for term_ids, _ in vector_keys]
    weights = [
        _unit_weights(term_ids, np.array(freqs), idf)
        for term_ids, (_, freqs) in zip(terms, vector_keys)
    ]
    lengths = np.array([len(term_ids) for term_ids in terms], np.int64)
    terms, weights = np.concatenate([[], *terms]).astype(np.int64), np.concatenate(
        [[], *weights]
    )
    index = BlockMaxIndex(lengths, terms, weights, len(vocabulary))
    members = [groups[key] for key in vector_keys]
    group_stats = np.array(
        [
            (min(group)[0], len(group), sum(label for _, label in group))
            for group in members
        ],
        np.int64,
    )
    return _ExampleIndex(
        vocabulary, idf, index, *group_stats.reshape(-1, 3).T, neighbours
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], examples: _ExampleIndex
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = (
            batch["toxic"].to_pylist()
            if "toxic" in batch.schema.names
            else [None] * len(batch)
        )
        queries = list(
            zip(
                map(
                    _unit_vector_key,
                    batch["terms"].to_pylist(),
                    batch["counts"].to_pylist(),
                ),
                labels,
            )
        )
        query_ids = {query: i for i, query in enumerate(dict.fromkeys(queries))}
        results = [
            examples.judge(np.array(terms), np.array(freqs), label)
            for (terms, freqs), label in query_ids
        ]
        distinct_scores = pa.record_batch(
            [list(column) for column in zip(*results)], schema=_SCORE_SCHEMA.remove(0)
        )
        yield distinct_scores.take([query_ids[query] for query in queries]).add_column(
            0, "key", batch["key"]
        )


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_platt_scaling(votes: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to (vote, label, count) rows and return the non-negative slope and the intercept."""
    if not len(votes):
        return 0.0, -np.inf
    vote, label, count = votes.T
    n_toxic = count @ label
    n_clean = count @ (1 - label)
    target = np.where(label == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack((vote, np.ones(len(vote))))
    # A small L2 penalty keeps the slope well defined when all votes are equal.
    penalty = np.diag([1e-3, 0.0])

    def loss(coefs: np.ndarray) -> float:
        return (
            count @ (np.logaddexp(0, inputs @ coefs) - target * (inputs @ coefs))
            + coefs @ penalty @ coefs / 2
        )

    coefs = intercept_only = np.array(
        [0.0, np.log((count @ target) / (count @ (1 - target)))]
    )
    for _ in range(50):
        fitted = _logistic(inputs @ coefs)
        gradient = inputs.T @ (count * (fitted - target)) + penalty @ coefs
        step = np.linalg.solve(
            (inputs.T * count * fitted * (1 - fitted)) @ inputs + penalty, gradient
        )
        coefs = min((coefs - step / 2**halvings for halvings in range(20)), key=loss)
    return tuple(coefs if coefs[0] >= 0 else intercept_only)
