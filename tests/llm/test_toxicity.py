"""Tests for exact nearest-neighbour search, held-out accuracy and edge cases. The insults are invented nonsense words."""

import random
import zlib

import numpy as np
import pytest

from shoplake.llm.block_max import BlockMaxIndex
from shoplake.llm.queries import toxicity_scores
from shoplake.llm.toxicity import drop_toxic, score_toxicity
from tests.llm.support import (
    apply_random_edits,
    edge_case_documents,
    generate_text,
    read_corpus_table,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows

INSULTS = ["grobnik", "zarfle", "plonkus"]


def generate_toxic_text(seed: object, num_words: int = 80) -> str:
    return " ".join(
        [
            generate_text(seed, num_words),
            *random.Random(str(seed)).choices(INSULTS, k=num_words // 30),
        ]
    )


def labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    docs = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 5 == 0
                else generate_text(doc_id, 80)
            ),
        )
        for doc_id in range(100, 400)
    ]
    return docs, [(doc_id, None, int(doc_id % 5 == 0)) for doc_id, _ in docs]


@pytest.mark.parametrize("count", [1, 16, 5_000])
def test_nearest_neighbours_match_brute_force_search(count):
    rng = np.random.default_rng(count)
    vectors = rng.integers(1, 4, (3_000, 40)) * (
        rng.random((3_000, 40)) < np.geomspace(0.5, 0.005, 40)
    )
    vectors = vectors[vectors.any(axis=1)]
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[:100]
    indexed = vectors[100:][np.lexsort(vectors[100:].T)]
    index = BlockMaxIndex(
        np.count_nonzero(indexed, axis=1),
        indexed.nonzero()[1],
        indexed[indexed > 0],
        40,
    )
    for query in queries:
        similarities = sum(
            query[term] * indexed[:, term] for term in np.flatnonzero(query)
        )
        expected = np.argsort(-similarities, kind="stable")[
            : min(count, np.count_nonzero(similarities))
        ]
        neighbours, scores = index.nearest(
            np.flatnonzero(query), query[query > 0], count
        )
        assert np.array_equal(neighbours, expected) and np.array_equal(
            scores, similarities[expected]
        )


def test_held_out_predictions_are_accurate_and_calibrated(spark, zones):
    labels_by_id = {
        label["doc_id"]: label["toxic"]
        for label in read_corpus_table(zones["large"], "labels")
    }
    rows = toxicity_scores(spark, zones["large"]).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc["doc_id"] for doc in read_corpus_table(zones["large"], "documents")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    eval_rows = [
        (labels_by_id[row.doc_id], row.predicted, row.score)
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    y_true, y_pred, y_score = np.array(eval_rows).T
    assert 2 * (y_true @ y_pred) / (y_true.sum() + y_pred.sum()) >= 0.9
    assert (
        np.mean((y_score - y_true) ** 2) < 0.02
        and abs(y_score.mean() - y_true.mean()) < 0.02
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    docs, labels = labelled_corpus()
    baseline_df = toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    held_out_ids = {row.doc_id for row in baseline_df.collect() if row.held_out}
    flipped_labels = [
        (doc_id, None, toxic ^ (doc_id in held_out_ids)) for doc_id, _, toxic in labels
    ]
    assert_same_rows(
        toxicity_scores(
            spark, write_corpus(tmp_path, documents=docs[::-1], labels=flipped_labels)
        ),
        baseline_df,
    )


def test_scores_full_text_by_density_with_evidence_and_no_near_duplicate_bias(spark):
    docs, labels = labelled_corpus()
    duplicated_text = generate_text("viral", 80).replace("w", "topic")
    docs += [
        (doc_id, f"{apply_random_edits(duplicated_text, doc_id, 1)} grobnik zarfle")
        for doc_id in range(1_000, 1_150)
    ]
    labels += [(doc_id, None, 1) for doc_id in range(1_000, 1_150)]
    eval_texts = [
        generate_toxic_text("new").upper(),
        generate_toxic_text("only at the end", 30_000),
        f"{generate_text(1, 30_000)} zarfle",
    ]
    eval_texts += [duplicated_text, "", None]
    scores_df = score_toxicity(
        table(spark, "documents", [*docs, *enumerate(eval_texts)]),
        table(spark, "labels", labels),
    )
    rows = scores_df.orderBy("doc_id").take(len(eval_texts))
    assert [row.score >= 0.5 for row in rows] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert rows[4].score == rows[5].score
    assert all(
        any(word.startswith(term.rstrip("-")) for word in INSULTS)
        for term in rows[0].terms
    )
    assert all(
        example.doc_id % 5 == 0 and example.toxic == 1
        for example in rows[0].evidence[:1]
    )


def test_drop_toxic_retains_clean_rows_with_edge_case_documents_and_labels(spark):
    docs, labels = labelled_corpus()
    labels += [
        (None, None, 1),
        (101, None, None),
        (100, None, 0),
        (6, None, 0),
        (1, None, 0),
    ]
    labels += [(12345, None, 1), *labels[:9]]
    edge_case_id_docs = [(None, generate_toxic_text(0)), (5, generate_toxic_text(5))]
    input_df = with_clashing_columns(
        table(spark, "documents", [*docs, *edge_case_documents(), *edge_case_id_docs])
    )
    expected_df = with_clashing_columns(
        table(
            spark,
            "documents",
            [*(doc for doc in docs if doc[0] % 5), *edge_case_documents()],
        )
    )
    assert_same_rows(
        drop_toxic(input_df, table(spark, "labels", labels), max_examples=200),
        expected_df,
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(4, None, 1)], 2 / 3), ([(2, None, 0), (4, None, 0)], 1 / 4)],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    scores_df = score_toxicity(
        table(spark, "documents", edge_case_documents()[:5]),
        table(spark, "labels", labels),
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        5 * [score], abs=1e-6
    )


def test_empty_input_returns_no_rows(spark):
    assert score_toxicity(
        table(spark, "documents", []), table(spark, "labels", [(1, 1, 1)])
    ).isEmpty()
