"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest

from shoplake.llm.chosen_path import Forest
from shoplake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from shoplake.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from tests.llm.support import (
    query_corpus,
    apply_random_edits,
    label_connected_components,
    edge_case_documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def brute_force_dedup(texts: list[str], threshold_pct: int) -> list[tuple]:
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }
        for words in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return [
        (i, len(shingles[i]), component_id, i == component_id)
        for i, component_id in label_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


def test_sample_matches_reference_sql(spark, zones):
    assert_same_rows(
        near_duplicates(spark, zones["sample"]),
        query_corpus(zones["sample"], NEAR_DUPLICATES_SQL),
    )


@pytest.mark.parametrize(
    ("leaf_size", "block_size"), [(256, 1_000), (8, 12)], ids=["whole", "split"]
)
def test_chains_skewed_clusters_and_shared_passages_match_brute_force(
    spark, leaf_size, block_size
):
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    chain = [generate_text("chain", 100)]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], step, 1))
    texts = [
        *(apply_random_edits(base, i, i % 5) for i in range(200)),
        *(
            apply_random_edits(apply_random_edits(base, f"outsider {i // 2}", 4), i, 1)
            for i in range(40)
        ),
        *(f"{generate_text(i, 30)} {passage}" for i in range(150)),
        *chain[::-1],
        *[
            "",
            " ",
            "a b",
            "A\tb\n",
            "a b c",
            "b a",
            "É",
            "é",
            "a\xa0b",
            "x x x x x",
            "x x x x x x x",
        ],
    ]
    docs = table(spark, "documents", enumerate(texts))
    actual = find_near_duplicates(
        docs, threshold=0.85, leaf_size=leaf_size, block_size=block_size
    )
    assert_same_rows(actual.drop("key"), brute_force_dedup(texts, 85))


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    texts = []
    for i in range(1_500):
        words = generate_text(i, 104, 10**6).split()
        texts += [" ".join(words), " ".join(words[: 84 if i < 1_000 else 83])]
    docs = table(spark, "documents", enumerate(texts))
    duplicates = find_near_duplicates(docs, threshold=0.8).filter("NOT kept").collect()
    assert len(duplicates) >= 997 and all(
        row.doc_id < 2_000 and row.component_id == row.doc_id - 1 for row in duplicates
    )


def test_forest_size_scales_with_corpus_size_and_recall():
    cases = [(0.99, 10), (0.99, 10**9), (0.9999, 10)]
    small, large, high_recall = (
        Forest.for_recall(recall, 0.8, n_sets, 256, 0) for recall, n_sets in cases
    )
    assert small.depth == 1 < large.depth and small.roots < min(
        large.roots, high_recall.roots
    )


def test_edge_cases_keep_one_row_per_cluster_and_all_blank_documents(spark):
    input_rows = [
        *edge_case_documents(),
        (None, "ONE"),
        (7, generate_text("long", 60_000) + " more"),
    ]
    blank_rows = [edge_case_documents()[0]]
    docs = with_clashing_columns(table(spark, "documents", input_rows + blank_rows))
    expected = with_clashing_columns(
        table(spark, "documents", [*dict.fromkeys(edge_case_documents()), *blank_rows])
    )
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, "documents", [])).isEmpty()
