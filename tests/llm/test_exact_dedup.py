"""Test tree-merge exact deduplication against group-by reference implementations in Python and SQL."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from shoplake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from shoplake.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.support import (
    query_corpus,
    edge_case_documents,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def test_sample_matches_reference_sql(spark, zones):
    assert_same_rows(
        exact_duplicates(spark, zones["sample"]),
        query_corpus(zones["sample"], EXACT_DUPLICATES_SQL),
    )


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("smallest", min, 2), ("largest", max, 3)]
)
def test_multi_round_tree_merge_respects_keep_policy(spark, keep, choose, fan_in):
    rng = random.Random(keep)
    ids_by_text = defaultdict(list)
    texts = [
        None,
        "",
        "É",
        "é",
        *(f"{word} {i}" for word in ("Text", "tEXT") for i in range(700)),
    ]
    texts += 700 * ["hot"]
    rows = [
        (doc_id, rng.choice(texts))
        for doc_id in rng.sample(range(-5_000, 5_000), 3_000)
    ]
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = [
        (
            doc_id,
            canonical_id,
            len(ids),
            doc_id == canonical_id,
            sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for canonical_id in [choose(ids)]
        for doc_id in ids
    ]
    docs = table(spark, "documents", rows, partitions=7)
    assert_same_rows(
        find_exact_duplicates(docs, keep=keep, fan_in=fan_in, run_rows=150).drop("key"),
        expected,
    )


def test_case_sensitive_deduplication(spark):
    docs = table(spark, "documents", enumerate(["a", "A", "a"]))
    assert_same_rows(
        drop_exact_duplicates(docs, ignore_case=False).select("doc_id"), [(0,), (1,)]
    )


def test_edge_cases_deduplicate_to_one_row_per_text(spark):
    input_rows = [
        *edge_case_documents(),
        (None, "ONE"),
        (None, "twice"),
        (None, "twice"),
    ]
    expected_rows = [
        row for row in dict.fromkeys(input_rows) if row[1] not in ("", "ONE")
    ]
    docs, expected = (
        with_clashing_columns(table(spark, "documents", rows))
        for rows in (input_rows, expected_rows)
    )
    assert_same_rows(drop_exact_duplicates(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(table(spark, "documents", [])).isEmpty()
