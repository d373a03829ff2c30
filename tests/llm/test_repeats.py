"""Tests for deduplicating lines, paragraphs and passages, keeping first occurrences and recording removed offsets."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from shoplake.llm.queries import documents_without_repeats
from shoplake.llm.repeats import remove_repeats
from tests.llm.support import (
    edge_case_documents,
    generate_text,
    read_corpus_table,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def assert_offsets_fit(row, original: str) -> None:
    bounds = [0, *(bound for span in row.removed for bound in span), len(original)]
    assert bounds == sorted(bounds)
    assert (
        "".join(original[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        == row.text
    )
    assert row.removed_chars == len(original) - len(row.text)


def clean_texts(spark, texts: list[str], **options) -> list:
    rows = sorted(
        remove_repeats(table(spark, "documents", enumerate(texts)), **options).collect()
    )
    for row, original in zip(rows, texts, strict=True):
        assert_offsets_fit(row, original)
    return rows


def test_line_deduplication_matches_reference_implementation(spark):
    rng, seen, expected = random.Random(1), set(), []
    lines = [generate_text(i, 1 + i % 7) for i in range(300)] + 150 * [
        "the line of a third of all"
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 9))) for _ in range(400)]
    counts = Counter(line for text in texts for line in text.split("\n"))
    for text in texts:
        expected.append([])
        for line in text.split("\n"):
            if line not in seen or (len(line) < 20 and counts[line] <= 2):
                expected[-1].append(line)
            seen.add(line)
    assert [row.text for row in clean_texts(spark, texts, passage_words=None)] == [
        "\n".join(doc_lines) for doc_lines in expected
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_short_lines_are_counted_across_partitions(spark, partitions):
    lines = 2 * ["Yes."] + 3 * ["Share"] + 250 * ["Go to top of a page"]
    docs = table(
        spark,
        "documents",
        [(n, f"w{n}\n{line}") for n, line in enumerate(lines)],
        partitions,
    )
    expected = [
        (f"w{n}\n{line}", 0) if n in (0, 1, 2, 5) else (f"w{n}", 1)
        for n, line in enumerate(lines)
    ]
    assert [
        (row.text, row.repeated_units) for row in sorted(remove_repeats(docs).collect())
    ] == expected


def test_counts_accumulate_across_batches_and_duplicate_rows_count_once(spark):
    docs = table(
        spark,
        "documents",
        [(1, "Yes.\nShare"), *3 * [(2, "Yes.\nSHARE")], (3, "share\nNo.")],
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    expected = [(1, "Yes.\nShare"), *3 * [(2, "Yes.")], (3, "No.")]
    assert_same_rows(remove_repeats(docs).select("doc_id", "text"), expected)


def test_long_duplicate_lines_are_removed_regardless_of_word_count(spark):
    text = "https://example.com/unsubscribe\nAdvertisement below:\n本网站的所有内容均受版权保护未经许可不得转载"
    assert [
        (row.text, row.repeated_units) for row in clean_texts(spark, [text, text])
    ] == [(text, 0), ("", 3)]


@pytest.mark.parametrize("unit", ["line", "paragraph"])
def test_removes_short_duplicates_within_document_and_preserves_blank_lines(
    spark, unit
):
    (row,) = clean_texts(spark, ["Menu\n\na\n\nMenu\n\nb\n\nc\n\nMenu"], unit=unit)
    assert (row.text, row.repeated_units) == ("Menu\n\na\n\nb\n\nc", 2)


def test_short_line_frequency_threshold_is_configurable(spark):
    texts = ["a\nb", "a\nb", "b"]
    assert [row.text for row in clean_texts(spark, texts, chance_count=1)] == [
        "a\nb",
        "",
        "",
    ]
    assert [row.text for row in clean_texts(spark, texts, chance_count=3)] == texts


def test_matches_normalised_text_and_reports_original_offsets(spark):
    texts = [
        "Öffice hours are nine to ﬁve\nend",
        "🙂 start\r\n  ÖFFICE\thours are  nine to five\r\nend",
    ]
    first, second = clean_texts(spark, texts)
    assert (first.removed, second.text, second.repeated_units) == (
        [],
        "🙂 start\r\n  end",
        1,
    )
    assert [row.text for row in clean_texts(spark, texts, rank=-col("doc_id"))] == [
        "end",
        texts[1],
    ]


def test_paragraph_deduplication_requires_full_match(spark):
    shared = "one line of a paragraph\nand its second line"
    other = "one line of a paragraph\nwith another ending"
    rows = clean_texts(
        spark, [shared, f"{other}\n \n{shared}\n\nbye"], unit="paragraph"
    )
    assert [row.text for row in rows] == [shared, f"{other}\n \nbye"]


def test_removes_duplicate_inline_passages_and_preserves_short_quotes(spark):
    passages = [
        generate_text(f"passage {i}", 50 + i % 3 * 40).replace("w", "p")
        for i in range(60)
    ]
    quote = generate_text("quote", 29).replace("w", "q")
    texts = [
        f"{generate_text(n, n % 40)} {passages[n % 60]} {generate_text(-n, 25)} {quote} {generate_text(n / 7, 9)}"
        for n in range(1, 181)
    ]
    for i, (row, original) in enumerate(zip(clean_texts(spark, texts), texts)):
        assert re.findall(r"[wq]\d+", row.text) == re.findall(r"[wq]\d+", original)
        assert (
            row.text == original
            if i < 60
            else row.repeated_passages == 1 and row.text.count("p") <= 18
        )


def test_repetitive_document_retains_prefix(spark):
    passage = generate_text("verse", 70)
    word_row, passage_row = clean_texts(
        spark, ["la " * 5_000, " ".join([passage] * 20)]
    )
    assert (
        word_row.removed[0].start == len(12 * "la ") and len(word_row.text.split()) < 22
    )
    assert passage_row.text.startswith(passage) and len(passage_row.text.split()) < 90


def test_long_lines_are_deduplicated_in_sample_corpus(spark, zones):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_corpus_table(zones["sample"], "documents")
    }
    rows = sorted(documents_without_repeats(spark, zones["sample"]).collect())
    seen = set()
    assert [row.doc_id for row in rows] == sorted(texts)
    for row in rows:
        assert_offsets_fit(row, texts[row.doc_id])
        long_lines = {
            line
            for line in texts[row.doc_id].split("\n")
            if len(line) > 30 and len(line.split()) >= 3
        }
        assert not long_lines & seen & set(row.text.split("\n"))
        seen |= long_lines


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_clashing_columns(table(spark, "documents", edge_case_documents()))
    assert_same_rows(
        remove_repeats(docs),
        [(doc_id, text, [], 0, 0, 0) for doc_id, text, *_ in edge_case_documents()],
    )
    line = "the same line in all of these"
    tied_rows = remove_repeats(
        table(spark, "documents", [(None, line), (1, f"{line}\na"), (1, f"{line}\nb")])
    ).collect()
    assert [row.doc_id for row in tied_rows if line in row.text] == [1]
    assert clean_texts(spark, []) == []
