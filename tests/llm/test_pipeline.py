"""Test the document-to-token pipeline end to end on a corpus with injected toxic and duplicate documents."""

from collections import Counter

import corpus_pipeline
from shoplake.llm.corpus import read_table
from shoplake.llm.tokenizing import decode, load_model
from tests.llm.support import (
    apply_random_edits,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.test_toxicity import generate_toxic_text, labelled_corpus


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    labelled_docs, labels = labelled_corpus()
    original = generate_text("original", 200)
    injected_docs = [
        (20, generate_toxic_text("planted")),
        (21, original),
        (22, original.upper()),
        (23, apply_random_edits(original, 1, 2)),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*labelled_docs, *injected_docs, *edge_case_documents()],
        labels=labels,
    )
    docs = with_clashing_columns(read_table(spark, corpus_dir, "documents"))
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1], corpus_dir).write.parquet(f"{tmp_path}/{name}")
        outputs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])

    raw, non_toxic, exact_deduped, near_deduped, mixed, _ = (
        Counter(row.doc_id for row in output.collect()) for output in outputs
    )
    assert raw - non_toxic == Counter([20, *range(100, 400, 5)])
    assert non_toxic - exact_deduped == Counter([21, 1, 6, 6])
    assert exact_deduped - near_deduped == Counter([23])
    assert set(mixed) <= set(near_deduped) and mixed[None] == 3
    expected_texts = Counter(
        (row.doc_id, row.text or "") for row in outputs[-2].collect()
    )
    assert (
        Counter(
            (row.doc_id, row.text)
            for row in decode(outputs[-1], load_model()).collect()
        )
        == expected_texts
    )


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        tokens.columns == ["doc_id", "source", "ids", "n_tokens", "round_trip"]
        and tokens.isEmpty()
    )
