"""Test language identification and its fallbacks across text, markup and URL. All pages and hosts are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoplake.llm.corpus import read_table
from shoplake.llm.language import (
    TextModel,
    declared_language,
    fit_text_model,
    extract_host,
    identify_languages,
)
from shoplake.llm.queries import corpus_languages
from tests.llm.support import (
    edge_case_documents,
    read_corpus_table,
    table,
    with_clashing_columns,
)

ENGLISH = (
    "the weather was thought to be rather warm with showers throughout the night " * 3
)
GERMAN = (
    "das wetter schien ziemlich schön und die nächte waren nicht zu kühl für uns " * 3
)


def small_model(spark) -> TextModel:
    docs = [(1, ENGLISH, "en-GB"), (2, GERMAN, "DE"), (3, "x"), (4, None, "fr")]
    return fit_text_model(table(spark, "documents", docs))


def detect_page_languages(spark, pages: list[tuple]) -> dict:
    pages_df = with_clashing_columns(table(spark, "pages", pages))
    predictions = identify_languages(pages_df, small_model(spark)).collect()
    assert len(predictions) == len(pages) and all(
        0 <= row.confidence <= 1 for row in predictions
    )
    return {row.page_id: row for row in predictions}


def test_sample_predictions_match_declared_languages(spark, zones):
    pages = read_corpus_table(zones["sample"], "pages")
    docs = read_corpus_table(zones["sample"], "documents")
    declared = {
        (page["page_id"], None): re.search('lang="(..)"', page["html"])[1]
        for page in pages
    }
    declared |= {(None, doc["doc_id"]): doc["lang"] for doc in docs}
    rows = corpus_languages(spark, zones["sample"]).collect()
    assert len(rows) == len(declared) and {row[:2] for row in rows} == set(declared)
    for subset in (
        [row for row in rows if row.doc_id is None],
        [row for row in rows if row.page_id is None],
    ):
        assert np.mean([row.lang == declared[row[:2]] for row in subset]) >= 0.97


def test_identifies_held_out_documents_from_text_alone(spark, zones):
    docs = read_table(spark, zones["sample"], "documents")
    is_held_out = col("doc_id") % 2 == 0
    pages = docs.filter(is_held_out).selectExpr(
        "doc_id AS page_id", "CAST(NULL AS string) AS url", "text AS html"
    )
    ground_truth = {
        doc["doc_id"]: doc["lang"]
        for doc in read_corpus_table(zones["sample"], "documents")
    }
    rows = identify_languages(
        pages, fit_text_model(docs.filter(~is_held_out))
    ).collect()
    assert np.mean([row.lang == ground_truth[row.page_id] for row in rows]) >= 0.97


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark):
    hosts = {"a.invalid": (GERMAN, 30), "big.test": (ENGLISH, 90)}
    hosts |= {"www.shop.test": (GERMAN, 20), "en.shop.test": (ENGLISH, 9)}
    pages = [
        (
            None,
            f"https://{host}/",
            f"<html lang={'de' if text is GERMAN else 'en'}><p>{text}",
        )
        for host, (text, count) in hosts.items()
        for _ in range(count)
    ]
    cases = [
        (
            "de",
            "https://big.test/",
            f'<html lang="en"><script>{ENGLISH * 9}</script><p>{GERMAN}</p>',
        ),
        ("de", None, "<html lang='de-AT'><p>2026</p>"),
        ("en", "https://EN.shop.test:8080/", "<p>2026</p>"),
        ("de", "https://new.shop.test/", None),
        ("de", "https://unseen.invalid/", ""),
        ("en", "https://unseen.test/", '<html lang="tlh">'),
        ("de", "https://example.at/", None),
        ("und", "no address", None),
        ("de", None, "<" * 50_000 + GERMAN * 2_000 + "<!--" + ENGLISH * 5_000),
    ]
    predictions = detect_page_languages(
        spark, pages + [(i, url, html) for i, (_, url, html) in enumerate(cases)]
    )
    assert [predictions[i].lang for i in range(len(cases))] == [
        language for language, _, _ in cases
    ]
    assert predictions[0][3:] == ("de", "en", "big.test", "en")


def test_host_prior_uses_hierarchical_smoothing(spark):
    pages = (
        3 * [(0, "//a.site.test", GERMAN)]
        + 4 * [(0, "//b.site.test", ENGLISH)]
        + 2 * [(0, "//other.test", GERMAN)]
    )
    german_prior = (5 + 1) / (9 + 2)
    for n_german, n_pages in [(2, 2), (0, 4), (3, 3)]:
        german_prior = (n_german + 5 * german_prior) / (n_pages + 5)
    prediction = detect_page_languages(spark, [*pages, (1, "//a.site.test", None)])[1]
    assert (prediction.lang, prediction.confidence) == (
        "de",
        pytest.approx(german_prior),
    )


def test_extracts_host_and_declared_language(spark):
    cases = {
        ("HTTP://me@Shop.Test.:80/a?b", '<HTML dir=ltr xml:lang = "PT_br">'): (
            "shop.test",
            "pt",
        ),
        ("//a.test#x", '<meta content="fr, en" http-equiv="Content-Language">'): (
            "a.test",
            "fr",
        ),
        ("/path//only", '<html data-lang="de"><p lang="es">'): ("", ""),
    }
    parsed = table(spark, "url string, html string", cases).select(
        "*", extract_host("url"), declared_language("html")
    )
    assert {row[:2]: row[2:] for row in parsed.collect()} == cases


def test_handles_empty_inputs_and_rejects_too_many_languages(spark):
    assert detect_page_languages(spark, []) == {}
    empty_model = fit_text_model(table(spark, "documents", []))
    page = identify_languages(
        table(spark, "pages", [(1, "//a.test", GERMAN)]), empty_model
    ).first()
    assert (page.lang, page.confidence) == ("und", 0)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_text_model(
            table(spark, "documents", edge_case_documents()), max_languages=1
        )
