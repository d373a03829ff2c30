"""Language identification for web pages by Bayesian fusion of text, markup and URL evidence.

    posterior(language) ~ prior(language | suffix, domains, host) * P(declared | language) * P(text | language)

The text model is naive Bayes on byte trigrams. The other two factors are estimated from the input pages by aggregating
the text model's predictions: how often each declaration is correct, and which languages each suffix, domain and host
publishes. The text likelihood dominates for long texts; the other factors decide when the text is short or missing.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from shoplake.llm.batches import (
    lengths_to_segment_ids,
    text_bytes,
    split_batches_by_bytes,
)
from shoplake.llm.corpus import releases_scratch
from shoplake.operators.joins import lookup
from shoplake.scratch import materialize

UNDETERMINED = "und"

_BUCKET_BITS = 16
_SLICE_BYTES = 2 << 20
_TRIGRAM_SMOOTHING = 0.5
# The prior assumes a declared language is correct 90% of the time, with a pseudocount of 20 pages.
_DECLARED_RIGHT, _DECLARED_PAGES = 0.9, 20.0
# Hosts are grouped by their last one, two and three labels: suffix, domain, and a site below a domain such as co.uk.
_LEVELS = ("suffix", "domain", "site")

# Country-code TLDs with one dominant language, and that language's prior share before any pages are observed.
_COUNTRY_SUFFIXES = {
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}
_COUNTRY_SHARE = 0.75


@dataclass(frozen=True)
class TextModel:
    languages: list[str]
    log_likelihoods: np.ndarray
    """Indexed by language and trigram hash bucket."""


def fit_text_model(docs: DataFrame, max_languages: int = 200) -> TextModel:
    """Fit a model from the trigram counts of ``text`` per ``lang``. Rows missing either value are ignored.

    Each language adds 256 KB to the model. Raises ``ValueError`` if there are more than ``max_languages`` languages,
    and returns an empty model if there are none.
    """
    labelled = docs.select(_primary_subtag(col("lang")).alias("lang"), "text").filter(
        col("lang") != ""
    )
    partial_counts = labelled.mapInArrow(
        _count_trigrams, "lang string, bucket int, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"The column lang holds more than {max_languages} languages.")
    arrow_counts = counts.toArrow()
    count_matrix = np.zeros((len(languages), 1 << _BUCKET_BITS))
    language_indices = pc.index_in(
        arrow_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix[language_indices, arrow_counts["bucket"].to_numpy()] = arrow_counts[
        "count"
    ].to_numpy()
    is_observed = count_matrix.any(axis=0)
    count_matrix += _TRIGRAM_SMOOTHING
    return TextModel(
        languages,
        (
            np.log(count_matrix / count_matrix.sum(axis=1, keepdims=True)) * is_observed
        ).astype(np.float32),
    )


def visible_text(html: Column | str) -> Column:
    """Extract the body text of a page, stripping markup, scripts, navigation and footers."""
    boilerplate_pattern = (
        r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
    )
    return regexp_replace(html, boilerplate_pattern + r"|<[^<>]*>|&#?\w{1,8};", " ")


def declared_language(html: Column | str) -> Column:
    """Extract the language declared by the ``html`` or content-language ``meta`` element; empty if there is none."""
    html_pattern = r"<html\b[^<>]*?[\s:]lang"
    meta_pattern = r"<meta\b(?=[^<>]*content-language)[^<>]*?\scontent"
    return lower(
        regexp_extract(
            html,
            rf"""(?i)(?:{html_pattern}|{meta_pattern})\s*=\s*["']?\s*([a-z]{{2,3}})(?![a-z])""",
            1,
        )
    )


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL, without user info, port or trailing dot; empty if there is none."""
    host = regexp_extract(
        lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return rtrim(host, lit("."))


@releases_scratch
def identify_languages(
    pages: DataFrame,
    model: TextModel,
    *,
    ids: Sequence[str] = ("page_id",),
    text: Column | None = None,
    smoothing: float = 5.0,
) -> DataFrame:
    """Return the ``ids``, predicted ``lang``, posterior ``confidence`` and evidence for each page.

    ``pages`` must have ``url`` and ``html`` columns. ``text`` defaults to the :func:`visible_text` of the markup.

    The evidence columns are ``text_lang``, ``declared_lang``, ``host`` and ``host_lang``, each null if unavailable.
    Each level of the host hierarchy uses its parent as a prior worth ``smoothing`` pages, and adds the pages not in its
    child level. As a result, no page is counted twice or contributes to its own prior.

    Null or unparseable markup and URLs are treated as missing evidence. A page gets ``"und"`` with confidence 0 if it
    has no evidence or the model has no languages. Ties go to the first language by code. Duplicate rows count as
    separate pages. Empty input returns an empty result.
    """
    languages = model.languages or [UNDETERMINED]
    features = pages.select(
        struct(*ids).alias("ids"),
        nullif(extract_host("url"), lit("")).alias("host"),
        nullif(declared_language("html"), lit("")).alias("declared_lang"),
        _text_log_likelihoods(
            model, visible_text("html") if text is None else text
        ).alias("text"),
    )
    evidence = materialize(features).withColumns(
        {
            "declared": array_position(lit(languages), col("declared_lang")).cast(
                "int"
            ),
            "pages": _normalise(
                transform("text", lambda log_likelihood: exp(log_likelihood))
            ),
        }
    )
    by_declaration = (
        evidence.groupBy("declared").agg(_sum_pages(len(languages))).collect()
    )
    counts = {row.declared: np.array(row.pages) for row in by_declaration}
    global_prior = sum(counts.values(), np.ones(len(languages)))
    global_prior = lit((global_prior / global_prior.sum()).tolist())

    host_priors = _host_priors(evidence, global_prior, languages, smoothing)
    zeros = array_repeat(lit(0.0), len(languages))
    leave_one_out_prior = _smooth_counts(
        col("host_pages"), coalesce("pages", zeros), col("prior"), smoothing
    )
    declared_log_likelihoods = coalesce(
        get(_declaration_likelihoods(counts, len(languages)), "declared"), zeros
    )
    likelihoods = zip_with(
        coalesce("text", zeros),
        declared_log_likelihoods,
        lambda text, markup: exp(text + markup),
    )
    posteriors = (
        lookup(evidence, host_priors, "host")
        .withColumn("prior", leave_one_out_prior)
        .withColumn(
            "posterior",
            zip_with(coalesce("prior", global_prior), likelihoods, lambda a, b: a * b),
        )
    )

    def argmax_language(scores_col: str) -> Column:
        return get(
            lit(languages),
            (array_position(scores_col, array_max(scores_col)) - 1).cast("int"),
        )

    has_evidence = (
        col("text").isNotNull() | (col("declared") > 0) | col("host").isNotNull()
    )
    has_evidence &= lit(bool(model.languages))
    return posteriors.select(
        "ids.*",
        when(has_evidence, argmax_language("posterior"))
        .otherwise(UNDETERMINED)
        .alias("lang"),
        when(has_evidence, array_max(_normalise(col("posterior"))))
        .otherwise(0.0)
        .alias("confidence"),
        argmax_language("text").alias("text_lang"),
        "declared_lang",
        "host",
        argmax_language("prior").alias("host_lang"),
    )


def _primary_subtag(tag: Column) -> Column:
    return regexp_extract(lower(tag), r"^\s*([a-z]+)", 1)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of each byte trigram whose middle byte belongs to a letter."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), r"[^\pL\pM ]+", " "
    )
    data, offsets = text_bytes(pc.binary_join_element_wise("", letters, "", " "))
    data = data.astype(np.uint32)
    in_word = data[1:-1] != ord(" ")
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[in_word]
    return (
        trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS,
        lengths_to_segment_ids(np.diff(offsets))[1:-1][in_word],
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(int)
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        for language in batch["lang"].unique():
            buckets, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts[language.as_py()] += np.bincount(
                buckets, minlength=1 << _BUCKET_BITS
            )
    for language, bucket_counts in counts.items():
        observed = np.flatnonzero(bucket_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(observed)),
                "bucket": observed,
                "count": bucket_counts[observed],
            }
        )


def _text_log_likelihoods(model: TextModel, text: Column) -> Column:
    """Return the text's log-likelihood per language, minus the maximum; null if the text has no letters."""
    log_likelihoods = model.log_likelihoods
    if not len(log_likelihoods):
        return lit(None).cast("array<double>")

    def score_slice(texts: pa.Array) -> pa.Array:
        buckets, text_indices = _hash_trigrams(texts)
        # Each byte appears in three trigrams, so divide by 3 to count it once.
        scores = (
            np.column_stack(
                [
                    np.bincount(text_indices, row[buckets], len(texts))
                    for row in log_likelihoods
                ]
            )
            / 3
        )
        scores -= scores.max(axis=1, keepdims=True)
        null_mask = pa.array(np.bincount(text_indices, minlength=len(texts)) == 0)
        offsets = pa.array(np.arange(len(texts) + 1) * len(log_likelihoods), pa.int32())
        return pa.ListArray.from_arrays(offsets, scores.ravel(), mask=null_mask)

    @arrow_udf("array<double>")
    def text_likelihoods(texts: pa.Array) -> pa.Array:
        slices = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], _SLICE_BYTES
        )
        return pa.concat_arrays([score_slice(batch["text"]) for batch in slices])

    return text_likelihoods(text)


def _normalise(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(weights, lambda weight: weight / total)

    return aggregate(
        weights, lit(0.0), lambda total, weight: total + weight, divide_by_total
    )


def _sum_pages(n_languages: int) -> Column:
    return array(
        *(coalesce(F.sum(col("pages")[i]), lit(0.0)) for i in range(n_languages))
    ).alias("pages")


def _smooth_counts(
    pages: Column, excluded_pages: Column, parent_prior: Column, smoothing: float
) -> Column:
    remaining = zip_with(
        pages,
        excluded_pages,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )
    return _normalise(
        zip_with(
            remaining, parent_prior, lambda count, prior: count + smoothing * prior
        )
    )


def _host_priors(
    evidence: DataFrame, global_prior: Column, languages: list[str], smoothing: float
) -> DataFrame:
    """Return each ``host`` with its ``host_pages`` per language and the ``prior`` inherited from its parent levels."""
    n_languages = len(languages)
    hosts = materialize(
        evidence.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(_sum_pages(n_languages))
    )
    hosts = hosts.withColumns(
        {level: substring_index("host", ".", -n) for n, level in enumerate(_LEVELS, 1)}
    )
    joined = hosts.withColumnRenamed("pages", "host_pages")
    for level in _LEVELS:
        joined = lookup(
            joined,
            hosts.groupBy(level).agg(_sum_pages(n_languages).alias(f"{level}_pages")),
            level,
        )
    suffix_matches = array(
        *(
            col("suffix").isin(_COUNTRY_SUFFIXES.get(code, "").split())
            for code in languages
        )
    )
    country_boost = _COUNTRY_SHARE / (1 - _COUNTRY_SHARE)
    boosted_prior = zip_with(
        global_prior,
        suffix_matches,
        lambda share, is_match: share + country_boost * is_match.cast("int"),
    )
    joined = joined.withColumn("prior", _normalise(boosted_prior))
    for level, child_level in zip(_LEVELS, (*_LEVELS[1:], "host")):
        prior = _smooth_counts(
            col(f"{level}_pages"), col(f"{child_level}_pages"), col("prior"), smoothing
        )
        joined = joined.withColumn("prior", prior)
    return joined.select("host", "host_pages", "prior")


def _declaration_likelihoods(
    counts: dict[int | None, np.ndarray], n_languages: int
) -> Column:
    """Return log P(declared | language) indexed by declaration. Index 0 covers languages unknown to the model."""
    is_correct = np.eye(n_languages + 1, n_languages, -1, bool)
    confusion_matrix = _DECLARED_PAGES * np.where(
        is_correct, _DECLARED_RIGHT, (1 - _DECLARED_RIGHT) / n_languages
    )
    for declared in counts.keys() - {None}:
        confusion_matrix[declared] += counts[declared]
    return array(
        *(lit(row) for row in np.log(confusion_matrix / confusion_matrix.sum(axis=0)))
    )
