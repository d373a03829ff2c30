"""Queries that run each operator on a full table in a corpus directory, using production settings."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    xxhash64,
)

from shoplake.llm import tokenizing
from shoplake.llm.corpus import read_table
from shoplake.llm.embedding_dedup import find_similar_vectors
from shoplake.llm.exact_dedup import find_exact_duplicates
from shoplake.llm.language import fit_text_model, identify_languages, visible_text
from shoplake.llm.mixing import plan_mix
from shoplake.llm.near_dedup import find_near_duplicates
from shoplake.llm.repeats import remove_repeats
from shoplake.llm.sharding import assign_shards, text_size
from shoplake.llm.toxicity import score_toxicity

SOURCE_WEIGHTS = (1, 2, 3)
"""Mixing weights, assigned to sources round-robin."""

EXACT_DUPLICATES_SQL = (files(__package__) / "exact_duplicates.sql").read_text(
    encoding="utf-8"
)
NEAR_DUPLICATES_SQL = (files(__package__) / "near_duplicates.sql").read_text(
    encoding="utf-8"
)
SIMILAR_EMBEDDINGS_SQL = (files(__package__) / "similar_embeddings.sql").read_text(
    encoding="utf-8"
)
"""Brute-force reference implementations of these three queries in DuckDB SQL."""


def document_shards(
    spark: SparkSession, corpus_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard, slot and text checksum, with shards balanced by byte size."""
    text = coalesce("text", lit(""))
    records = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        text_size("text").alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("key"),
    )
    return assign_shards(records, num_shards, key=col("key"), size=col("size")).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(
    spark: SparkSession, corpus_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, token count and round-trip check result."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    encoded = tokenizing.encode_verified(docs, tokenizing.load_model(model_path))
    n_tokens = coalesce(array_size("ids"), lit(0)).cast("long").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "round_trip")


def corpus_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify the language of each web page (by ``page_id``) and document (by ``doc_id``); the other id is null.

    The text model is trained on all documents. Documents have no markup, and their source is used as the URL host.
    """
    docs = read_table(spark, corpus_dir, "documents")
    pages = read_table(spark, corpus_dir, "pages")
    texts = pages.select(
        "page_id", "url", "html", visible_text("html").alias("text")
    ).unionByName(
        docs.select("doc_id", concat(lit("//"), "source").alias("url"), "text"),
        allowMissingColumns=True,
    )
    return identify_languages(
        texts, fit_text_model(docs), ids=("page_id", "doc_id"), text=col("text")
    )


def documents_without_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus from each document, and report the removed spans."""
    return remove_repeats(read_table(spark, corpus_dir, "documents"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split reserved for classifier evaluation."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, excluding held-out labels from training."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    scores = score_toxicity(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"),
        train_labels,
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "terms",
        "evidence",
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the latest document (highest id) with the same text, ignoring ASCII case."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return find_exact_duplicates(docs, keep="largest").drop("key")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, upsampling each source at most 3x."""
    plan = plan_mix(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text", "source"),
        SOURCE_WEIGHTS,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents whose shingle sets are at least 85% similar."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return find_near_duplicates(docs, threshold=0.85).drop("key")


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at a cosine similarity of at least 0.93."""
    return find_similar_vectors(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.93
    )
