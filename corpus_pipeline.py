"""Training corpus pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last preserve the input
schema. Null and empty texts are processed like any other: they are non-toxic and count as duplicates of each other.
Null and duplicate ids are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, size

from shoplake.llm import tokenizing
from shoplake.llm.corpus import read_table
from shoplake.llm.exact_dedup import drop_exact_duplicates
from shoplake.llm.mixing import mix
from shoplake.llm.near_dedup import drop_near_duplicates
from shoplake.llm.queries import SOURCE_WEIGHTS
from shoplake.llm.toxicity import drop_toxic
from shoplake.scratch import scratch_path, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, based on the corpus labels. Without labels, keep all."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Identical rows are also deduplicated."""
    return drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Transitively cluster documents that share 80% of their five-word shingles; keep the smallest id per cluster."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, returning one row per draw."""
    return mix(docs, SOURCE_WEIGHTS)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ``ids``, token count and round-trip check. Null text yields no tokens."""
    texts = docs.select("doc_id", "source", coalesce("text", lit("")).alias("text"))
    encoded = tokenizing.encode_verified(texts, tokenizing.load_model())
    return encoded.select(
        "doc_id",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        "round_trip",
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mix_sources", mixed),
    ("tokenize", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory, materializing each stage's output as Parquet in scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
