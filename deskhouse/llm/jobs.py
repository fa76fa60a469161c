"""Jobs over the corpus tables, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source,
n_chars), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and
``labels`` (doc_id, quality, toxic).  Tokenizer files come from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.llm import approximate_search, block_labeller, byte_bpe, exact_search, periodic_runs, pseudo_likelihood, quality, repeated_passages, shingle_join, source_mix, token_counts, url_rules, whitening
from deskhouse.sources.tables import read_table

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
TOKEN_LIMIT = 512


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and their decoding, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode_texts(F.col("text"), ranks).alias("ids"))
    docs = docs.withColumn("decoded", byte_bpe.decode_ids(F.col("ids"), ranks))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return source_mix.mix_sizes(docs, source_mix.cycled_weights(docs, SOURCE_WEIGHTS))[0]


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def search_vectors_exactly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return exact_search.exact_top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def find_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest neighbours found of every twentieth vector."""
    return approximate_search.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return shingle_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    text = block_labeller.main_text(F.col("html"), block_labeller.train_labeller())
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", text.alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the corpus as a whole predicts the words of each document."""
    return pseudo_likelihood.score_texts(read_table(spark, tables_dir, "documents"))


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.classify(docs, model).select("doc_id", "quality_score", "keep")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight uncorrelated components of unit variance for every embedding."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def report_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document of ``docs`` (doc_id, text): their number, the
    longest one (then the first, then that of the smallest period), and digests of
    all runs and of the text without repetitions."""
    found = docs.select("doc_id", periodic_runs.collapse_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages that occur elsewhere, and a
    digest of the others."""
    cut = repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
