"""Turns raw documents into token ids for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
stored before the next stage reads it.  All but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.llm import byte_bpe, quality, shingle_join, source_mix
from deskhouse.llm.common import stored
from deskhouse.llm.jobs import SOURCE_WEIGHTS, tokenizer_file
from deskhouse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.quality_score(model) >= quality.LEAST)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group, that with the smallest id.

    Rows are numbered, since ids may be repeated or NULL; a NULL id comes last."""
    given, docs = docs.columns, docs.toDF(*(f"given_{c}" for c in docs.columns))  # no given column is called _row
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = shingle_join.near_duplicate_groups(numbered.select(F.col("_row").alias("doc_id"), F.col("given_text").alias("text")))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(numbered.select("_row", F.col("given_doc_id").alias("doc_id")), "_row")
    groups = stored(groups, "numbered_documents")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    dropped = stored(groups.select("_row").join(kept, "_row", "left_anti"), "dropped_duplicates")
    if dropped.count() <= shingle_join.BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return numbered.join(dropped, "_row", "left_anti").select(docs.columns).toDF(*given)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents, some of them more than once, so that sources have their
    target shares."""
    _, cuts = source_mix.mix_sizes(docs, source_mix.cycled_weights(docs, SOURCE_WEIGHTS))
    return source_mix.take_mix(docs, cuts)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    ids = byte_bpe.encode_texts(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate join", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
