"""Helpers shared by the text and vector operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.session import run_folder

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows go to Python in batches of about this size, so that long texts don't add up.
BATCH_BYTES = "4m"


def bound_batches() -> None:
    """Makes the current session send Arrow batches by size, not only by row count."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder below the session's shared
    checkpoint folder and read it back: later steps neither recompute it nor
    depend on executors that have gone."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def finite_vector(v: Column) -> Column:
    """True for vectors without a NULL or non-finite component; false for NULL vectors."""
    return F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def usable_vector(v: Column) -> Column:
    """True for vectors with at least one component, all of them finite."""
    return finite_vector(v) & (F.size(v) > 0)
