"""Mixing documents of several sources to target weights.

Every source gets a budget of words.  A budget of more than the source's size
takes complete epochs of it first; the fraction that remains is filled by
weighted sampling without replacement: each document draws an exponential key
whose rate is its quality weight, and documents are taken in the order of their
keys until the budget is used up.

No source is sorted as a whole.  Keys fall into ranges; word sums of the ranges
show in which of them a source's budget ends, and only that range is sorted.
What results is one cut for each source, so whether a document is taken follows
from its own key and its source's cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhouse.llm.common import stored, word_count

#: Key ranges for each source; a source's last partial range is sorted whole.
RANGES = 8192


def quality_weight(text: Column, words: Column) -> Column:
    """Sampling weight of a document by its average word length: 1 for lengths
    that prose has, a quarter for texts of fragments or of unbroken strings."""
    average = F.length(text) / F.greatest(words, F.lit(1))
    return F.when(average.between(3, 12), 1.0).otherwise(0.25)


def sampling_key(doc_id: Column, content: Column, weight: Column, seed: int, repeat: Column | None = None) -> Column:
    """An exponentially distributed number with ``weight`` as its rate, always the
    same for the same id, hash of the text (``content``), seed and ``repeat``, which
    numbers rows that agree in all else from 0.  Weights that are NULL count as 1,
    and those that aren't positive as very small."""
    drawn = F.xxhash64(F.lit(seed), doc_id, content, F.lit(0).cast("long") if repeat is None else repeat)
    uniform = (F.pmod(drawn, F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    rate = F.greatest(F.coalesce(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(1.0)), F.lit(1e-6))
    return -F.log(uniform) / rate


def word_budgets(sizes: DataFrame, total_share: float, most_epochs: float) -> DataFrame:
    """Adds ``target`` to one row per source with ``source_size`` and ``weight``.

    The sum of all sizes times ``total_share`` is dealt out by weight.  No target
    exceeds ``most_epochs`` times its source's size; what that leaves over is dealt
    out again among the others, until none is above.  This is one common price
    for a unit of weight, which rises until the set of capped sources stays.
    """
    cap, weight = F.col("source_size") * most_epochs, F.col("weight").cast("double")
    total, weights = sizes.agg(F.sum("source_size"), F.sum(weight)).first()
    if not total or not weights:
        return sizes.withColumn("target", F.lit(0.0))
    wanted, price, capped = total * total_share, total * total_share / weights, -1
    while True:
        full = cap <= weight * price
        n, used, rest = sizes.agg(F.count(F.when(full, 1)), F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))).first()
        if n == capped or not rest:
            return sizes.withColumn("target", F.least(cap, weight * price) if rest else cap)
        capped, price = n, (wanted - (used or 0)) / rest


def draw_cuts(keys: DataFrame, weights: DataFrame, total_share: float, most_epochs: float) -> DataFrame:
    """Where each source's budget ends, as one row per source: ``source_size``,
    ``target``, ``epochs`` and the last key range and document that are taken once
    more.  ``keys`` has doc_id, source, size and key; ``weights`` source and weight."""
    ranges = keys.groupBy("source", _range(F.col("key")).alias("range")).agg(F.sum("size").alias("words"))
    ranges = stored(ranges, "source_mix")
    by_source = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    w = weights.select(F.col("source").alias("weighted"), "weight")
    sizes = stored(by_source.join(w, by_source["source"].eqNullSafe(w["weighted"])).drop("weighted"), "source_mix")
    budgets = word_budgets(sizes, total_share, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = stored(budgets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "source_mix")

    before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    b = budgets.select(F.col("source").alias("budgeted"), "rest")
    last = (
        ranges.withColumn("before", before)
        .join(b, F.col("source").eqNullSafe(F.col("budgeted")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("budgeted", F.col("range").alias("last_range"), (F.col("rest") - F.col("before")).alias("left"))
    )
    last = stored(last, "source_mix")
    passed = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    final = (
        keys.join(last, F.col("source").eqNullSafe(F.col("budgeted")) & (_range(F.col("key")) == F.col("last_range")))
        .withColumn("passed", passed)
        .where(F.col("passed") + F.col("size") / 2 <= F.col("left"))
        .groupBy(F.col("source").alias("ended"))
        .agg(F.max(F.struct("key", "doc_id")).alias("last_document"))
    )
    cuts = budgets.join(last.drop("left"), F.col("source").eqNullSafe(F.col("budgeted")), "left").drop("budgeted")
    cuts = cuts.join(final, F.col("source").eqNullSafe(F.col("ended")), "left").drop("ended", "rest")
    return stored(cuts, "source_mix")


def _range(key: Column) -> Column:
    return F.floor((1 - F.exp(-key)) * RANGES).cast("int")


def _copies(key: Column, doc_id: Column) -> Column:
    """How often the mix takes a document, given its source's cut."""
    earlier = _range(key) < F.col("last_range")
    within = (_range(key) == F.col("last_range")) & (F.struct(key.alias("key"), doc_id.alias("doc_id")) <= F.col("last_document"))
    return F.coalesce(F.col("epochs"), F.lit(0)).cast("long") + F.when(earlier | within, 1).otherwise(0)


def mix_sizes(docs: DataFrame, weights: DataFrame, total_share: float = 1.5, most_epochs: float = 2.0, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """What a mix takes: (documents, cuts).

    ``docs`` has doc_id, text and source, ``weights`` one row with a weight for
    each source, NULL among them.  The first result has one row per document:
    doc_id, ``size`` in words, ``source_size``, ``target`` of its source and
    ``taken``, its words that the mix takes.  NULL and empty texts have size 0.
    Documents of sources without a weight are left out.  Ids may be NULL or repeated:
    the text counts too, and rows that agree in id, text and source are numbered and
    drawn one by one.  The second result is what ``take_mix`` applies to texts.
    """
    words = word_count(F.col("text"))
    keys = docs.select("doc_id", "source", F.xxhash64("text").alias("content"), words.alias("size"), quality_weight(F.col("text"), words).alias("quality"))
    equal = keys.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("rows"))
    equal = equal.withColumn("repeat", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)))
    key = sampling_key(F.col("doc_id"), F.col("content"), F.col("quality"), seed, F.col("repeat"))
    keys = stored(equal.select("doc_id", "source", "size", key.alias("key")), "source_mix")
    cuts = draw_cuts(keys, weights, total_share, most_epochs)
    c = cuts.withColumnRenamed("source", "cut_source")
    taken = keys.join(c, F.col("source").eqNullSafe(F.col("cut_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("key"), F.col("doc_id"))).alias("taken")
    )
    return taken, cuts


def take_mix(docs: DataFrame, cuts: DataFrame, seed: int = 1) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the
    columns of ``docs``.  ``cuts`` is one row per source and is stored, so Spark
    knows its size and chooses the join by it.  Rows that agree in id and text are
    taken or left together here, as their texts aren't shuffled to number them."""
    words = word_count(F.col("text"))
    key = sampling_key(F.col("doc_id"), F.xxhash64("text"), quality_weight(F.col("text"), words), seed)
    c = F.broadcast(cuts) if cuts.count() <= 100_000 else cuts
    c = c.select(F.struct(*cuts.columns).alias("_cut"))
    d = docs.select(F.struct(*(F.col(f"`{x}`") for x in docs.columns)).alias("_row"), F.col("source").alias("_source"), key.alias("_key"))
    joined = d.join(c, F.col("_source").eqNullSafe(F.col("_cut.source"))).select("_row", "_key", "_cut.*")
    copies = F.explode(F.array_repeat(F.lit(0), _copies(F.col("_key"), F.col("_row.doc_id")).cast("int")))
    return joined.select("_row", copies).select("_row.*")


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """A weight for each source from ``cycle``, repeated over the sources in
    code point order, NULL last.  The window without keys ranks one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    n = F.pmod(place - 1, F.lit(len(cycle))) + 1
    return docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, cycle)), n.cast("int")).alias("weight"))
