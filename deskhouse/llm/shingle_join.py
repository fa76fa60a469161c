"""Exact near-duplicate groups: a Jaccard self-join on word shingles.

1. Each document's shingles become one set; documents with equal sets form one
   class, which from then on counts once.
2. Classes with a common PartEnum signature are candidates.  All classes under one
   signature are filed under its smallest class, so no pairs are written.
3. Candidates meet under that class, in parts of bounded size.  At first they
   bring only counts of their elements in hashed cells, which bound how much two
   sets differ; whatever can't be similar to anything there is dropped.
4. The others meet again with their whole sets.  Links are checked exactly, and
   those that connect something are kept.
5. Connected classes give the groups.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskhouse.llm.common import bound_batches, stored
from deskhouse.llm.shingles import mixed, shingle_sets
from deskhouse.llm.signatures import signatures
from deskhouse.operators.graph import connected_components

#: Sets that are compared in one task, from each of two parts.
PART_SETS = 1024
#: Up to so many candidates (16 bytes each) are sent to all executors rather than
#: shuffling the texts to them.
BROADCAST_ROWS = 4_000_000
#: Least number of hashed cells in which a set's elements are counted for a first
#: comparison; larger sets have half as many cells as elements, or more.
CELLS = 256
#: Rows of an Arrow batch that a task builds before handing it on.
OUT_ROWS = 1 << 18


def set_id(elements: np.ndarray) -> np.int64:
    """One number for a set, whatever the order of its elements."""
    return mixed(np.array([mixed(elements).sum(dtype=np.uint64) + np.uint64(len(elements))])).view(np.int64)[0]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), set_id(s)) for s in shingle_sets(batch["text"])]
        sizes, ids = np.array(found, np.int64).reshape(-1, 2).T
        yield pa.record_batch([batch["doc_id"], batch["key"], pa.array(sizes), pa.array(ids)], ["doc_id", "key", "n_shingles", "set_id"])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(signature, set) rows; equal sets met one soon after the other give
    theirs once, so that many copies of a text make few rows."""

    def rows(found: list[tuple[np.int64, np.ndarray]]) -> pa.RecordBatch:
        sets = np.repeat(np.array([s for s, _ in found], np.int64), [len(x) for _, x in found])
        return pa.record_batch([pa.array(np.concatenate([x for _, x in found]).view(np.int64)), pa.array(sets)], ["signature", "set_id"])

    seen: set[np.int64] = set()
    for batch in batches:
        found, n = [], 0
        if len(seen) > 200_000:
            seen.clear()
        for elements in shingle_sets(batch["text"]):
            own = set_id(elements)
            if not len(elements) or own in seen:
                continue
            seen.add(own)
            found.append((own, signatures(elements)))
            n += len(found[-1][1])
            if n >= OUT_ROWS:
                yield rows(found)
                found, n = [], 0
        if found:
            yield rows(found)


def _wanted_sets(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, list[np.ndarray]]:
    """The rows whose text has the set that was asked for, since ids may be repeated
    with other texts, and these sets."""
    sets = list(shingle_sets(batch["text"]))
    right = np.array([set_id(s) for s in sets], np.int64) == batch["set_id"].to_numpy()
    return batch.filter(pa.array(right)), [s for s, r in zip(sets, right, strict=True) if r]


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the text by its set of shingles."""
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part, sets = _wanted_sets(batch.slice(start, 512))
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            elements = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)))
            yield pa.record_batch([part["set_id"], part["filed"], elements], ["set_id", "filed", "elements"])


def cell_counts(elements: np.ndarray) -> np.ndarray:
    """How many elements fall into each cell.  Their number is a power of two and
    follows the set's size, so that a count never comes near 255."""
    cells = max(CELLS, 1 << (len(elements) // 2).bit_length())
    return np.bincount((elements >> np.uint64(17)).astype(np.int64) % cells, minlength=cells).astype(np.uint8)


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the text by the size of its set and its cell counts."""
    for batch in batches:
        for start in range(0, batch.num_rows, 2048):
            part, sets = _wanted_sets(batch.slice(start, 2048))
            counts = pa.array([cell_counts(s).tobytes() for s in sets], pa.binary())
            yield pa.record_batch([part["set_id"], part["filed"], pa.array(list(map(len, sets)), pa.int64()), counts], ["set_id", "filed", "size", "cells"])


def possible_partners(sizes: np.ndarray, cells: list[np.ndarray]) -> np.ndarray:
    """Which sets may be similar to another one, going by their cell counts.  Similar
    sets of a and b elements differ in at most (a + b) / 7, and so do their counts.
    Sizes of similar sets are close, so that one has at most twice as many cells."""
    possible, widths = np.zeros(len(sizes), bool), np.array(list(map(len, cells)))
    for width in np.unique(widths):
        same = np.flatnonzero(widths == width)
        rows = np.r_[same, np.flatnonzero(widths == 2 * width)]
        # cell numbers are remainders, so the upper half folds onto the lower
        counts = np.stack([cells[r].reshape(-1, width).sum(axis=0, dtype=np.int16) for r in rows])
        coarse, size = counts.reshape(len(rows), 32, -1).sum(axis=2), sizes[rows]
        for i in range(len(same)):
            others = i + 1 + np.flatnonzero(4 * np.minimum(size[i + 1 :], size[i]) >= 3 * np.maximum(size[i + 1 :], size[i]))
            if possible[rows[i]]:
                others = others[~possible[rows[others]]]
            for view in (coarse, counts):
                others = others[7 * np.abs(view[others] - view[i]).sum(axis=1, dtype=np.int64) <= size[others] + size[i]]
            possible[rows[others]] = True
            possible[rows[i]] |= len(others) > 0
    return possible


def _keep_possible(block: pa.Table) -> pa.Table:
    cells = [np.frombuffer(c, np.uint8) for c in block["cells"].to_pylist()]
    return block.select(["set_id", "filed"]).filter(pa.array(possible_partners(block["size"].to_numpy(), cells)))


def linking_pairs(elements: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect.

    ``elements`` holds the sets one after the other, set i up to ``ends[i + 1]``.
    Counts of elements in hashed cells bound the difference of two sets from below
    and rule out most pairs; the others are compared element by element.  The set
    nearest to the average goes first: it often links a whole group of near copies,
    and sets that are connected already need no comparison."""
    n = len(ends) - 1
    sizes, owner = np.diff(ends), np.repeat(np.arange(n), np.diff(ends))

    def cells(count: int) -> np.ndarray:
        at = owner * count + (elements.view(np.uint64) >> np.uint64(17)) % np.uint64(count)
        return np.bincount(at.astype(np.int64), minlength=n * count).reshape(n, count).astype(np.int16 if sizes.max(initial=0) < 30000 else np.int32)

    coarse, fine = cells(64), cells(1024)
    order = np.argsort(np.abs(coarse - coarse.mean(axis=0)).sum(axis=1), kind="stable")
    group, found = np.arange(n), []
    for place, i in enumerate(order):
        others = order[place + 1 :]
        others = others[group[others] != group[i]]
        others = others[4 * np.minimum(sizes[others], sizes[i]) >= 3 * np.maximum(sizes[others], sizes[i])]
        for counts in (coarse, fine):
            others = others[7 * np.abs(counts[others] - counts[i]).sum(axis=1, dtype=np.int64) <= sizes[others] + sizes[i]]
        own = elements[ends[i] : ends[i + 1]]
        for j in others:
            if group[j] == group[i]:
                continue
            theirs = elements[ends[j] : ends[j + 1]]
            at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
            common = int((own[at] == theirs).sum())
            if 100 * common >= 75 * (len(own) + len(theirs) - common):
                found.append((int(i), int(j)))
                group[group == group[j]] = group[i]
    return found


def _link(block: pa.Table) -> pa.Table:
    ids, lists = block["set_id"].to_numpy(), block["elements"].combine_chunks()
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    # sets arrive ordered as unsigned numbers; comparing them needs signed order
    elements = lists.flatten().to_numpy(zero_copy_only=False).copy()
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        elements[a:b].sort()
    pairs = np.array(linking_pairs(elements, ends), np.int64).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def _with_texts(docs: DataFrame, filed: DataFrame, classes: DataFrame) -> DataFrame:
    """One text for each filed set, with the list of what it is filed under."""
    candidates = filed.groupBy("set_id").agg(F.collect_set("filed").alias("filed")).join(classes.select("set_id", "key"), "set_id")
    if filed.count() <= BROADCAST_ROWS:
        candidates = F.broadcast(candidates)
    return docs.join(candidates, "key").select("text", "set_id", "filed")


def _meetings(sets: DataFrame, filed: DataFrame) -> DataFrame:
    """A row for each set and each meeting it goes to, in ``filed`` and ``meets``.
    Those filed together meet at once if they are few; a group of n parts meets as
    n * (n + 1) / 2 pairs of parts."""
    parts = filed.groupBy("filed").agg(F.ceil(F.count(F.lit(1)) / PART_SETS).cast("int").alias("parts")).where("parts > 1")
    parts = stored(parts, "shingle_join")  # so few that Spark need not shuffle the sets for them
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(part, other).alias("one"), F.greatest(part, other).alias("other")))
    rows = sets.withColumn("filed", F.explode("filed")).join(parts, "filed", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    return rows.withColumn("meets", F.explode(meets)).drop("parts")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each document ``doc_id``, ``n_shingles`` (distinct shingles of five
    words) and ``component_id``, the smallest doc_id that links reach.

    Two documents are linked if their sets' Jaccard similarity is at least 0.75.
    ``docs`` has doc_id and text; other columns are ignored.  Documents without
    words and NULL texts have no shingles and are linked with nothing.  Shorter
    texts than a shingle are linked with their equals only.  Rows that repeat an id
    with equal text give equal rows; with different texts, each row has its own
    text's group.  Documents without an id are linked like others; a group of only
    such documents has a NULL component_id.
    """
    bound_batches()
    # a document without an id is found again by its text
    docs = docs.select("doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("key"), "text")
    profiles = stored(docs.mapInArrow(_profiles, "doc_id bigint, key bigint, n_shingles bigint, set_id bigint"), "shingle_join")
    classes = profiles.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.min("key").alias("key"))
    classes = stored(classes, "shingle_join")

    signed = docs.select("text").mapInArrow(_signed, "signature bigint, set_id bigint")
    same = Window.partitionBy("signature")
    filed = (
        signed.select("set_id", F.min("set_id").over(same).alias("filed"), F.max("set_id").over(same).alias("last"))
        .where(F.col("filed") < F.col("last"))
        .select("set_id", "filed")
        .distinct()
    )
    filed = stored(filed, "shingle_join")
    counted = _with_texts(docs, filed, classes).mapInArrow(_cell_counts, "set_id bigint, filed array<bigint>, size bigint, cells binary")
    possible = _meetings(counted, filed).groupBy("filed", "meets").applyInArrow(_keep_possible, "set_id bigint, filed bigint")
    possible = stored(possible.distinct(), "shingle_join")

    sets = _with_texts(docs, possible, classes).mapInArrow(_sets, "set_id bigint, filed array<bigint>, elements array<bigint>")
    links = stored(_meetings(sets, possible).groupBy("filed", "meets").applyInArrow(_link, "a bigint, b bigint"), "shingle_join")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    groups = connected_components(both.select(F.col("a").alias("node")), both)
    linked = classes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(first, "component").select("set_id", "component_id")
    return profiles.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
