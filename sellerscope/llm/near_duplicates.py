"""Near-duplicate documents by min-max hashing.

Under each random permutation of the shingles a text keeps both its smallest and
its largest value, so half as many permutations give a signature of the same
length. Bands of the signature propose texts for comparison, full shingle sets
decide, and linked texts form components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.llm.components import connected_components
from sellerscope.llm.stages import written
from sellerscope.llm.words import mixed, shingle_sets

#: Equal values that put two texts into one bucket: three permutations, two values each.
BAND_PERMUTATIONS = 3
#: Texts with a similarity of 0.8 share none of these bands with a chance of about 1 in 5,000.
BANDS = 28


def text_key(column: str = "text"):
    """16 bytes that stand for the exact text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(column), F.lit("")).cast("binary")))


def band_hashes(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band over the smallest and largest value of its permutations."""
    count = bands * BAND_PERMUTATIONS
    seeds = mixed(np.arange(1, 2 * count + 1, dtype=np.uint64))
    flips, factors = seeds[:count, None], seeds[count:, None] | np.uint64(1)
    low, high = np.full(count, 2**64 - 1, np.uint64), np.zeros(count, np.uint64)
    for at in range(0, len(shingles), 2048):
        values = (shingles[at : at + 2048] ^ flips) * factors
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    parts = mixed(low) * np.uint64(3) + mixed(high)
    steps = mixed(np.arange(7, 7 + count, dtype=np.uint64)) | np.uint64(1)
    return mixed((mixed(parts) * steps).reshape(bands, -1).sum(axis=1, dtype=np.uint64))


def _signatures(words: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sizes, hashes = [], []
                for shingles in shingle_sets(part.column("text").to_pylist(), words):
                    sizes.append(len(shingles))
                    hashes.append(band_hashes(shingles, bands).view(np.int64) if len(shingles) else [])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("key"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.list_(pa.int64()))],
                    ["doc_id", "key", "n_shingles", "bands"],
                )

    return run


def _similar(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                left = shingle_sets(part.column("text_a").to_pylist(), words)
                centres = part.column("text_b").to_pylist()
                fresh = [i == 0 or t != centres[i - 1] for i, t in enumerate(centres)]
                rights = shingle_sets([t for t, new in zip(centres, fresh, strict=True) if new], words)
                right, linked = np.zeros(0, np.uint64), []
                for x, new in zip(left, fresh, strict=True):
                    right = next(rights) if new else right
                    shared = len(np.intersect1d(x, right, assume_unique=True))
                    linked.append(100 * shared >= percent * (len(x) + len(right) - shared))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                sets = [s.view(np.int64) for s in shingle_sets(part.column("text").to_pylist(), words)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("component"), pa.array(sets, pa.list_(pa.int64()))],
                    ["key", "component", "shingles"],
                )

    return run


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = BANDS) -> DataFrame:
    """One row per distinct text of ``docs`` (doc_id, text) with its group of near duplicates.

    Texts are linked when their sets of ``words``-word shingles have
    ``100 * |intersection| >= percent * |union|``; groups are the connected
    components of those links. Returns:

    * ``key``: see :func:`text_key`; equal texts share a row
    * ``n_shingles``: size of the set; 0 for texts without words, which belong to no group
    * ``component``: key that stands for the group, null when ``n_shingles`` is 0
    * ``component_id``: smallest doc_id of the group; null ids are passed over

    Within a bucket texts are compared with one centre, the text found in the
    fullest buckets, never with each other. Where a bucket still holds several
    groups afterwards, :func:`_across_groups` finds the links between them.
    """
    source = docs.select("doc_id", text_key().alias("key"), F.col("text").cast("binary").alias("text"))
    raw = source.mapInArrow(_signatures(words, bands), "doc_id long, key binary, n_shingles long, bands array<long>")
    texts = written(
        raw.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "signatures",
    )

    slots = texts.select("key", F.explode("bands").alias("bucket"))
    shared = slots.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    slots = written(slots.join(shared, "bucket"), "buckets")
    fullness = slots.groupBy("key").agg(F.sum("size").alias("fullness"))
    centres = slots.join(fullness, "key").groupBy("bucket").agg(F.max(F.struct("fullness", "key"))["key"].alias("b"))
    pairs = slots.join(centres, "bucket").filter("key != b").select(F.col("key").alias("a"), "b").distinct()

    # Whole texts are shuffled once, and only those that share a bucket are needed again.
    shared_texts = source.join(slots.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    shared_texts = written(shared_texts, "texts")
    links = written(_confirmed(shared_texts, pairs, words, percent), "links")
    groups = connected_components(links)
    more = written(_across_groups(shared_texts, slots, groups, words, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "key"))
    labelled = texts.join(groups, texts["key"] == groups["vertex"], "left").select("key", "doc_id", "n_shingles", own.alias("component"))
    labelled = written(labelled, "groups")
    first = labelled.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.drop("doc_id").join(first, "component", "left").select("key", "n_shingles", "component", "component_id")


def _confirmed(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of keys of ``texts`` whose full shingle sets are similar enough."""
    both = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_similar(words, percent), "a binary, b binary")


def _across_groups(texts: DataFrame, slots: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between texts that share a bucket of three or more but are in different groups so far.

    Shingles are put in one order, rarest first. Two sets that are similar enough
    have their first common shingle near the front of both, and what follows it
    bounds what they can share. So only front shingles are joined, and a pair is
    compared in full only where that bound allows a link.
    """
    labels = slots.filter("size > 2").join(groups.withColumnRenamed("vertex", "key"), "key", "left")
    labels = labels.withColumn("component", F.coalesce("component", "key"))
    mixed_buckets = labels.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo != hi")
    open_texts = written(labels.join(mixed_buckets, "bucket", "left_semi").select("key", "component").distinct(), "open")
    sets = texts.join(open_texts, "key").select("key", "component", "text")
    sets = written(sets.mapInArrow(_sets(words), "key binary, component binary, shingles array<long>"), "sets")

    rows = sets.select("key", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("f"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy("f", "shingle")) - 1
    front = rows.join(counts, "shingle").withColumn("at", rank).filter(f"100 * (n - at) >= {percent} * n and lo != hi")
    front = written(front.select("key", "component", "n", "at", "shingle"), "front")
    a, b = front.alias("a"), front.alias("b")
    most = F.least(F.expr("a.n - a.at"), F.expr("b.n - b.at"))
    fits = (F.expr("a.component < b.component")) & (100 * most >= percent * (F.expr("a.n + b.n") - most))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & fits).select(F.col("a.key").alias("a"), F.col("b.key").alias("b"))
    return _confirmed(texts, pairs.distinct(), words, percent)


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the one with the smallest doc_id, with all its columns.

    Rows without words are in no group and all stay. If several rows of a group have
    its smallest id, or none has an id, one of them stays.
    """
    classes = near_duplicate_classes(docs, words, percent).withColumnsRenamed({"key": "_key", "component": "_component"})
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), text_key().alias("_key")).join(classes, "_key")
    chosen = rows.filter(F.col("doc.doc_id").eqNullSafe(F.col("component_id")) & F.col("_component").isNotNull()).dropDuplicates(["_component"])
    return chosen.select("doc.*").unionByName(rows.filter("_component is null").select("doc.*"))
