"""Hard negatives for contrastive training: rows of other labels nearly as close to an anchor as its positives.

Candidates lie in blocks along a Hilbert curve, each with the least and greatest value of
every dimension. From these alone follows between which bounds an anchor's scores in a
block lie, and so which blocks it must read: for its positives those that can hold a
nearest row, for its negatives those whose bounds meet one of its score windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.llm.stages import written

#: Rows of a block and anchors of a pack; both have one label.
BLOCK_ROWS, PACK_ROWS = 4096, 256
#: Packs that one task holds together, and blocks whose bounds it tests together.
PACKS_AT_ONCE, BLOCKS_AT_ONCE = 64, 1024
#: The curve runs through the dimensions that vary most, each cut into 2 ** CURVE_BITS cells.
CURVE_DIMENSIONS, CURVE_BITS = 8, 6
_BLOCK = pa.schema([("block", pa.int64()), ("label", pa.int64()), ("bytes_each", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()),
                    ("lows", pa.binary()), ("highs", pa.binary())])
_BLOCK_SQL = "block long, label long, bytes_each int, ids binary, vectors binary, lows binary, highs binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (integers below 2 ** bits) on a Hilbert curve, by Skilling's bit exchanges."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            on = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(on, low, swapped)
            if i:
                x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x ^ turn:
            keys = keys << 1 | (row >> bit & 1)
    return keys


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists as rows of ``size`` whole numbers: each component times 256, rounded down; shorter lists end in zeros."""
    sizes = np.asarray(column.value_lengths())
    found = np.zeros((len(column), size))
    found[np.arange(size) < sizes[:, None]] = np.asarray(column.flatten(), float)
    return np.floor(found * 256).astype(np.int64)


def _blocks(rows: DataFrame, n_rows: int, size: int, middle: np.ndarray, spread: np.ndarray, name: str) -> DataFrame:
    """Write ``rows`` (vec_id, label, embedding) in blocks of up to ``n_rows`` of one label, in the order of the curve."""
    busiest = np.argsort(-spread, kind="stable")[:CURVE_DIMENSIONS]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("embedding"), size)[:, busiest]
            cells = (values - middle[busiest]) / np.maximum(spread[busiest], 1e-9) / 4 + 0.5  # two deviations to either side
            keys = hilbert_keys(np.clip(cells * 2**CURVE_BITS, 0, 2**CURVE_BITS - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], [*batch.schema.names, "place"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, []

        def block(part: pa.RecordBatch, number: int) -> pa.RecordBatch:
            ids = part.column("vec_id").to_numpy(zero_copy_only=False)
            vectors = _matrix(part.column("embedding"), size)
            kind = next((k for k in ("<i2", "<i4") if len(vectors) and np.array_equal(vectors.astype(k), vectors)), "<i8")
            values = [number, part.column("label")[0].as_py(), int(kind[2]), ids.astype("<i8").tobytes(), vectors.astype(kind).tobytes(),
                      vectors.min(axis=0).astype("<i8").tobytes(), vectors.max(axis=0).astype("<i8").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _BLOCK, strict=True)], schema=_BLOCK)

        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(), len(labels)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                while start < end:
                    if held and held[0].column("label")[0].as_py() != labels[start]:
                        yield block(pa.concat_batches(held), number)
                        number, held = number + 1, []
                    part = batch.slice(start, min(end - start, n_rows - sum(map(len, held))))
                    held, start = [*held, part], start + len(part)
                    if sum(map(len, held)) == n_rows:
                        yield block(pa.concat_batches(held), number)
                        number, held = number + 1, []
        if held:
            yield block(pa.concat_batches(held), number)

    order = ["label", "place", "vec_id"]
    rows = rows.mapInArrow(keyed, "vec_id long, label long, embedding array<double>, place long")
    return written(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(packed, _BLOCK_SQL), name)


def _values(row: dict, column: str) -> np.ndarray:
    return np.frombuffer(row[column], f"<i{row['bytes_each'] if column == 'vectors' else 8}")


def _vectors(rows: list[dict], size: int) -> np.ndarray:
    return np.concatenate([_values(r, "vectors").reshape(-1, size) for r in rows])


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products as exact whole numbers; floating point is quicker where it holds them all."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float64 if most < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def score_bounds(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have with a row between ``lows`` and ``highs``, by interval arithmetic."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return _scores(up, lows) + _scores(down, highs), _scores(up, highs) + _scores(down, lows)


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the first ``count`` of each group: higher scores first, equal ones by the smaller id."""
    order = np.lexsort((ids, -score, group))
    starts = np.flatnonzero(np.append(True, np.diff(group[order]) != 0)) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < count]


class _Search:
    """Reads, for all packs of anchors, the blocks that a rule over their bounds chooses."""

    def __init__(self, blocks: DataFrame, packs: DataFrame, size: int):
        self.blocks, self.size = blocks, size
        self.gangs, self.chunks = packs.count() // PACKS_AT_ONCE + 1, blocks.count() // BLOCKS_AT_ONCE + 1

    @staticmethod
    def _one_of(column: str, count: int):
        return F.pmod(F.xxhash64(column), F.lit(count))

    @staticmethod
    def _each_of(count: int):
        return F.explode(F.expr(f"sequence(0L, {count - 1}L)"))

    def read(self, packs: DataFrame, needed, found, kinds: str) -> DataFrame:
        """``needed(pack, blocks, lows, highs)`` tells which blocks a pack must read, ``found(pack, block)`` gives what it finds in one.

        ``packs`` has the columns of a block, with its number as ``pack``, and those that the two rules use.
        """
        size = self.size
        packs = packs.withColumn("gang", self._one_of("pack", self.gangs))

        def chosen(packs: pa.Table, zones: pa.Table) -> pa.Table:
            pairs, zones = [], zones.to_pylist()
            if zones:
                lows, highs = (np.array([_values(z, c) for z in zones]) for c in ("lows", "highs"))
                for pack in packs.to_pylist():
                    bounds = score_bounds(_vectors([pack], size), lows, highs)
                    pairs += [(pack["gang"], pack["pack"], zones[i]["block"]) for i in np.flatnonzero(needed(pack, zones, *bounds)).tolist()]
            return pa.table(dict(zip(("gang", "pack", "block"), np.array(pairs, np.int64).reshape(-1, 3).T, strict=True)))

        zones = self.blocks.select(
            "block", "label", F.expr("octet_length(ids) div 8").alias("n"), "lows", "highs",
            self._one_of("block", self.chunks).alias("in_chunk"), self._each_of(self.gangs).alias("for_gang"))
        wanted = packs.withColumn("chunk", self._each_of(self.chunks)).groupBy("gang", "chunk").cogroup(
            zones.groupBy("for_gang", "in_chunk")).applyInArrow(chosen, "gang long, pack long, block long")
        wanted = written(wanted, "blocks-to-read")

        def searched(blocks: pa.Table, packs: pa.Table) -> pa.Table:
            rows = [found(pack, block) for block in blocks.to_pylist() for pack in packs.to_pylist()]
            names = [k.split(" ")[0] for k in kinds.split(", ")]
            return pa.table({n: np.concatenate([r[i] for r in rows]) if rows else np.zeros(0, np.int64) for i, n in enumerate(names)})

        blocks = self.blocks.join(wanted.select("block", "gang").distinct(), "block")
        packs = packs.drop("gang").join(wanted.withColumnsRenamed({"block": "of_block", "gang": "of_gang"}), "pack")
        return blocks.groupBy("block", "gang").cogroup(packs.groupBy("of_block", "of_gang")).applyInArrow(searched, kinds)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The best negatives for each anchor and each of its nearest positives.

    ``vectors`` has vec_id, embedding and a whole-number label; ``anchors`` is the SQL
    condition that makes a row an anchor. A score is the inner product of two vectors
    whose components are multiplied by 256 and rounded down. An anchor's positives are
    the ``positives`` rows of its label with the highest scores; its negatives for one of
    them are the ``negatives`` rows of other labels with the highest scores from
    ``least_percent`` percent of the positive's score up to that score. Equal scores go by vec_id.

    Rows without vec_id, label or vector, or with a null or non-finite component, take no
    part; shorter vectors count as ended by zeros. Rows with one vec_id each count, but
    are never positives of each other. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN counts as greater
    rows = vectors.filter(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    chosen = rows.filter(anchors).select("vec_id", F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    rows = rows.select(*[F.col(c).cast(t) for c, t in (("vec_id", "long"), ("label", "long"), ("embedding", "array<double>"))])
    stats = rows.select(F.posexplode("embedding")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    size = len(stats)
    repeats = rows.groupBy("vec_id").count().agg(F.coalesce(F.max("count"), F.lit(1))).first()[0]  # rows that an anchor must leave out
    shape = size, *(np.array([r[i] * 256 for r in stats]) for i in (1, 2))
    blocks = _blocks(rows, BLOCK_ROWS, *shape, "vector-blocks")
    packs = _blocks(chosen, PACK_ROWS, *shape, "anchor-packs").withColumnRenamed("block", "pack")
    search = _Search(blocks, packs, size)

    def may_hold_nearest(pack: dict, zones: list[dict], least: np.ndarray, most: np.ndarray) -> np.ndarray:
        same = np.array([z["label"] == pack["label"] for z in zones])
        # Blocks with enough rows, the best first, show how high the last positive scores at least.
        order = np.argsort(-np.where(same, least, np.iinfo(np.int64).min), axis=1, kind="stable")
        rows = np.cumsum(np.where(same, [z["n"] for z in zones], 0)[order], axis=1) >= positives + repeats
        last = np.take_along_axis(least, np.take_along_axis(order, rows.argmax(axis=1)[:, None], axis=1), axis=1)
        last = np.where(rows.any(axis=1)[:, None], last, np.iinfo(np.int64).min)
        return same & (most >= last).any(axis=0)

    def nearest(pack: dict, block: dict) -> tuple[np.ndarray, ...]:
        scores, ids, own = _scores(_vectors([pack], size), _vectors([block], size)), _values(block, "ids"), _values(pack, "ids")
        count = min(len(ids), positives + repeats)
        at, row = np.nonzero(scores >= np.partition(scores, -count, axis=1)[:, -count, None])
        others = own[at] != ids[row]
        at, row = at[others], row[others]
        best = first_of_each(at, scores[at, row], ids[row], positives)
        at, row = at[best], row[best]
        return np.full(len(at), pack["pack"]), at, ids[row], scores[at, row]

    def ranked(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
        return found.withColumn("rank", rank).filter(F.col("rank") <= count)

    near = search.read(packs, may_hold_nearest, nearest, "pack long, at long, positive_id long, positive_score long")
    near = ranked(near, ["pack", "at"], "positive_score", "positive_id", positives)
    near = near.groupBy("pack").agg(F.collect_list(F.struct("at", "rank", "positive_id", "positive_score")).alias("near"))
    packs = packs.join(written(near, "positives"), "pack")

    def windows(pack: dict) -> tuple[np.ndarray, ...]:
        at, number, ids, high = np.array([[n[c] for c in ("at", "rank", "positive_id", "positive_score")] for n in pack["near"]], np.int64).T
        return at, number, ids, -(-least_percent * high // 100), high

    def meets_window(pack: dict, zones: list[dict], least: np.ndarray, most: np.ndarray) -> np.ndarray:
        at, _, _, low, high = windows(pack)
        other = np.array([z["label"] != pack["label"] for z in zones])
        return other & ((most[at] >= low[:, None]) & (least[at] <= high[:, None]) & (low <= high)[:, None]).any(axis=0)

    def within(pack: dict, block: dict) -> tuple[np.ndarray, ...]:
        at, number, positive, low, high = windows(pack)
        scores, ids, own = _scores(_vectors([pack], size), _vectors([block], size)), _values(block, "ids"), _values(pack, "ids")
        parts = []
        for rank in range(1, positives + 1):
            w = np.flatnonzero(number == rank)
            window, row = np.nonzero((scores[at[w]] >= low[w, None]) & (scores[at[w]] <= high[w, None]))
            window = w[window]
            best = first_of_each(window, scores[at[window], row], ids[row], negatives)
            window, row = window[best], row[best]
            parts.append((np.full(len(row), pack["pack"]), at[window], own[at[window]], number[window], positive[window],
                          high[window], ids[row], scores[at[window], row]))
        return tuple(np.concatenate(p) for p in zip(*parts, strict=True))

    kinds = ("pack long, at long, anchor_id long, number long, positive_id long, "
             "positive_score long, negative_id long, negative_score long")
    found = search.read(packs, meets_window, within, kinds)
    found = ranked(found, ["pack", "at", "number"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
