"""Masked pseudo-likelihood of texts under a small network that sees both sides of each word.

The network predicts the class of a word from the classes of the two words
before and after it. With the share of the word in its class, this gives the
conditional probability of every word; their summed logarithms score a text.

Every distinct word has its own row in a table, with its count and its class. The
commonest words are classes of their own; each other word belongs to the class whose
words have the most similar neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.stages import written
from sellerscope.llm.words import word_hashes

#: A chunk of texts is closed at this many words; it numbers its distinct words.
CHUNK_WORDS = 1 << 20
#: Words of a chunk whose neighbours are looked at together.
PART_WORDS = 1 << 17
#: The shared classes are learned from the neighbours of this many common words; a neighbour is told apart if it is among the first ``ANCHORS``.
COMMON, ANCHORS = 512, 126
#: Kinds of neighbours: the edge of a text, each anchor, any other word.
KINDS = ANCHORS + 2
#: Classes: the commonest words have their own, the others share ``SHARED`` ones; then one for the edge of a text.
OWN, SHARED = 47, 16
CLASSES = OWN + SHARED + 1
#: Classes are predicted in two steps, first a group of classes, then one in it.
GROUP = 8
SIDES = (-2, -1, 1, 2)
HIDDEN = 16
BATCH, RATE = 4096, 0.01
OUTPUTS = CLASSES // GROUP + CLASSES
#: One table for each side, biases of the hidden values, and output weights, whose last row holds biases.
SHAPES = ((len(SIDES) * CLASSES, HIDDEN), (HIDDEN,), (HIDDEN + 1, OUTPUTS))


def first_weights() -> np.ndarray:
    rng = np.random.default_rng(11)
    return np.concatenate([rng.normal(0, 0.1, np.prod(s)) for s in SHAPES]).astype(np.float32)


def _parts(flat: np.ndarray) -> list[np.ndarray]:
    cuts = np.cumsum([np.prod(s) for s in SHAPES])[:-1]
    return [p.reshape(s) for p, s in zip(np.split(flat, cuts), SHAPES, strict=True)]


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all words, the classes around each word, and the bounds of the texts, which hold a class in each byte.

    Those around are rows of the network's tables: (side, word), counted on from side to side.
    """
    own = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    bounds = np.cumsum([0, *map(len, texts)])
    # Between texts lie as many edge classes as the window reaches.
    place = np.arange(len(own)) + len(SIDES) // 2 * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    padded = np.full(len(own) + len(SIDES) // 2 * (len(bounds) + 1), CLASSES - 1)
    padded[place] = own
    return own, np.stack([padded[place + s] + k * CLASSES for k, s in enumerate(SIDES)]), bounds


def _log_shares(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _forward(parts: list[np.ndarray], own: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hidden values, log-probabilities of the groups, those of the classes in each word's group, and the flat places of these."""
    tables, bias, out = parts
    hidden = np.ones((len(own), HIDDEN + 1), np.float32)
    np.tanh(tables.take(around, axis=0).sum(axis=0) + bias, out=hidden[:, :-1])
    logits = hidden @ out
    columns = CLASSES // GROUP + (own // GROUP * GROUP)[:, None] + np.arange(GROUP)
    columns += np.arange(0, logits.size, OUTPUTS)[:, None]
    return hidden, _log_shares(logits[:, : CLASSES // GROUP]), _log_shares(logits.ravel().take(columns)), columns


def log_probabilities(parts: list[np.ndarray], own: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Of the class of each word, given those around it."""
    _, groups, inside, _ = _forward(parts, own, around)
    rows = np.arange(len(own))
    return groups[rows, own // GROUP] + inside[rows, own % GROUP]


class Trainer:
    """Mini-batch training with per-weight step sizes (Adam)."""

    def __init__(self, flat: np.ndarray):
        self.flat, self.parts = flat.copy(), None
        self.parts = _parts(self.flat)
        self.mean, self.square, self.steps = np.zeros_like(flat), np.zeros_like(flat), 0

    def step(self, own: np.ndarray, around: np.ndarray) -> None:
        hidden, groups, inside, columns = _forward(self.parts, own, around)
        groups, inside, rows = np.exp(groups), np.exp(inside), np.arange(len(own))
        groups[rows, own // GROUP] -= 1
        inside[rows, own % GROUP] -= 1
        error = np.zeros((len(own), OUTPUTS), np.float32)
        error[:, : CLASSES // GROUP] = groups
        error.ravel()[columns] = inside
        kept = hidden[:, :-1]
        back = (error @ self.parts[2][:-1].T) * (1 - kept * kept)
        places = (around[:, :, None] * HIDDEN + np.arange(HIDDEN)).reshape(len(SIDES), -1)
        tables = sum(np.bincount(p, back.ravel(), len(self.parts[0]) * HIDDEN) for p in places)
        slope = np.concatenate([tables, back.sum(axis=0), (hidden.T @ error).ravel()]).astype(np.float32) / len(own)
        self.steps += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        self.flat -= RATE * (self.mean / (1 - 0.9**self.steps)) / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-6)


def numbered(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` in chunks: the ids, the distinct words (hashes), and the texts as numbers of words.

    Words count from 1; a 0 stands before, between and after the texts.
    """

    def chunk(name: int, ids: list[int | None], parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words = np.unique(np.concatenate([p[0] for p in parts]))
        codes = np.zeros(sum(len(p[1]) for p in parts) + len(ids) + 1, _code_type(len(words)))
        at = 0
        for some, numbers, lengths in parts:
            places = at + np.arange(len(numbers)) + np.repeat(np.arange(1, len(lengths) + 1), lengths)
            codes[places] = (np.searchsorted(words, some) + 1)[numbers]
            at += len(numbers) + len(lengths)
        lists = [pa.array([x], pa.list_(pa.int64())) for x in (ids, words.view(np.int64))]
        return pa.RecordBatch.from_arrays([pa.array([name]), *lists, pa.array([codes.tobytes()])], ["chunk", "ids", "words", "codes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, size = TaskContext.get().partitionId() << 32, 0
        ids, parts = [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found, bounds = word_hashes(part.column("text").to_pylist())
                ids += part.column("doc_id").to_pylist()
                some, numbers = np.unique(found, return_inverse=True)
                parts.append((some, numbers.astype(np.uint32), np.diff(bounds)))
                size += len(found)
                if size >= CHUNK_WORDS:
                    yield chunk(name, ids, parts)
                    name, size = name + 1, 0
                    ids, parts = [], []
        if ids:
            yield chunk(name, ids, parts)

    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(run, "chunk long, ids array<long>, words array<long>, codes binary")


def _code_type(words: int) -> type:
    return np.uint16 if words < 1 << 16 else np.uint32


def common_words(chunks: DataFrame) -> np.ndarray:
    """The ``COMMON`` most frequent words, commonest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, codes in _chunks(batches):
            counts = np.bincount(codes, minlength=len(words) + 1)[1:]
            # Whatever is common in all texts is so in some chunk; leaving out rare words of a chunk spares most rows.
            often = counts * 50_000 >= len(codes)
            yield pa.RecordBatch.from_arrays([pa.array(words[often]), pa.array(counts[often])], ["word", "n"])

    sums = chunks.select("words", "codes").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.array([r["word"] for r in sums.orderBy(F.desc("n"), "word").limit(COMMON).collect()], np.int64)


def _ranks(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Rank of each distinct word among the common ones, ``COMMON`` for others."""
    ranks = np.full(len(words), COMMON)
    _, here, there = np.intersect1d(words, common, assume_unique=True, return_indices=True)
    ranks[here] = there
    return ranks


def _neighbours(ranks: np.ndarray, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Number, and kinds of neighbours left and right, of each word; in parts, which bounds the memory."""
    kind = np.concatenate([[0], np.minimum(ranks, ANCHORS) + 1])
    for at in range(1, len(codes) - 1, PART_WORDS):
        part = codes[at - 1 : at + PART_WORDS + 1]
        kinds, inside = kind[part], np.flatnonzero(part[1:-1]) + 1
        yield part[inside].astype(np.int64) - 1, kinds[inside - 1], kinds[inside + 1]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and codes of each chunk."""
    for batch in batches:
        for words, codes in zip(batch.column("words"), batch.column("codes"), strict=True):
            words = words.values.to_numpy()
            yield words, np.frombuffer(codes.as_buffer(), _code_type(len(words)))


def common_neighbours(chunks: DataFrame, common: np.ndarray) -> np.ndarray:
    """How often each common word has each kind of neighbour on its left, then on its right; summed by Spark."""
    cells = COMMON * 2 * KINDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells + 2 * KINDS, np.int64)
        for words, codes in _chunks(batches):
            ranks = _ranks(words, common)
            for own, left, right in _neighbours(ranks, codes):
                rows = ranks[own] * 2 * KINDS
                counts += np.bincount(rows + left, minlength=len(counts)) + np.bincount(rows + KINDS + right, minlength=len(counts))
        seen = np.flatnonzero(counts[:cells])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["cell", "n"])

    sums = chunks.select("words", "codes").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(cells)
    counts[sums["cell"]] = sums["n"]
    return counts.reshape(COMMON, 2 * KINDS)


def neighbour_classes(counts: np.ndarray) -> np.ndarray:
    """For each shared class the log-probabilities of its neighbours, fitted to words with these ``counts`` of neighbours.

    Words and classes are fitted in turn: each word moves to the class that makes
    its neighbours likeliest, then each class takes the mean of its words.
    """
    general = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
    rows = counts[counts.sum(axis=1) > 0]
    shares = np.log((rows + 20 * general) / (rows.sum(axis=1, keepdims=True) + 20))
    # The first classes are single words, each the one that those before explain worst.
    model, best = np.tile(np.log(general), (SHARED, 1)), rows @ np.log(general)
    for k in range(min(SHARED, len(rows))):
        model[k] = shares[np.argmax((rows * shares).sum(axis=1) - best)]
        best = np.maximum(best, rows @ model[k])
    for _ in range(20):
        member = np.eye(SHARED)[np.argmax(rows @ model.T, axis=1)]
        sums = member.T @ rows
        model = np.log((sums + 20 * general) / (sums.sum(axis=1, keepdims=True) + 20))
    return model


def word_table(chunks: DataFrame) -> DataFrame:
    """(word, n, class) for every distinct word: its hash, how often it occurs, and its class.

    Each chunk finds the class that fits the neighbours of a word there; the
    class with most occurrences behind it counts.
    """
    common = common_words(chunks)
    counts = common_neighbours(chunks, common)
    model = neighbour_classes(counts[OWN:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (model[:, :KINDS, None] + model[:, None, KINDS:]).reshape(SHARED, -1)
        for words, codes in _chunks(batches):
            ranks = _ranks(words, common)
            pair = np.concatenate([np.zeros(0, np.uint16), *((left * KINDS + right).astype(np.uint16) for _, left, right in _neighbours(ranks, codes))])
            own = codes[codes > 0].astype(np.int64) - 1
            best, classes = np.full(len(words), -np.inf), np.zeros(len(words), np.int64)
            for k in range(SHARED):
                fit = np.bincount(own, pairs[k][pair], len(words))
                classes[fit > best] = OWN + k
                best = np.maximum(best, fit)
            classes = np.where(ranks < OWN, ranks, classes)
            counts = np.bincount(codes, minlength=len(words) + 1)[1:]
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts), pa.array(classes.astype(np.int16))], ["word", "n", "class"])

    votes = chunks.select("words", "codes").mapInArrow(run, "word long, n long, class short").repartition("word")
    votes = votes.groupBy("word", "class").agg(F.sum("n").alias("n"))
    return votes.groupBy("word").agg(F.sum("n").alias("n"), F.max_by("class", F.struct("n", "class")).alias("class"))


def classified(chunks: DataFrame, words: DataFrame) -> DataFrame:
    """(doc_id, classes, log_counts): the class of each word of a text as a byte, and the summed logarithms of the words' counts."""

    def run(chunk: pa.Table, found: pa.Table) -> pa.Table:
        classes, logs = np.full(found.num_rows + 1, CLASSES - 1, np.uint8), np.zeros(found.num_rows + 1)
        place = found.column("place").to_numpy() + 1
        classes[place], logs[place] = found.column("class").to_numpy(), found.column("log_n").to_numpy()
        codes = np.frombuffer(chunk.column("codes")[0].as_buffer(), _code_type(found.num_rows))
        edges, sums, text = np.flatnonzero(codes == 0), np.cumsum(logs[codes]), classes[codes].tobytes()
        texts = [text[a + 1 : b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.table({"doc_id": chunk.column("ids")[0].values, "classes": pa.array(texts, pa.binary()), "log_counts": np.diff(sums[edges])})

    places = chunks.select("chunk", F.posexplode("words").alias("place", "word")).join(words, "word")
    places = places.select(F.col("chunk").alias("of"), "place", "class", F.log("n").cast("float").alias("log_n"))
    texts = chunks.select("chunk", "ids", "codes").groupBy("chunk")
    return texts.cogroup(places.groupBy("of")).applyInArrow(run, "doc_id long, classes binary, log_counts double")


def train(texts: DataFrame, rounds: int = 2) -> np.ndarray:
    """Fit the network to all ``texts`` (classes), each of which takes part in one round.

    In a round every task starts from the same weights and trains on its own
    documents; the results are averaged by the number of words behind them.
    """
    weights = first_weights()
    source = texts.select("classes", F.pmod(F.xxhash64("classes"), F.lit(rounds)).alias("round"))
    for number in range(rounds):
        start = weights

        def run(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            trainer, words = Trainer(start), 0
            rest: list[tuple[np.ndarray, np.ndarray]] = []
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    own, around, _ = windows(batch.column("classes").slice(at, 256).to_pylist())
                    words += len(own)
                    rest.append((own, around))
                    own, around = np.concatenate([o for o, _ in rest]), np.concatenate([a for _, a in rest], axis=1)
                    full = len(own) - len(own) % BATCH
                    for i in range(0, full, BATCH):
                        trainer.step(own[i : i + BATCH], around[:, i : i + BATCH])
                    rest = [(own[full:], around[:, full:])]
            if rest and len(rest[0][0]):
                trainer.step(*rest[0])
            if words:
                places = pa.array(np.arange(len(start)))
                yield pa.RecordBatch.from_arrays([places, pa.array(trainer.flat.astype(float) * words), pa.array(np.full(len(start), words))], ["at", "w", "n"])

        part = source.filter(F.col("round") == number).select("classes").mapInArrow(run, "at long, w double, n long")
        means = part.groupBy("at").agg((F.sum("w") / F.sum("n")).alias("w")).toPandas()
        if len(means):
            weights = means.sort_values("at")["w"].to_numpy(np.float32)
    return weights


def likelihoods(docs: DataFrame, rounds: int = 2) -> DataFrame:
    """Train on all ``docs`` (doc_id, text), then score each of them.

    Returns doc_id, n_words, log_likelihood (sum over all words of the log-probability
    given both sides) and per_word (its mean). A text without words has a sum of
    0 and a null mean.
    """
    chunks = written(numbered(docs), "chunks")
    words = written(word_table(chunks), "words")
    texts = written(classified(chunks, words), "classes")
    sizes = np.ones(CLASSES)
    for row in words.groupBy("class").agg(F.sum("n").alias("n")).collect():
        sizes[row["class"]] = row["n"]
    log_sizes, weights = np.log(sizes), train(texts, rounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = _parts(weights)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                own, around, bounds = windows(part.column("classes").to_pylist())
                logs = -log_sizes[own]
                for i in range(0, len(own), BATCH):
                    logs[i : i + BATCH] += log_probabilities(parts, own[i : i + BATCH], around[:, i : i + BATCH])
                sums = np.diff(np.append(0.0, np.cumsum(logs))[bounds]) + part.column("log_counts").to_numpy()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(sums)], ["doc_id", "n_words", "log_likelihood"])

    scored = texts.mapInArrow(run, "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "n_words"))
