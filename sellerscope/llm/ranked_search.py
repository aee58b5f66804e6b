"""Exact BM25 search with block-max pruning.

Each task builds inverted indexes over its own documents. An index keeps, for each
common term and block of documents, the largest impact, so a query scores only blocks that
could still enter its best ``k``. Bounds and scores of many queries are computed together, as
matrix products in single precision; what may be among the best is then scored exactly. Document frequencies and lengths are those of
the whole collection, so the lists of all tasks merge into the exact result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.llm.stages import written
from sellerscope.llm.words import word_hashes

K1, B = 1.2, 0.75
#: Documents in a block; documents and bytes of text in one index.
BLOCK_DOCUMENTS = 32
INDEX_DOCUMENTS, INDEX_BYTES = 4096, 8_000_000
#: Terms that more than this share of an index's documents hold are common; at most so many of them.
COMMON_SHARE, COMMON_TERMS = 0.03, 2048
#: Queries, and terms of them, that are searched for together.
GROUP_QUERIES, GROUP_TERMS = 512, 200_000
#: Bytes of query text that are searched for at once; more queries take further passes.
QUERY_BYTES = 64_000_000


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the ranges one after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())


class BlockIndex:
    """Inverted index of some documents over a given sorted vocabulary of word hashes.

    Documents are placed by length, so that those of a block are alike and its bounds tight. The
    impacts of common terms also stand in a dense table, which many queries are multiplied with at once.
    """

    def __init__(self, texts: list[bytes | None], vocabulary: np.ndarray, mean_length: float):
        hashes, bounds = word_hashes(texts)
        lengths = np.diff(bounds)
        self.order = np.argsort(lengths, kind="stable")
        place = np.argsort(self.order)
        self.size = -(-len(texts) // BLOCK_DOCUMENTS) * BLOCK_DOCUMENTS
        term = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
        known = vocabulary[term] == hashes if len(vocabulary) else np.zeros(0, bool)
        keys, counts = np.unique((term * self.size + np.repeat(place, lengths))[known], return_counts=True)
        terms, self.docs = np.divmod(keys, max(1, self.size))
        self.impacts = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.order][self.docs] / mean_length))
        self.starts = np.searchsorted(terms, np.arange(len(vocabulary) + 1))

        holders = np.diff(self.starts)
        common = np.argsort(-holders, kind="stable")[:COMMON_TERMS]
        common = common[holders[common] > COMMON_SHARE * self.size]
        self.column = np.full(len(vocabulary), -1)
        self.column[common] = np.arange(len(common))
        self.table = np.zeros((len(common), self.size), np.float32)
        columns = self.column[terms]
        inside = columns >= 0
        self.table[columns[inside], self.docs[inside]] = self.impacts[inside]
        self.highest = self.table.reshape(len(common), self.size // BLOCK_DOCUMENTS, BLOCK_DOCUMENTS).max(axis=2)

        by_doc = np.argsort(self.docs, kind="stable")
        self.doc_terms, self.doc_impacts = terms[by_doc], self.impacts[by_doc]
        self.doc_starts = np.searchsorted(self.docs[by_doc], np.arange(self.size + 1))

    def _rare_scores(self, terms: np.ndarray, weights: np.ndarray, owner: np.ndarray, queries: int) -> np.ndarray:
        """What the terms outside the dense table add to the score of each query and document."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        held = np.flatnonzero((sizes > 0) & (self.column[terms] < 0))
        terms, sizes = terms[held], sizes[held]
        rows = _ranges(self.starts[terms], self.starts[terms + 1])
        at = np.repeat(owner[held] * self.size, sizes) + self.docs[rows]
        found = np.bincount(at, np.repeat(weights[held], sizes) * self.impacts[rows], minlength=queries * self.size)
        return found.reshape(queries, self.size).astype(np.float32)

    def candidates(self, term_sets: list[np.ndarray], idf: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and place of every document that can be among the ``k`` best of the query with a score of at least ``least``.

        The best block of each query is scored first; then only blocks whose bound reaches the ``k``-th score so far.
        """
        queries = len(term_sets)
        terms, owner = np.concatenate(term_sets), np.repeat(np.arange(queries), [len(t) for t in term_sets])
        weights, columns = idf[terms], self.column[terms]
        common = np.zeros((queries, len(self.table)), np.float32)
        common[owner[columns >= 0], columns[columns >= 0]] = weights[columns >= 0]
        rare = self._rare_scores(terms, weights, owner, queries)
        bounds = common @ self.highest + rare.reshape(queries, -1, BLOCK_DOCUMENTS).max(axis=2)
        # Single precision is off by at most this share, as no summand is negative.
        least = least.astype(np.float32)
        slack = np.float32(1 - 4 * np.finfo(np.float32).eps * (len(self.table) + 8))
        scores = np.zeros_like(rare)
        chosen = np.arange(bounds.shape[1]) == bounds.argmax(axis=1)[:, None]
        chosen &= bounds >= (least * slack)[:, None]
        left = ~chosen
        for _ in range(2):
            for block in np.flatnonzero(chosen.any(axis=0)):
                rows, docs = np.flatnonzero(chosen[:, block]), slice(block * BLOCK_DOCUMENTS, (block + 1) * BLOCK_DOCUMENTS)
                scores[rows, docs] = common[rows] @ self.table[:, docs] + rare[rows, docs]
            if self.size >= k:
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            chosen = left & (bounds >= (least * slack)[:, None])
        return np.nonzero((scores > 0) & (scores >= (least * slack)[:, None]))

    def scores(self, places: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of the documents at ``places`` for a query that gives these ``weights`` to the vocabulary."""
        first, last = self.doc_starts[places], self.doc_starts[places + 1]
        rows = _ranges(first, last)
        return np.bincount(np.repeat(np.arange(len(places)), last - first), weights[self.doc_terms[rows]] * self.doc_impacts[rows], minlength=len(places))


def _groups(term_sets: list[np.ndarray]) -> Iterator[slice]:
    """Runs of queries that are searched for together."""
    start, terms = 0, 0
    for at, found in enumerate(term_sets):
        if at > start and (at - start == GROUP_QUERIES or terms + len(found) > GROUP_TERMS):
            yield slice(start, at)
            start, terms = at, 0
        terms += len(found)
    if start < len(term_sets):
        yield slice(start, len(term_sets))


def _query_terms(queries: DataFrame) -> tuple[list[int], list[np.ndarray]]:
    rows = queries.collect()
    hashes, bounds = word_hashes([r["text"] for r in rows])
    return [r["query_id"] for r in rows], [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Documents that hold each term, number of documents, and their mean length, over the whole collection."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        counts = np.zeros(len(vocabulary) + 2, np.int64)  # at the end: documents, words
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                texts = batch.column("text").slice(at, 512).to_pylist()
                hashes, bounds = word_hashes(texts)
                if len(vocabulary):
                    term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                    known = vocabulary[term] == hashes
                    pairs = np.unique((term * len(texts) + np.repeat(np.arange(len(texts)), np.diff(bounds)))[known])
                    counts[:-2] += np.bincount(pairs // len(texts), minlength=len(vocabulary))
                counts[-2:] += len(texts), len(hashes)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["term", "n"])

    totals = np.zeros(len(vocabulary) + 2)
    sums = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    totals[sums["term"]] = sums["n"]
    return totals[:-2], totals[-2], max(1.0, totals[-1] / max(1.0, totals[-2]))


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of all ``docs`` (doc_id, text) for each of ``queries`` (query_id, text) by BM25.

    A query is the set of distinct words of its text. Returns query_id, rank from
    1, doc_id and score; equal scores go by the smaller doc_id. Documents that share no
    word with the query are never returned, nor are rows without an id. Queries
    are searched in blocks of bounded size, each against all documents.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    queries = queries.filter("query_id is not null").select("query_id", F.col("text").cast("binary").alias("text"))
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = int(size // QUERY_BYTES) + 1
    results = None
    for number in range(passes):
        part = _search(docs, queries.filter(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number), k)
        results = part if results is None else results.unionByName(part)
    return results


def _search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    ids, term_sets = _query_terms(queries)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *term_sets]))
    frequency, total, mean_length = _statistics(docs, vocabulary)
    idf = np.log1p((total - frequency + 0.5) / (frequency + 0.5))
    shared = docs.sparkSession.sparkContext.broadcast((ids, [np.searchsorted(vocabulary, t) for t in term_sets], vocabulary, idf, mean_length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, term_sets, vocabulary, idf, mean_length = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(ids)
        groups, least, weights = list(_groups(term_sets)), np.zeros(len(ids)), np.zeros(len(vocabulary))

        def search(doc_ids: list[int], texts: list[bytes | None]) -> None:
            index = BlockIndex(texts, vocabulary, mean_length)
            names = np.array(doc_ids, np.int64)[index.order]
            for group in groups:
                queries, places = index.candidates(term_sets[group], idf, k, least[group])
                found, starts = np.unique(queries, return_index=True)
                for q, some in zip(found + group.start, np.split(places, starts[1:]), strict=False):
                    weights[term_sets[q]] = idf[term_sets[q]]
                    known, scores = np.append(best[q][0], names[some]), np.append(best[q][1], index.scores(some, weights))
                    weights[term_sets[q]] = 0
                    order = np.lexsort((known, -scores))[:k]
                    best[q] = known[order], scores[order]
                    if len(order) == k:
                        least[q] = scores[order[-1]]

        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text or b"")
                if size >= INDEX_BYTES or len(texts) == INDEX_DOCUMENTS:
                    search(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
        if doc_ids:
            search(doc_ids, texts)
        for at in range(0, len(ids), 4096):
            some = best[at : at + 4096]
            names = np.repeat(np.array(ids[at : at + 4096], np.int64), [len(d) for d, _ in some])
            columns = [names, np.concatenate([d for d, _ in some]), np.concatenate([s for _, s in some])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "doc_id", "score"])

    found = written(docs.mapInArrow(run, "query_id long, doc_id long, score double"), "found")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
