"""How the tokens of two tokenizers lie over each other, in texts and in the whole corpus.

Two tokens are linked where their bytes overlap. For every pair of linked ids a block of
documents keeps compressed bitmaps of the documents that hold it: one bitmap per binary
digit of how often a document does. Counting bits gives the pair's totals; read as
posting lists, the same bitmaps take the corpus-wide totals back to the documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, compress, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.byte_pairs import BytePairVocabulary
from sellerscope.llm.sentence_pieces import PieceVocabulary
from sellerscope.llm.stages import written

#: A block of documents is closed at this many characters or documents, which bounds its bitmaps.
BLOCK_CHARS, BLOCK_DOCUMENTS = 6_000_000, 1 << 16
#: Documents that are encoded together.
BATCH_DOCUMENTS = 128
#: Distinct words whose tokens a Python worker remembers; beyond it those learned last go, as common words come early.
REMEMBERED_WORDS = 800_000
#: Words with more characters hardly ever come again and are not remembered.
LONGEST_REMEMBERED = 40
#: Marks that are cut off the letters before them, unless a piece joins them to letters.
MARKS = ",.;:!?"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ"
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_DOCUMENT = pa.struct([("doc_id", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("groups_sha256", pa.string()), ("groups", pa.string())])
#: A bitmap in words of 16 documents, without empty words: words per pair, and number and bits of each word.
_PLANE = pa.struct([("sizes", pa.binary()), ("numbers", pa.binary()), ("bits", pa.binary())])
_INDEX = pa.schema([("block", pa.int64()), ("documents", pa.list_(_DOCUMENT)), ("planes", pa.list_(_PLANE)),
                    ("place", pa.int32()), ("pair", pa.int64()), ("n_documents", pa.int64()), ("n_links", pa.int64())])
_INDEX_SQL = """block long, documents array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string, groups: string>>,
    planes array<struct<sizes: binary, numbers: binary, bits: binary>>, place int, pair long, n_documents long, n_links long"""


class Aligned(NamedTuple):
    """How the tokens of a word or text lie over each other."""

    n_a: int
    n_b: int
    n_groups: int
    #: ``A id << 32 | B id`` of every link, as 64-bit integers.
    pairs: bytes
    #: The groups written out, with a semicolon after each.
    groups: bytes


def _decoded(ids: list[np.ndarray], token_bytes: list[bytes]) -> Iterator[bytes]:
    """The bytes of each word's tokens."""
    tokens = list(map(token_bytes.__getitem__, np.concatenate(ids).tolist()))
    return (b"".join(tokens[i:j]) for i, j in pairwise(accumulate(map(len, ids), initial=0)))


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and a SentencePiece model (B) and lays their tokens over each other.

    Texts are cut where neither vocabulary joins characters. Both tokens end there, so
    each word is encoded and aligned once, and texts are put together from their words.
    """

    def __init__(self, vocabulary_json: str, model: bytes):
        self.a, self.b = BytePairVocabulary(vocabulary_json), PieceVocabulary(model)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in v.token_bytes]) for v in (self.a, self.b))
        self.most = max(len(self.a_sizes), len(self.b_sizes))
        self.written_ids = [f"{i}{end}".encode() for end in ",|;" for i in range(self.most)]
        marks = "".join(c for c in MARKS if c not in self.b.after_letters)
        # B may join other white space than spaces and line ends to what is before it.
        words = rf"\s*+[{LETTERS}]++(?=[ \n{marks}])|\s*+\S++(?:[^\S \n]\s*+\S*+)*+|\s++"
        self.words_of = re.compile(words if self.b.cuts_at_spaces else "(?s).+").findall
        self.known: dict[str, Aligned | None] = {}

    def align(self, texts: list[str | None]) -> Iterator[Aligned]:
        """The tokens of a space and each text; none if the text is null or empty or either vocabulary doesn't give back its bytes."""
        split = [self.words_of(f" {t}") if t else [] for t in texts]
        words = set().union(*split)
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known = dict(islice(self.known.items(), REMEMBERED_WORDS // 2))
        new = list(words.difference(self.known))
        if new:
            self._learn(new)
        for text_words in split:
            parts = list(map(self.known.__getitem__, text_words))
            if not parts or None in parts:
                yield Aligned(0, 0, 0, b"", b"")
            else:
                n_a, n_b, n_groups, pairs, groups = zip(*parts, strict=True)
                yield Aligned(sum(n_a), sum(n_b), sum(n_groups), b"".join(pairs), b"".join(groups))
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]

    def _learn(self, words: list[str]) -> None:
        """Encode and align new words, all together; those that aren't given back byte for byte become None."""
        split = [self.a.word_pattern.findall(w) for w in words]
        parts = iter(self.a.merged([w.encode() for s in split for w in s]))
        a_ids = [next(parts) if len(s) == 1 else np.concatenate([next(parts) for _ in s]) for s in split]
        b_ids = self.b.merged(words)
        texts = zip(words, _decoded(a_ids, self.a.token_bytes), _decoded(b_ids, self.b.token_bytes), strict=True)
        same = [a == b == word.encode() for word, a, b in texts]
        self.known.update(dict.fromkeys(words))
        if any(same):
            words, a_ids, b_ids = (list(compress(c, same)) for c in (words, a_ids, b_ids))
            self.known.update(zip(words, self._aligned(a_ids, b_ids), strict=True))

    def _aligned(self, a_ids: list[np.ndarray], b_ids: list[np.ndarray]) -> Iterator[Aligned]:
        """Lay the tokens of many words over each other, as if they were one text."""
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        ends = ends[np.append(True, ends[1:] != ends[:-1])]  # between two ends lies one token of each side
        at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        closed = (a_ends[at_a] == ends) & (b_ends[at_b] == ends)
        a_last, b_last = at_a[closed], at_b[closed]
        order = np.empty(len(a) + len(b), np.int64)
        a_group = np.repeat(np.arange(len(a_last)), np.diff(a_last, prepend=-1))
        b_group = np.repeat(np.arange(len(b_last)), np.diff(b_last, prepend=-1))
        a_marks, b_marks = a.copy(), b.copy()
        a_marks[a_last] += self.most
        b_marks[b_last] += 2 * self.most
        order[np.arange(len(a)) + np.append(0, b_last + 1)[a_group]] = a_marks
        order[np.arange(len(b)) + (a_last + 1)[b_group]] = b_marks
        written_ids = list(map(self.written_ids.__getitem__, order.tolist()))
        pairs = (a[at_a] << 32 | b[at_b]).tobytes()

        n_a, n_b = (np.array([len(i) for i in ids]) for ids in (a_ids, b_ids))
        token = np.cumsum(n_a)  # where each word ends among the tokens of A, the links and the groups
        link = np.searchsorted(ends, a_ends[token - 1]) + 1
        group = np.searchsorted(a_last, token - 1) + 1
        n_groups = np.diff(group, prepend=0)
        links, tokens = (pairwise([0, *cuts.tolist()]) for cuts in (8 * link, token + np.cumsum(n_b)))
        for *counts, (first, last), (start, end) in zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), links, tokens, strict=True):
            yield Aligned(*counts, pairs[first:last], b"".join(written_ids[start:end]))


@lru_cache(maxsize=1)
def _aligner(vocabulary_json: str, model: bytes) -> Aligner:
    """One aligner stays in each Python worker from task to task, with the words that it knows."""
    return Aligner(vocabulary_json, model)


def bit_planes(pair: np.ndarray, document: np.ndarray, times: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Bitmaps of the documents of each pair, one for every binary digit of ``times``.

    ``pair`` numbers the pairs from 0 and is sorted; a document occurs once in a pair.
    """
    planes, n_pairs = [], int(pair[-1]) + 1 if len(pair) else 0
    for digit in range(int(times.max(initial=0)).bit_length()):
        has = (times >> digit & 1).astype(bool)
        word = pair[has] << 16 | document[has] >> 4
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, int)
        bits = np.bitwise_or.reduceat(np.left_shift(1, document[has] & 15), starts) if len(word) else word
        planes.append({"sizes": np.bincount(word[starts] >> 16, minlength=n_pairs).astype("<u2"),
                       "numbers": (word[starts] & 0xFFFF).astype("<u2"), "bits": bits.astype("<u2")})
    return planes


def pair_links(planes: list[dict[str, np.ndarray]], n_pairs: int) -> np.ndarray:
    """How many links each pair has, from the number of bits in its bitmaps."""
    total = np.zeros(n_pairs, np.int64)
    for digit, plane in enumerate(planes):
        np.add.at(total, np.repeat(np.arange(n_pairs), plane["sizes"]), np.bitwise_count(plane["bits"]).astype(np.int64) << digit)
    return total


def returned(planes: list[dict[str, np.ndarray]], values: np.ndarray, n_documents: int) -> np.ndarray:
    """Sum, for each document, of the ``values`` (one column each) of all its links' pairs."""
    total = np.zeros((n_documents, values.shape[1]), np.int64)
    for digit, plane in enumerate(planes):
        word, bit = np.nonzero(np.unpackbits(plane["bits"].view(np.uint8).reshape(-1, 2), axis=1, bitorder="little"))
        document = plane["numbers"][word].astype(np.int64) << 4 | bit
        pair = np.repeat(np.arange(len(values)), plane["sizes"])[word]
        for i in range(values.shape[1]):
            np.add.at(total[:, i], document, values[pair, i] << digit)
    return total


class _Block:
    """Documents and links of one block while it is filled."""

    def __init__(self, number: int):
        self.number, self.chars, self.documents, self.links = number, 0, [], []

    def add(self, row: dict, pairs: np.ndarray, chars: int) -> None:
        found, times = np.unique(pairs, return_counts=True)
        self.links.append((found, np.full(len(found), len(self.documents)), times))
        self.documents.append(row)
        self.chars += chars

    def rows(self) -> Iterator[pa.RecordBatch]:
        """One row with the documents and bitmaps, then one for each pair."""
        pair, document, times = (np.concatenate(parts) for parts in zip(*self.links, strict=True))
        order = np.argsort(pair, kind="stable")
        pairs, pair, n_documents = np.unique(pair[order], return_inverse=True, return_counts=True)
        planes = bit_planes(pair, document[order], times[order])
        held = [{k: v.tobytes() for k, v in p.items()} for p in planes]
        empty = {f.name: pa.nulls(1, f.type) for f in _INDEX}
        first = empty | {"block": pa.array([self.number]), "documents": pa.array([self.documents], _INDEX.field("documents").type),
                         "planes": pa.array([held], _INDEX.field("planes").type)}
        yield pa.RecordBatch.from_arrays([first[n] for n in _INDEX.names], schema=_INDEX)
        columns = {"block": np.full(len(pairs), self.number), "place": np.arange(len(pairs), dtype=np.int32), "pair": pairs,
                   "n_documents": n_documents, "n_links": pair_links(planes, len(pairs))}
        arrays = [pa.array(columns[f.name]) if f.name in columns else pa.nulls(len(pairs), f.type) for f in _INDEX]
        yield pa.RecordBatch.from_arrays(arrays, schema=_INDEX)


def link_index(docs: DataFrame, vocabulary_file: str, model_file: str, with_groups: bool = False) -> DataFrame:
    """Align every text of ``docs`` (doc_id, text) and write the index of its links.

    ``vocabulary_file`` is a byte-level BPE vocabulary (A), ``model_file`` a SentencePiece
    BPE model (B). Each text is encoded with a space before it. A text that is null, empty
    or not given back byte for byte by both has no tokens. ``with_groups`` keeps the
    groups of each document written out, besides their digest.
    """
    with open(vocabulary_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        files = f.read(), g.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        first = TaskContext.get().partitionId() << 32
        block = _Block(first)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part = batch.slice(at, BATCH_DOCUMENTS)
                texts = part.column("text").to_pylist()
                for doc_id, text, found in zip(part.column("doc_id").to_pylist(), texts, aligner.align(texts), strict=True):
                    pairs, groups = np.frombuffer(found.pairs, np.int64), found.groups[:-1]
                    row = {"doc_id": doc_id, "n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "n_links": len(pairs),
                           "groups_sha256": hashlib.sha256(groups).hexdigest() if groups else "", "groups": groups.decode() if with_groups else None}
                    block.add(row, pairs, len(text or ""))
                    if block.chars >= BLOCK_CHARS or len(block.documents) == BLOCK_DOCUMENTS:
                        yield from block.rows()
                        block = _Block(block.number + 1)
        if block.documents:
            yield from block.rows()

    return written(docs.select("doc_id", "text").mapInArrow(run, _INDEX_SQL), "token-links")


def pair_totals(index: DataFrame) -> DataFrame:
    """For each linked pair of ids: a_id, b_id, n_documents, n_links and best, whether no other A id has more links with that B id."""
    totals = index.filter("pair is not null").groupBy("pair").agg(F.sum("n_documents").alias("n_documents"), F.sum("n_links").alias("n_links"))
    totals = totals.select(F.shiftright("pair", 32).alias("a_id"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("b_id"), "n_documents", "n_links")
    most = totals.groupBy("b_id").agg(F.max("n_links").alias("_most"))
    return totals.join(most, "b_id").select("a_id", "b_id", "n_documents", "n_links", (F.col("n_links") == F.col("_most")).alias("best"))


def document_alignments(index: DataFrame) -> DataFrame:
    """For each document of a :func:`link_index` its tokens, groups and links, and how usual its links are.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links of a B id with its usual
    partner), count_sum (corpus-wide links of the pair, summed over the document's links),
    groups_sha256 and groups. Repeated rows each give a row.
    """
    totals = pair_totals(index).select((F.shiftleft("a_id", 32) + F.col("b_id")).alias("pair"), F.col("n_links").alias("count"), F.col("best").cast("long").alias("best"))
    values = index.filter("pair is not null").select("block", "place", "pair").join(totals, "pair").select(F.col("block").alias("of_block"), "place", "count", "best")

    def scored(blocks: pa.Table, values: pa.Table) -> pa.Table:
        rows = blocks.column("documents").combine_chunks().flatten()
        table = np.zeros((len(values), 2), np.int64)
        table[values.column("place").to_numpy()] = np.column_stack([values.column(c).to_numpy() for c in ("best", "count")])
        planes = [{k: np.frombuffer(v, "<u2") for k, v in p.items()} for p in blocks.column("planes")[0].as_py()]
        sums = returned(planes, table, len(rows))
        columns = {f.name: rows.field(f.name) for f in _DOCUMENT}
        names = ["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256", "groups"]
        return pa.table({n: columns[n] if n in columns else pa.array(sums[:, int(n == "count_sum")]) for n in names})

    kinds = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, groups string"
    blocks = index.filter("documents is not null").select("block", "documents", "planes")
    return blocks.groupBy("block").cogroup(values.groupBy("of_block")).applyInArrow(scored, kinds)
