"""Best-fit packing of tokenized documents into sequences of one length.

The plan is made over the number of pieces of each length, not over documents:
a table of at most as many lengths as a sequence has tokens. Pieces then take the
planned places by their rank among the pieces of their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.llm.stages import written

#: Distinct words whose ids a Python worker remembers; beyond it those learned last go, as common words come early.
REMEMBERED_WORDS = 800_000
#: New words that are encoded as one text, with a character between them that texts hardly ever hold.
JOINED_WORDS = 24
BETWEEN_WORDS = "\x01"
#: Bytes of text whose words are looked up together; only a single longer text takes more.
BLOCK_BYTES = 4_000_000
#: Rules of vocabularies that ignore case and always cut between letters and punctuation.
CASELESS_RULES = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
CUTTING_RULE = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
#: Letters that stay single letters in small type and in every normal form.
LETTERS = "a-zß-öø-ÿā-įı-žά-ώа-џ"
#: ASCII digits and punctuation, but no apostrophe, which may begin an ending such as 's, and none of the signs in ``TOKEN_SIGNS``.
PUNCTUATION = r"!-&(-;=?-@\[-`{}~"
TOKEN_SIGNS = set("<|>")
WORD_IN_PUNCTUATION = f"^(?P<before>[{PUNCTUATION}]*)(?P<word>[{LETTERS}]+)(?P<after>[{PUNCTUATION}]*)$"
WIDE_SPACE = re.compile(r"[^\S\x00-\x7f]")


class WordEncoder:
    """Encodes texts word by word with a vocabulary that never joins characters across white space.

    If the vocabulary also ignores case and cuts off punctuation, a word is learned
    once for all the ways in which it stands in texts.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(tokenizer_file, encoding="utf-8") as f:
            rules = json.load(f)
        self.caseless = (rules["normalizer"] or {}).get("normalizers") == CASELESS_RULES
        cuts = ((rules["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
        self.added = [t["content"] for t in rules["added_tokens"]]
        self.cuts_punctuation = self.caseless and cuts.get("pattern") == CUTTING_RULE and all(TOKEN_SIGNS & set(t) for t in self.added)
        self.known: dict[str, bytes] = {}
        self.between = self._ids([BETWEEN_WORDS])[0]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        size = JOINED_WORDS if len(self.between) == 1 else 1
        for at in range(0, len(words), size):  # one at a time, as encodings take far more memory than texts
            group = words[at : at + size]
            (ids,) = self._ids([f" {BETWEEN_WORDS} ".join(group)])
            cuts = np.flatnonzero(ids == self.between[0]).tolist() if size > 1 else []
            if len(cuts) == len(group) - 1:
                data = ids.tobytes()
                parts = [data[4 * a + 4 : 4 * b] for a, b in zip([-1, *cuts], [*cuts, len(ids)], strict=True)]
            else:  # a word holds the character itself
                parts = [i.tobytes() for i in self._ids(group)]
            self.known.update(zip(group, parts, strict=True))

    def _plain(self, text: str) -> str:
        """The text with ASCII white space only, and in small letters where that can't change its ids."""
        if not text.isascii():
            text = WIDE_SPACE.sub(" ", text)
        if not self.caseless:
            return text
        small = text.lower()
        # Some letters join with an accent only when small, and a capital sigma becomes another letter at the end of a word.
        same = text.isascii() or (is_normalized("NFC", text) and is_normalized("NFC", small) and "Σ" not in text)
        return small if same and not any(token in small for token in self.added) else text

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = dict(islice(self.known.items(), REMEMBERED_WORDS // 2))
            new = [w for w in distinct if w not in self.known]
        self._learn(new)
        return pa.array([self.known[w] for w in distinct], pa.large_binary()).take(coded.indices)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        split = pc.ascii_split_whitespace(pa.array([self._plain(t or "") for t in texts], pa.large_string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        if self.cuts_punctuation:
            found = pc.extract_regex(words, WORD_IN_PUNCTUATION)
            before, word, after = (pc.struct_field(found, name) for name in ("before", "word", "after"))
            parts = [pc.fill_null(before, ""), pc.coalesce(word, words), pc.fill_null(after, "")]
            ids, n = self._looked_up(pa.concat_arrays(parts)), len(words)
            word_ids = pc.binary_join_element_wise(ids[:n], ids[n : 2 * n], ids[2 * n :], pa.scalar(b"", pa.large_binary()))
        else:
            word_ids = self._looked_up(words)
        ids = word_ids.take(coded.indices)
        _, ends, data = ids.buffers()
        cuts = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        return (data[a:b].to_pybytes() for a, b in pairwise(cuts))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder stays in each Python worker from task to task, with the words that it knows."""
    return WordEncoder(tokenizer_file)


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in blocks of about ``BLOCK_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in pairwise(cuts) if b > a)


def _pieces(tokenizer_file: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_file), np.uint32(end_id).tobytes()
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        for batch in batches:
            for part in _blocks(batch):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist()), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        data = ids[at : at + 4 * size]
                        rows.append((doc_id, piece, at // 4, len(data) // 4, zlib.crc32(data)))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int = 0) -> DataFrame:
    """Encode each text of ``docs`` (doc_id, text), add ``end_id``, and cut what is longer than ``size``.

    ``tokenizer_file`` names a vocabulary that drops white space; its name must be
    readable on every executor. A null text counts as empty and gives one piece.
    Returns doc_id, piece, start, length and ids_crc32 (of the little-endian
    unsigned 32-bit ids).
    """
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(_pieces(os.path.abspath(tokenizer_file), size, end_id), kinds)


def plan_places(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over ``counts`` pieces of each length.

    Each piece goes where the least room is left that still holds it. Sequences
    filled alike are handled as one group, so the work depends on the number of
    lengths, not of pieces. Returns places as (length, first_rank, pieces,
    first_sequence, per_sequence, offset): pieces ``first_rank`` onwards of that
    length fill sequences one after the other, ``per_sequence`` in each, from ``offset``.
    """
    places, used = [], 0
    open_groups: list[tuple[int, int, int]] = []  # room left, first sequence, sequences
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(open_groups, (length, -1, -1))
            if at < len(open_groups):
                room, first, sequences = open_groups.pop(at)
            else:
                room, first, sequences = size, used, -(-left // (size // length))
                used += sequences
            each = room // length
            full, rest = divmod(min(left, each * sequences), each)
            if full:
                places.append((length, rank, full * each, first, each, size - room))
                if room - each * length:
                    insort(open_groups, (room - each * length, first, full))
            if rest:
                places.append((length, rank + full * each, rest, first + full, rest, size - room))
                if room - rest * length:
                    insort(open_groups, (room - rest * length, first + full, 1))
            unused = sequences - full - bool(rest)
            if unused:
                insort(open_groups, (room, first + full + bool(rest), unused))
            rank, left = rank + full * each + rest, left - full * each - rest
    return places


def packed(pieces: DataFrame, size: int, block_rows: int = 4096) -> DataFrame:
    """Give every row of ``pieces`` (length from 1 to ``size``, any others) a sequence and a place in it.

    Adds ``sequence_id`` and ``offset``; within a sequence the pieces follow each
    other without gaps from 0. ``pieces`` must be a written table. A piece's rank
    among those of its length is found in two steps, over blocks of about
    ``block_rows`` rows and then inside them, so that a length which many pieces
    share is spread over many tasks.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    spark = pieces.sparkSession
    places = spark.createDataFrame(
        plan_places(counts, size), "length long, first_rank long, pieces long, first_sequence long, per_sequence long, place long"
    )
    blocks = max(1, sum(counts.values()) // block_rows)
    rows = pieces.withColumn("_block", F.pmod(F.xxhash64(*pieces.columns), F.lit(blocks)))
    sizes = rows.groupBy("length", "_block").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_block")) - F.col("_n")
    sizes = sizes.select("length", "_block", before.alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_block").orderBy(*pieces.columns)) - 1
    ranked = rows.withColumn("_inside", inside).join(sizes, ["length", "_block"]).withColumn("_rank", F.col("_before") + F.col("_inside"))
    fits = (ranked["length"] == places["length"]) & F.expr("_rank >= first_rank and _rank < first_rank + pieces")
    taken = F.col("_rank") - F.col("first_rank")
    return ranked.join(places, fits).select(
        *(ranked[c] for c in pieces.columns),
        (F.col("first_sequence") + F.floor(taken / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("place") + taken % F.col("per_sequence") * ranked["length"]).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them into as few sequences of ``size`` tokens as best fit finds.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    return packed(written(token_pieces(docs, tokenizer_file, size, end_id), "pieces"), size)
