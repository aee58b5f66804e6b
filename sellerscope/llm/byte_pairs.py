"""Byte-level BPE encoding and decoding with merge rounds over flat numpy arrays.

The symbols of many words lie in one array. Each round looks up all neighbouring
pairs at once by binary search in the sorted merge table, and joins in every word
the pairs of its lowest rank.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sellerscope.llm.pair_heap import merge_by_heap

#: Distinct words whose ids a Python worker remembers; beyond it those learned last go, as common words come early.
REMEMBERED_WORDS = 800_000
#: Documents whose new words are merged together.
BLOCK_DOCUMENTS = 128
#: Words with more bytes are merged one pair at a time: a round over all of their symbols for each rank would take too long.
LONG_WORD = 512
#: How a byte-level vocabulary splits text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The character by which byte-level vocabularies write each byte: itself if printable, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class BytePairVocabulary:
    """Encodes and decodes with the vocabulary file of a byte-level BPE tokenizer."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        ids, letters = spec["model"]["vocab"], byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = np.array([ids[letter] for letter in letters], np.int64)
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, i in ids.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.pair_results = np.array([ids[a + b] for a, b in merges], np.int64)[order]
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.word_pattern = regex.compile(WORD_PATTERN)
        self.added_ids = {token: np.uint32(i).tobytes() for token, i in self.added.items()}
        self.known: dict[str, bytes] = {}

    @cached_property
    def pairs(self) -> dict[int, tuple[int, int]]:
        """The rank and result of each pair, for words that are merged alone."""
        return dict(zip(self.pair_keys.tolist(), zip(self.pair_ranks.tolist(), self.pair_results.tolist()), strict=True))

    def merged(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word, by rounds of merges over all words together; only long ones are merged alone."""
        results: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                ids = np.array(merge_by_heap(self.byte_ids[np.frombuffer(word, np.uint8)].tolist(), self.pairs))
                results[i] = ids[ids >= 0]
        words = [b"" if len(w) > LONG_WORD else w for w in words]
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        while len(symbols):
            pair = np.append(symbols[:-1] << 32 | symbols[1:], -1)
            at = np.minimum(np.searchsorted(self.pair_keys, pair), len(self.pair_keys) - 1)
            joins = self.pair_keys[at] == pair
            joins[:-1] &= owner[:-1] == owner[1:]
            rank = np.where(joins, self.pair_ranks[at], _NONE)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            final = lowest == _NONE
            if final.any():
                done, done_owner = symbols[final], owner[final]
                cuts = np.flatnonzero(np.append(True, np.diff(done_owner) != 0))
                for i, (start, end) in zip(done_owner[cuts].tolist(), pairwise([*cuts.tolist(), len(done)]), strict=True):
                    results[i] = done[start:end]
            chosen = (rank == lowest) & ~final
            # In a run of equal neighbours such as "aaa" the pairs overlap: every second one counts, from the left.
            places = np.flatnonzero(chosen)
            if len(places):
                breaks = np.append(True, np.diff(places) != 1)
                run_start = np.maximum.accumulate(np.where(breaks, np.arange(len(places)), 0))
                places = places[(np.arange(len(places)) - run_start) % 2 == 0]
            symbols = symbols.copy()
            symbols[places] = self.pair_results[at[places]]
            stays = ~final
            stays[places + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        return results

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; strings of added tokens get their own ids, null counts as empty."""
        split = [self._words(t or "") for t in texts]
        words = set().union(*split)
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known = dict(islice(self.known.items(), REMEMBERED_WORDS // 2))
        new = list(words.difference(self.known, self.added_ids))
        found = self.merged([w.encode() for w in new])
        self.known.update((w, ids.astype("<u4").tobytes()) for w, ids in zip(new, found, strict=True))
        self.known.update(self.added_ids)
        return [b"".join(map(self.known.__getitem__, w)) for w in split]

    def _words(self, text: str) -> list[str]:
        if not self.added_pattern or not self.added_pattern.search(text):
            return self.word_pattern.findall(text)
        parts = self.added_pattern.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.word_pattern.findall(part))]

    def decode(self, ids: bytes) -> str:
        """The text of ids as :meth:`encode` gives them; bytes that aren't UTF-8 become U+FFFD."""
        table = self.token_bytes
        return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _vocabulary(vocabulary_json: str) -> BytePairVocabulary:
    """One vocabulary stays in each Python worker from task to task, with the words that it knows."""
    return BytePairVocabulary(vocabulary_json)


def encoded(docs: DataFrame, vocabulary_file: str, with_ids: bool = False) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode the ids again.

    A null text counts as empty. The vocabulary file is read on the calling side
    and travels with the job. Returns doc_id, n_tokens, ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers) and decoded_sha256 (of the decoded text in
    UTF-8); ``with_ids`` adds ids (array of int) and decoded (string).
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary_json = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(vocabulary_json)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                part = batch.slice(at, BLOCK_DOCUMENTS)
                rows = []
                for ids in vocabulary.encode(part.column("text").to_pylist()):
                    decoded = vocabulary.decode(ids)
                    row = [len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()]
                    rows.append((*row, np.frombuffer(ids, "<i4"), decoded) if with_ids else row)
                kinds = [pa.int64(), pa.string(), pa.string(), *[pa.list_(pa.int32()), pa.string()] * with_ids]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                names = ["n_tokens", "ids_sha256", "decoded_sha256", *["ids", "decoded"] * with_ids]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *names])

    more = ", ids array<int>, decoded string" if with_ids else ""
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string{more}")
