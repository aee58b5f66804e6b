"""SentencePiece BPE encoding and decoding with merge rounds over flat numpy arrays.

The symbols of many words lie in one array. Each round finds the best pair of every
word, joins all its occurrences from the left, and closes the gaps, until no word has
a pair left. Words are first cut where the vocabulary never joins two characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sellerscope.llm.pair_heap import merge_by_heap

#: Distinct words whose ids a Python worker remembers; beyond it those learned last go, as common words come early.
REMEMBERED_WORDS = 500_000
#: Documents whose new words are merged together.
BLOCK_DOCUMENTS = 128
#: Stretches with more symbols are merged one pair at a time: a round over all of them for each rank would take too long.
LONG_STRETCH = 512
#: How the vocabulary writes a space.
SPACE = "▁"
#: Symbols from here on are characters without a piece of their own.
_OTHER = 1 << 24
_NONE = np.iinfo(np.int32).max
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def _lasts(stretch: np.ndarray) -> np.ndarray:
    """Whether each symbol is the last of its stretch."""
    found = np.ones(len(stretch), bool)
    found[:-1] = stretch[1:] != stretch[:-1]
    return found


class PieceVocabulary:
    """Encodes and decodes with the model file of a SentencePiece BPE tokenizer.

    The model must take texts as they are but for one space before them, and write
    characters without a piece as bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as formats

        spec = formats.ModelProto.FromString(model)
        rules, trained = spec.normalizer_spec, spec.trainer_spec
        kinds = {p.type for p in spec.pieces}
        if (trained.model_type != trained.BPE or not trained.byte_fallback or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or trained.treat_whitespace_as_suffix or kinds - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}):
            raise ValueError("only BPE models with byte fallback, a leading space and unchanged texts can be read")
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == _NORMAL}
        self.byte_ids = np.zeros(256, np.int64)
        self.token_bytes = []
        for i, p in enumerate(spec.pieces):
            if p.type == _BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.token_bytes.append(bytes([int(p.piece[3:5], 16)]))
            else:
                text = {_UNKNOWN: trained.unk_surface, _CONTROL: ""}.get(p.type, p.piece.replace(SPACE, " "))
                self.token_bytes.append(text.encode())
        self.symbols = np.arange(_OTHER, _OTHER + 0x110000)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self._learn_pairs({p: -spec.pieces[i].score for p, i in self.ids.items()})
        inner = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.neighbours = np.sort(np.array([ord(a) << 32 | ord(b) for a, b in inner], np.int64))
        #: Whether no piece goes on from another character to a space, or holds a line end.
        self.cuts_at_spaces = not any("\n" in pair or (pair[1] == SPACE != pair[0]) for pair in inner)
        #: Characters that some piece holds right after a letter.
        self.after_letters = {pair[1] for pair in inner if pair[0].isalpha()}
        self.words_of = re.compile(" +[^ \n]*|[^ \n]+|\n" if self.cuts_at_spaces else "(?s).+").findall
        self.known: dict[str, bytes] = {}

    def _learn_pairs(self, cost: dict[str, float]) -> None:
        """Each way to make a piece of two symbols, with the rank of the piece; equal scores share a rank."""
        ranks = {c: r for r, c in enumerate(sorted(set(cost.values())))}
        found, best_longer = [], dict.fromkeys(self.ids, _NONE)
        for piece, i in self.ids.items():
            rank = ranks[cost[piece]]
            for cut in range(1, len(piece)):
                parts = piece[:cut], piece[cut:]
                for part in parts:
                    if part in best_longer:
                        best_longer[part] = min(best_longer[part], rank)
                left, right = (self.ids.get(p, _OTHER + ord(p) if len(p) == 1 else -1) for p in parts)
                if min(left, right) >= 0:
                    found.append((left << 32 | right, rank, i))
        self.pair_keys, self.pair_ranks, self.pair_results = np.array(sorted(found) or [(-1, _NONE, 0)], np.int64).T.copy()
        #: Pieces that, once made, can at once become part of a piece that is as good or better.
        self.urgent = np.zeros(len(self.token_bytes), bool)
        self.urgent[[self.ids[p] for p, rank in best_longer.items() if rank <= ranks[cost[p]]]] = True

    @cached_property
    def pairs(self) -> dict[int, tuple[int, int]]:
        return {k: (r, i) for k, r, i in zip(self.pair_keys.tolist(), self.pair_ranks.tolist(), self.pair_results.tolist(), strict=True)}

    def _looked_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE), self.pair_results[at]

    def merged(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word, by rounds of merges over all words together."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        codes[codes == ord(" ")] = ord(SPACE)
        symbols, place = self.symbols[codes], np.arange(len(codes))
        pair = codes[:-1] << 32 | codes[1:]
        at = np.minimum(np.searchsorted(self.neighbours, pair), len(self.neighbours) - 1)
        apart = self.neighbours[at] != pair
        apart[ends[:-1] - 1] = True
        stretch = np.concatenate([[0], np.cumsum(apart)])
        whole, rest = self._merge_long(symbols, stretch)
        done = [(place[whole >= 0], whole[whole >= 0])]
        symbols, place, stretch = symbols[rest], place[rest], stretch[rest]
        rank, result = self._looked_up(symbols, np.append(symbols[1:], -1))
        rank[_lasts(stretch)] = _NONE
        while len(symbols):
            starts = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(stretch))))
            stays = best != _NONE
            done.append((place[~stays], symbols[~stays]))
            at = self._joins(np.flatnonzero((rank == best) & stays), stretch, result)
            symbols[at] = result[at]
            rank[at] = -1  # to be looked up again, as is the pair before
            before = at[at > 0] - 1
            rank[before[stretch[before] == stretch[before + 1]]] = -1
            stays[at + 1] = False
            symbols, place, stretch, rank, result = symbols[stays], place[stays], stretch[stays], rank[stays], result[stays]
            new = np.flatnonzero(rank == -1)
            rank[new] = _NONE
            new = new[~_lasts(stretch)[new]]
            rank[new], result[new] = self._looked_up(symbols[new], symbols[new + 1])
        place, symbols = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(place)
        place, symbols = place[order], symbols[order]
        return self._with_bytes(symbols, np.searchsorted(place, ends[:-1]))

    def _joins(self, at: np.ndarray, stretch: np.ndarray, result: np.ndarray) -> np.ndarray:
        """Which of the best pairs ``at`` are joined in this round: in a run of overlapping
        ones every second, from the left; only the first of a stretch if its new piece may go on to join first."""
        breaks = np.append(True, np.diff(at) != 1)
        run_start = np.maximum.accumulate(np.where(breaks, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run_start) % 2 == 0]
        if not len(at):
            return at
        first = np.append(True, np.diff(stretch[at]) != 0)
        starts = np.flatnonzero(first)
        urgent = np.logical_or.reduceat(self.urgent[result[at]], starts)
        return at[first | ~np.repeat(urgent, np.diff(np.append(starts, len(at))))]

    def _merge_long(self, symbols: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the long stretches. Returns their symbols in place, with -1 elsewhere, and where the other stretches are."""
        starts = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1])) if len(stretch) else np.zeros(0, int)
        sizes = np.diff(np.append(starts, len(stretch)))
        merged = np.full(len(symbols), -1)
        for start, size in zip(starts[sizes > LONG_STRETCH].tolist(), sizes[sizes > LONG_STRETCH].tolist(), strict=True):
            merged[start : start + size] = merge_by_heap(symbols[start : start + size].tolist(), self.pairs)
        return merged, np.repeat(sizes <= LONG_STRETCH, sizes)

    def _with_bytes(self, symbols: np.ndarray, cuts: np.ndarray) -> list[np.ndarray]:
        """Write characters without a piece as bytes, then split at ``cuts``."""
        other = symbols >= _OTHER
        if other.any():
            codes = symbols - _OTHER
            sizes = np.where(other, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000), 1)
            text = codes[other].astype("<u4").tobytes().decode("utf-32-le").encode()
            cuts = np.append(0, np.cumsum(sizes))[cuts]
            symbols = np.repeat(symbols, sizes)
            symbols[np.repeat(other, sizes)] = self.byte_ids[np.frombuffer(text, np.uint8)]
        return [symbols[i:j] for i, j in pairwise([0, *cuts.tolist(), len(symbols)])]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as 32-bit integers; null counts as empty. Names of control pieces are plain text."""
        split = [self.words_of(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        words = set().union(*split)
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known = dict(islice(self.known.items(), REMEMBERED_WORDS // 2))
        new = list(words.difference(self.known))
        if new:
            self.known.update((w, ids.astype("<i4").tobytes()) for w, ids in zip(new, self.merged(new), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), "<i4") for w in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids as :meth:`encode` gives them, without the space that it adds; each byte that isn't UTF-8 becomes U+FFFD."""
        data = b"".join(map(self.token_bytes.__getitem__, ids.tolist())).removeprefix(b" ")
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", data.decode("utf-8", "surrogateescape"))


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> PieceVocabulary:
    """One vocabulary stays in each Python worker from task to task, with the words that it knows."""
    return PieceVocabulary(model)


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode the ids again.

    A null text counts as empty and has no ids; repeated rows each give a row. The
    model file is read on the calling side and travels with the job. Returns doc_id,
    ids (array of int) and decoded (string).
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                part = batch.slice(at, BLOCK_DOCUMENTS)
                ids = vocabulary.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                decoded = pa.array(map(vocabulary.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, decoded], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
