"""Tokens and packing against the tokenizers library, and the rules that packed sequences keep."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest

from sellerscope.llm import byte_pairs, packing, queries


def tokenizer(folder: str, name: str):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(folder, name))
    found.no_truncation()
    found.no_padding()
    return found


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def token_dir(spark, odd_documents, tmp_path_factory) -> str:
    """The odd documents and texts that are hard on tokenizers."""
    rng = random.Random(2)
    hard = ["a" * 3001, "ab" * 700, "<|endoftext|>x<|endoftext|>", " <|endoftext|> ", "don't  we'LL\n\n\n x", "\u0000\u0085 ", "éé", "١٢٣ ½ ²", "İSTANBUL ſ"]
    hard += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 1500), rng.randrange(0x4E00, 0x4F00), 10, 32])) for _ in range(200)) for _ in range(60)]
    folder = str(tmp_path_factory.mktemp("tokens"))
    more = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(hard)], "doc_id long, text string")
    odd_documents.select("doc_id", "text").unionByName(more).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_tokens_match_the_tokenizers_library(spark, token_dir, tokenizer_dir):
    library = tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    want = {}
    for r in spark.read.parquet(f"{token_dir}/documents.parquet").collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want[r["doc_id"]] = (len(ids), hashlib.sha256(as_bytes(ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in queries.document_tokens(spark, token_dir).collect()} == want


def test_long_words_take_little_time(tokenizer_dir):
    """Words without a break, such as encoded files, against the library; made up of letters at random."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghinorstuABC", k=n)) for n in (511, 512, 513, 80_000)]
    library = tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = byte_pairs.BytePairVocabulary(f.read())
    start = time.process_time()
    found = vocabulary.encode(words)
    assert time.process_time() - start < 5
    assert found == [as_bytes(library.encode(w, add_special_tokens=False).ids) for w in words]


def test_packed_pieces_are_whole_and_gapless(spark, token_dir, tokenizer_dir):
    library = tokenizer(tokenizer_dir, "word_bpe_49k.json")
    want = {}
    for r in spark.read.parquet(f"{token_dir}/documents.parquet").collect():
        ids = [*library.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            want[r["doc_id"], piece] = (start, len(part), zlib.crc32(as_bytes(part)))
    rows = queries.packed_documents(spark, token_dir).collect()
    assert len(rows) == len(want)
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == want
    assert_gapless(rows, 2048)


def test_a_word_is_learned_once_for_all_its_forms(tokenizer_dir):
    encoder = packing.WordEncoder(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    list(encoder.encode(['Harbour harbour, HARBOUR. (harbour) "Harbour"', "harbour! Überfahrt, überfahrt."]))
    assert sorted(w for w in encoder.known if "a" in w) == ["harbour", "überfahrt"]


def test_forms_of_words_have_the_ids_of_the_library(tokenizer_dir):
    """Accents, capitals and signs that change with their neighbours; the texts are made up for the test."""
    letters = [chr(c) for c in range(32, 0x530)]
    texts = [f"The {c}, a{c}. ({c}b) {c}" for c in letters]
    texts += ["H\u0331at, J\u030c. T\u0308", "\u0130. I\u0307. \u0130stanbul,", "ΟΔΟΣ, ΟΔΟΣ Σ.", "<|ENDOFTEXT|> End", "End.<|endoftext|>, THE", "<|endoftext|>."]
    texts += ["It's, 'Tis don't. 'S 'em' a'LL", "a,b \",a\" ...a... 12a, a12. =\u0338a a=\u0338", "Un mot\u00a0: deux\u3000trois\u2003.", "a\x1cb\x1f c\x0bd\x0ce", " a ", "", None, "世界, Hello。"]
    found = packing.WordEncoder(os.path.join(tokenizer_dir, "word_bpe_49k.json")).encode(texts)
    library = tokenizer(tokenizer_dir, "word_bpe_49k.json")
    for text, ids in zip(texts, found, strict=True):
        assert ids == as_bytes(library.encode(text or "", add_special_tokens=False).ids), ascii(text)


def test_other_vocabularies_keep_case_and_punctuation(tmp_path):
    """A vocabulary of whole words, in which capitals and a trailing comma count."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    library = Tokenizer(models.WordLevel({"?": 0, "a": 1, "A": 2, "a,": 3}, unk_token="?"))
    library.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    library.save(str(tmp_path / "words.json"))
    assert list(packing.WordEncoder(str(tmp_path / "words.json")).encode(["a A a, b"])) == [as_bytes([1, 2, 3, 0])]


def assert_gapless(rows, size: int) -> int:
    """Each sequence is filled from 0 without gaps and isn't too long; returns the number of sequences."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


@pytest.mark.parametrize("seed", range(20))
def test_plan_is_as_good_as_best_fit_piece_by_piece(seed):
    rng = random.Random(seed)
    size = rng.choice([10, 64, 2048])
    counts = {rng.randrange(1, size + 1): rng.randrange(1, 60) for _ in range(12)}
    rooms: list[int] = []
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(size - length)
    filled, taken = defaultdict(int), defaultdict(int)
    for length, rank, pieces, sequence, each, _ in packing.plan_places(counts, size):
        assert rank == taken[length]
        taken[length] += pieces
        for i in range(pieces):
            filled[sequence + i // each] += length
    assert dict(taken) == counts and max(filled.values()) <= size
    assert len(filled) == len(rooms)


def test_nothing_to_pack(no_documents, tokenizer_dir):
    assert packing.pack_documents(no_documents, os.path.join(tokenizer_dir, "word_bpe_49k.json")).count() == 0


def test_pieces_with_equal_columns_keep_their_own_places(spark, scratch_dir):
    spark.createDataFrame([(1, 5)] * 1000, "doc_id long, length long").write.parquet(f"{scratch_dir}/pieces")
    rows = packing.packed(spark.read.parquet(f"{scratch_dir}/pieces"), 16, block_rows=64).collect()
    assert len(rows) == 1000 and assert_gapless(rows, 16) == 334
