"""SentencePiece tokens against the sentencepiece library, and alignments against a plain walk along both token lists."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from sellerscope.llm import queries, sentence_pieces, token_alignment
from sellerscope.llm.byte_pairs import byte_letters


@pytest.fixture(scope="module")
def model_file(tokenizer_dir) -> str:
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    with open(model_file, "rb") as f:
        return sentence_pieces.PieceVocabulary(f.read())


def hard_texts() -> list[str]:
    """Made-up texts with runs of equal letters and spaces, names of control pieces, rare characters and random letters."""
    rng = random.Random(5)
    texts = ["a" * 3001, "ab" * 700, " " * 700 + "x", "an" * 300, "  two  spaces ", "▁ a▁b", "<s>a</s><unk><0x0A>", "<|endoftext|>", "\u0000\x01 x",
             "\n\n x\n", "漢字 🙂 é é", "banana bandana"]
    for letters, length, count in (("ab \n", 40, 600), ("abinthe r", 40, 600), ("aeinrstlo", 1500, 10)):
        texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(1, length))) for _ in range(count)]
    return texts


@pytest.fixture(scope="module")
def piece_dir(spark, odd_documents, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("pieces"))
    more = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(hard_texts())], "doc_id long, text string")
    odd_documents.select("doc_id", "text").unionByName(more).write.parquet(f"{folder}/documents.parquet")
    return folder


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_pieces_match_the_sentencepiece_library(spark, piece_dir, library):
    want = {}
    for r in spark.read.parquet(f"{piece_dir}/documents.parquet").collect():
        ids = library.encode(r["text"] or "")
        want[r["doc_id"]] = (len(ids), sha(",".join(map(str, ids)).encode()), sha(library.decode(ids).encode()))
    assert {r[0]: tuple(r)[1:] for r in queries.document_pieces(spark, piece_dir).collect()} == want


def test_long_words_merge_alike_in_rounds_and_pair_by_pair(vocabulary, monkeypatch):
    words = [" " + t.replace(" ", "") for t in hard_texts()]
    by_rounds = vocabulary.merged(words)
    monkeypatch.setattr(sentence_pieces, "LONG_STRETCH", 1)
    assert all(np.array_equal(a, b) for a, b in zip(by_rounds, vocabulary.merged(words), strict=True))


def test_broken_bytes_decode_one_by_one(vocabulary, library):
    start = library.encode("漢")
    for ids in (start[:-1], [*start[:-1], *library.encode("x")]):
        assert vocabulary.decode(np.array(ids)) == library.decode(ids)


def groups_by_walking(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> tuple[list[tuple[int, int]], list[str]]:
    """Links and groups of two token lists over the same bytes, one token after the other."""
    i = j = end_a = end_b = first_a = first_b = 0
    links, groups = [], []
    while i < len(a):
        links.append((a[i][0], b[j][0]))
        next_a, next_b = end_a + len(a[i][1]), end_b + len(b[j][1])
        if next_a <= next_b:
            i, end_a = i + 1, next_a
        if next_b <= next_a:
            j, end_b = j + 1, next_b
        if next_a == next_b:
            groups.append("|".join(",".join(str(t) for t, _ in part) for part in (a[first_a:i], b[first_b:j])))
            first_a, first_b = i, j
    return links, groups


def test_alignments_match_a_plain_walk(spark, piece_dir, tokenizer_dir, library):
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    byte_level.no_truncation()
    byte_level.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(byte_letters())}

    def both(text: str):
        a = [(i, bytes(byte_of[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode())
             for i in library.encode(text)]
        same = text and b"".join(t for _, t in b) == (" " + text).encode()
        return (a, b) if same else ([], [])

    found = {}
    for r in spark.read.parquet(f"{piece_dir}/documents.parquet").collect():
        a, b = both(r["text"] or "")
        found[r["doc_id"]] = (len(a), len(b), *groups_by_walking(a, b))
    counts = Counter(link for _, _, links, _ in found.values() for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = {doc: (n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                  sha(";".join(groups).encode()) if groups else "") for doc, (n_a, n_b, links, groups) in found.items()}
    assert {r[0]: tuple(r)[1:] for r in queries.aligned_documents(spark, piece_dir).collect()} == want


@pytest.fixture
def aligner(tokenizer_dir, model_file):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f, open(model_file, "rb") as g:
        return token_alignment.Aligner(f.read(), g.read())


def test_each_word_is_aligned_once(aligner, monkeypatch):
    learned = []
    learn = aligner._learn
    monkeypatch.setattr(aligner, "_learn", lambda words: (learned.extend(words), learn(words)))
    first = list(aligner.align(["the red fox, the red hen.\nA fox", "red, red, red"]))
    assert sorted(learned) == sorted([" the", " red", " fox", ",", " hen", ".", "\nA"])
    assert list(aligner.align(["the red fox, the red hen.\nA fox", "red, red, red"])) == first
    assert len(learned) == 7


def test_words_align_as_they_do_in_whole_texts(aligner):
    rng = random.Random(8)
    # Made-up texts of parts that the vocabularies join or cut in different ways.
    parts = ["a", "the", "It", "'s", "'", ",", ".", "!", ";", " ", "  ", "\n", "\r", "\r\n", "\t", "\x1c", "\x85", "\xa0", "é", "e\u0301", "²", "42", "漢字", "、", "🙂", "Σ", "_", ")", "}"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(2000)]
    by_word = list(aligner.align([*texts, "a▁b", "", None]))
    aligner.words_of, aligner.known = lambda text: [text], {}
    assert by_word == list(aligner.align([*texts, "a▁b", "", None]))
    assert all(found.n_a for found in by_word[:-3])
    assert not any(found.n_a for found in by_word[-3:])


def test_bitmaps_keep_how_often_each_document_holds_a_pair():
    rng = np.random.default_rng(4)
    times = rng.integers(0, 40, (30, 500)) * (rng.random((30, 500)) < 0.3)
    times[:, 0] += 1
    pair, document = np.nonzero(times)
    planes = token_alignment.bit_planes(pair, document, times[pair, document])
    assert token_alignment.pair_links(planes, 30).tolist() == times.sum(axis=1).tolist()
    values = rng.integers(0, 10**12, (30, 2))
    assert np.array_equal(token_alignment.returned(planes, values, 500), times.T @ values)


def test_nothing_to_encode_or_align(no_documents, tokenizer_dir, model_file):
    assert sentence_pieces.encoded(no_documents, model_file).count() == 0
    index = token_alignment.link_index(no_documents, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), model_file)
    assert token_alignment.document_alignments(index).count() == 0
