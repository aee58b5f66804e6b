"""Text quality by compression: how much better good text than bad text helps to compress a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from sellerscope.llm.labelled import robust_fit, rows_where, sigmoid, training_sample

#: Length of the pieces of labelled texts in a dictionary that can't hold them whole.
PIECE_BYTES = 512
#: Texts are compressed in parts of this many bytes, so that long ones lean on the dictionary throughout.
PART_BYTES = 2048
LEVEL = 3


class CompressionScorer:
    """Two zstandard dictionaries and the weights that turn size differences into a probability."""

    def __init__(self, good: bytes, bad: bytes):
        self.dictionaries, self.weights, self._compressors = (good, bad), np.zeros(7), None

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Six numbers per text, 0 for empty ones.

        The difference of its sizes with the bad and the good dictionary as a share
        of their sum; how short it is; then its size as a share of its length, and that
        share up to a quarter, below which text repeats itself, both with the good
        dictionary and without any. The last tell repetition from text that the dictionary holds.
        """
        if self._compressors is None:
            self._compressors = []
            for content in self.dictionaries:
                d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                d.precompute_compress(level=LEVEL)
                options = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
                self._compressors.append(zstandard.ZstdCompressor(dict_data=d, **options).compress)
            self._compressors.append(zstandard.ZstdCompressor(level=LEVEL, **options).compress)
        found = np.zeros((len(texts), 6))
        for i, text in enumerate(texts):
            data = (text or "").encode()
            if data:
                parts = [data[at : at + PART_BYTES] for at in range(0, len(data), PART_BYTES)]
                good, bad, alone = (sum(len(compress(p)) for p in parts) for compress in self._compressors)
                shares = good / len(data), alone / len(data)
                found[i] = 100 * (bad - good) / (bad + good), 1 / (1 + len(data) / 100), *shares, *(min(10 * s, 2.5) for s in shares)
        return found

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(np.column_stack([self.features(texts), np.ones(len(texts))]) @ self.weights)

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}


def _dictionary(texts: list[str], size: int) -> bytes:
    """All of the texts if they fit into ``size`` bytes, else pieces at equal distances from the first text to the end of the last."""
    whole = b"\n".join(t.encode() for t in texts) or b"\n" * 8
    if len(whole) <= size:
        return whole
    starts = np.linspace(0, len(whole) - PIECE_BYTES, max(1, size // PIECE_BYTES)).astype(int)
    return b"".join(whole[s : s + PIECE_BYTES] for s in starts)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_chars: int = 50_000, dictionary_bytes: int = 600_000) -> CompressionScorer:
    """Build both dictionaries and the calibration from at most ``max_rows`` labelled rows.

    ``labels`` has doc_id and quality (0 or 1). Half of the sample fills the
    dictionaries, of ``dictionary_bytes`` each at most, the other half calibrates, so that no text is judged by itself.
    """
    texts, y = training_sample(docs, labels, "quality", max_rows, max_chars)
    order = np.argsort(y, kind="stable")  # alternate within each class
    first, second = order[::2], order[1::2]
    scorer = CompressionScorer(*(_dictionary([texts[i] for i in first if y[i] == v], dictionary_bytes) for v in (1, 0)))
    scorer.weights = robust_fit(scorer.features([texts[i] for i in second]), y[second], ridge=0.01)
    return scorer


def quality_scores(docs: DataFrame, scorer: CompressionScorer) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; a null text counts as empty and gets the base rate of the calibration."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                scores = scorer.scores(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def of_quality(docs: DataFrame, scorer: CompressionScorer) -> DataFrame:
    """The rows of ``docs`` that score at least 0.5, with all their columns."""
    return rows_where(docs, lambda texts: scorer.scores(texts) >= 0.5)
