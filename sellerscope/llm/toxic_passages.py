"""Toxic passages as maximum-scoring segments of words.

Words and word beginnings have the log-odds of toxic against other text, smoothed
by a Dirichlet prior. A passage is a run of words whose sum can't be raised by making it longer or
shorter. How far its score exceeds what chance gives in a clean text of the same
length, by the extreme-value law of such maxima, decides how toxic a text is.
"""

from __future__ import annotations

import gc
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.llm.labelled import chosen_documents, robust_fit, rows_where, sigmoid
from sellerscope.llm.stages import written
from sellerscope.llm.words import shingle_sets

_words = re.compile(r"[^\W\d_]+").findall
#: Distinct words whose log-odds a task remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 200_000
#: Dirichlet prior: documents of either kind in which every token counts as seen beforehand.
PRIOR_DOCUMENTS = 0.5
#: Standard errors by which a token's log-odds must exceed 0, and the least log-odds, for it to count.
MIN_Z, MIN_ODDS = 3.3, 1.5
#: Letters of the word beginnings that are tokens besides whole words; they cover inflected and compound forms.
BEGINNINGS = range(3, 9)
_EULER = 0.5772156649


def tokens_of(word: str) -> list[str]:
    """The word itself and its beginnings, which end in ``*``."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if n < len(word))]


def _by_text(rows: DataFrame, found, kinds: str) -> DataFrame:
    """What ``found(texts, labels)`` returns, as rows of ``kinds``, for blocks of the labelled ``rows`` in tasks."""
    names = [k.split(" ")[0] for k in kinds.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_pydict(dict(zip(names, found(*(part.column(c).to_pylist() for c in ("text", "_label", "place"))), strict=True)))

    return rows.select("text", "_label", "place").mapInArrow(run, kinds)


def different(rows: DataFrame) -> DataFrame:
    """``rows`` without near copies of earlier ones (by ``place``), told by their two smallest shingle hashes.

    Words of a text that was copied many times would otherwise look typical of its label.
    """

    def marks(texts: list[str], labels: list[int], places: list[int]) -> tuple[np.ndarray, np.ndarray]:
        found = [s[:2].view(np.int64) for s in shingle_sets([t.encode() for t in texts], 4)]
        return np.repeat(np.array(places, np.int64), [len(m) for m in found]), np.concatenate([np.zeros(0, np.int64), *found])

    marked = _by_text(rows, marks, "place long, mark long")
    copies = marked.withColumn("first", F.min("place").over(Window.partitionBy("mark"))).filter("place > first")
    return rows.join(copies.select("place").distinct(), "place", "left_anti")


def token_log_odds(rows: DataFrame) -> dict[str, float]:
    """Log-odds of the tokens significantly commoner in toxic texts, from the numbers of texts that hold them.

    Tokens are counted in tasks; only those that count come back.
    """

    def counts(texts: list[str], labels: list[int], places: list[int]) -> tuple[list, list, list]:
        kinds = Counter(), Counter()
        for text, label in zip(texts, labels, strict=True):
            kinds[label].update({t for w in set(_words(text.lower())) for t in tokens_of(w)})
        tokens = list(kinds[0] | kinds[1])
        return tokens, [kinds[1][t] for t in tokens], [kinds[0][t] for t in tokens]

    n_toxic, n_other = rows.agg(F.coalesce(F.sum("_label"), F.lit(0)), F.count_if(F.col("_label") == 0)).first()
    sums = _by_text(rows, counts, "token string, toxic long, other long").groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    a, b = F.col("toxic") + PRIOR_DOCUMENTS, F.col("other") + PRIOR_DOCUMENTS
    odds = F.log(a / (n_toxic + 1 - F.col("toxic"))) - F.log(b / (n_other + 1 - F.col("other")))
    counted = sums.filter("toxic > 0").select("token", odds.alias("odds"), F.greatest(F.lit(MIN_ODDS), MIN_Z * F.sqrt(1 / a + 1 / b)).alias("least"))
    return {r["token"]: r["odds"] for r in counted.filter("odds > least").orderBy("token").collect()}


def best_segments(scores: list[float], gaps: list[float]) -> list[tuple[float, int, int]]:
    """All maximal scoring segments, as (score, first, last), in linear time.

    ``scores`` are the positive ones in order and ``gaps[i]`` is the (positive) loss
    between i - 1 and i. Segments are disjoint, and none can be extended or cut to score more.
    """
    total, stack = 0.0, []  # stack: left sum, right sum, first, last, index of the nearest earlier one with a lower left sum
    for i, (score, gap) in enumerate(zip(scores, gaps, strict=True)):
        left = total - gap
        total = left + score
        right, first = total, i
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][0] >= left:
                j = stack[j][4]
            if j < 0 or stack[j][1] >= right:
                stack.append((left, right, first, i, j))
                break
            left, first = stack[j][0], stack[j][2]
            del stack[j:]
    return [(right - left, first, last) for left, right, first, last, _ in stack]


class PassageScorer:
    """Token log-odds, the extreme-value constants of clean text, and the final calibration."""

    def __init__(self, odds: dict[str, float]):
        self.odds, self.known = odds, {}
        self.loss, self.rate, self.log_k, self.weights = 0.05, 1.0, 0.0, np.zeros(2)

    def odds_of(self, word: str) -> float:
        """The highest log-odds of the word's tokens, 0 if none counts; remembered for repeated words."""
        if (found := self.known.get(word)) is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known = {}
            found = self.known[word] = max(self.odds.get(t, 0.0) for t in tokens_of(word))
        return found

    def set_scale(self, hits: dict[float, int], n_words: int) -> None:
        """Fit the loss of other words and the growth rate of chance maxima to clean texts:
        ``hits`` says how often they have words of each log-odds above 0, among ``n_words`` words."""
        values, times = (np.array(x, float) for x in (list(hits), list(hits.values())))
        # Clean text must drift down: twice as fast as its few toxic tokens lift it.
        self.loss = max(0.05, 2 * float(values @ times) / max(1, n_words - times.sum()))
        values, shares = np.append(values, max([1.0, *self.odds.values()])), np.append(times, 1) / (n_words + 1)
        rest, low, high = 1 - shares.sum(), 0.0, 50.0
        for _ in range(60):  # the positive root of sum(p * exp(rate * s)) = 1
            rate = (low + high) / 2
            grown = shares @ np.exp(np.minimum(rate * values, 700)) + rest * np.exp(-rate * self.loss)
            low, high = (rate, high) if grown < 1 else (low, rate)
        self.rate = max(low, 1e-3)

    def passages(self, text: str | None) -> tuple[int, list[tuple[float, int, int]]]:
        """The number of words, and every passage as (score, first word, last word)."""
        words = _words((text or "").lower())
        odds = [self.odds_of(w) for w in words]
        at = [i for i, s in enumerate(odds) if s]
        gaps = [(b - a - 1) * self.loss for a, b in zip([-1, *at], at, strict=False)]
        return len(words), [(s, at[i], at[j]) for s, i, j in best_segments([odds[i] for i in at], gaps)]

    def evidence(self, n_words: int, passages: list[tuple[float, int, int]]) -> float:
        """Normalised score of the best passage; in clean text it follows the standard Gumbel law."""
        return self.rate * max((p[0] for p in passages), default=0.0) - np.log(n_words + 1) - self.log_k

    def significant(self, n_words: int, passages: list[tuple[float, int, int]], chance: float = 0.05) -> list[tuple[float, int, int]]:
        """The passages that a clean text of this length would hold with less than ``chance``."""
        least = (np.log(n_words + 1) + self.log_k - np.log(-np.log1p(-chance))) / self.rate
        return [p for p in passages if p[0] > least]

    def score(self, n_words: int, passages: list[tuple[float, int, int]]) -> float:
        """Probability that the text is toxic."""
        return float(sigmoid(self.evidence(n_words, passages) * self.weights[0] + self.weights[1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> PassageScorer:
    """Learn from at most ``max_rows`` labelled documents; ``labels`` has doc_id and toxic (0 or 1).

    Whole texts of any length are read in tasks. To the driver come the tokens that
    count, how often clean texts have each log-odds, and one number for each text.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    rows = docs.select("doc_id", "text").filter(F.length("text") > 0).join(F.broadcast(chosen_documents(docs, labels, "toxic", max_rows)), "doc_id")
    # A hash puts the texts in an order that doesn't depend on the partitions; equal rows share a place.
    rows = different(written(rows.select("text", "_label", F.xxhash64(order, "text").alias("place")), "toxicity-sample"))
    rows = written(rows, "toxicity-texts")
    scorer = PassageScorer(token_log_odds(rows))

    def odds(texts: list[str], labels: list[int], places: list[int]) -> tuple[list[float], list[int]]:
        found = Counter(scorer.odds_of(w) for t in texts for w in _words(t.lower()))
        return list(found), list(found.values())

    found = _by_text(rows.filter("_label = 0"), odds, "odds double, times long").groupBy("odds").agg(F.sum("times")).orderBy("odds").collect()
    hits = dict(map(tuple, found))
    scorer.set_scale({o: n for o, n in hits.items() if o > 0}, max(1, sum(hits.values())))

    def evidence(texts: list[str], labels: list[int], places: list[int]) -> tuple[list[float], list[int]]:
        return [scorer.evidence(*scorer.passages(t)) for t in texts], labels

    found = np.array(sorted(map(tuple, _by_text(rows, evidence, "evidence double, label long").collect())), float).reshape(-1, 2)
    clean = found[found[:, 1] == 0, 0]
    scorer.log_k = float(clean.mean() if len(clean) else 0.0) - _EULER
    scorer.weights = robust_fit(found[:, :1] - scorer.log_k, found[:, 1], ridge=0.01)
    return scorer


def toxicity_scores(docs: DataFrame, scorer: PassageScorer) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text); a null text counts as empty and has no passage.

    Returns doc_id, score, and passages: the significant ones as array of
    (score, first_word, last_word), words counted from 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("score", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]))
        gc.collect()  # the words that the task before remembered
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                scores, passages = [], []
                for text in part.column("text").to_pylist():
                    n, found = scorer.passages(text)
                    scores.append(scorer.score(n, found))
                    passages.append([dict(zip(("score", "first_word", "last_word"), p, strict=True)) for p in scorer.significant(n, found)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array(passages, kind)], ["doc_id", "score", "passages"])

    kinds = "doc_id long, score double, passages array<struct<score double, first_word int, last_word int>>"
    return docs.select("doc_id", "text").mapInArrow(run, kinds)


def without_toxic(docs: DataFrame, scorer: PassageScorer) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns."""
    return rows_where(docs, lambda texts: np.array([scorer.score(*scorer.passages(t)) < 0.5 for t in texts], bool))
