"""Shared parts of the text classifiers: a bounded training sample and a logistic fit."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A label with a smaller chance than this under a first fit is taken for a mistake.
DOUBTFUL = 0.01


def chosen_documents(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` ids of ``docs`` with their 0/1 ``_label``, chosen by a hash of doc_id.

    Several labels of one document are averaged and rounded; null labels don't count.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    marks = labels.filter(F.col(label).isNotNull()).groupBy("doc_id").agg(F.round(F.avg(label)).cast("int").alias("_label"))
    return marks.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(order, "doc_id").limit(max_rows)


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int) -> tuple[list[str], np.ndarray]:
    """Up to ``max_rows`` texts of ``docs`` with their 0/1 ``label``, as :func:`chosen_documents` picks them.

    Texts longer than ``max_chars`` and empty ones are left out of the training sample only.
    The sample is chosen by ids alone, so that no task sends more texts than belong to it.
    """
    order, chosen = F.xxhash64(F.col("doc_id").cast("string")), chosen_documents(docs, labels, label, max_rows)
    rows = docs.select("doc_id", "text").filter(F.length("text").between(1, max_chars)).join(F.broadcast(chosen), "doc_id")
    rows = rows.orderBy(order, "text").limit(max_rows).select("text", "_label").collect()
    return [r["text"] for r in rows], np.array([r["_label"] for r in rows], float)


def logistic_fit(features: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, intercept last, by Newton steps with a small penalty on the slopes.

    With one class only, or no rows, the slopes are 0 and the intercept gives the smoothed share of label 1.
    """
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    if len(set(y.tolist())) < 2:
        return w
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step * min(1.0, 5 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-9:
            break
    return w


def robust_fit(features: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A logistic fit that leaves out the labels which a first fit finds less likely than ``DOUBTFUL``.

    A few wrong labels at the far ends would otherwise flatten the curve and move its middle.
    """
    w = logistic_fit(features, y, ridge)
    likely = np.abs(y - sigmoid(features @ w[:-1] + w[-1])) < 1 - DOUBTFUL
    return logistic_fit(features[likely], y[likely], ridge)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def rows_where(docs: DataFrame, keeps: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` with all their columns for whose text ``keeps`` gives true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.collect()  # what the scorer of the task before remembered
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield part.filter(pa.array(keeps(part.column("text").to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
