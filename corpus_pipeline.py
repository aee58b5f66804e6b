"""From raw documents to packed training sequences, one written table per stage.

    python corpus_pipeline.py DATA_DIR

Toxic and poor documents go, then exact and near copies, and what is left is packed.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.llm import compression_quality, exact_duplicates, near_duplicates, packing, toxic_passages
from sellerscope.llm.stages import written


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without toxic passages, judged from whole texts."""
    scorer = toxic_passages.fit_toxicity(docs, _labels(spark, data_dir))
    return toxic_passages.without_toxic(docs, scorer)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that compress better with good text than with bad."""
    scorer = compression_quality.fit_quality(docs, _labels(spark, data_dir))
    return compression_quality.of_quality(docs, scorer)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates.exact_duplicates(docs).filter("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return near_duplicates.without_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), size=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``; returns the places of the packed documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).agg(F.count("*").alias("pieces"), F.countDistinct("sequence_id").alias("sequences")).show()
