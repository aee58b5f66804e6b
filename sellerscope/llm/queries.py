"""The operators applied to whole tables, with the settings used in production.

Each function takes a session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.llm import byte_pairs, compression_quality, exact_duplicates, main_text, near_duplicates, packing, ranked_search, sentence_pieces, token_alignment, toxic_passages, word_prediction


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(parts: int, part: int):
    """Whether a document is kept from training: the remainder of the CRC-32 of its id decides."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def _judged(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike.

    Documents without words are linked with nothing.
    """
    docs = _table(spark, data_dir, "documents")
    classes = near_duplicates.near_duplicate_classes(docs, words=4, percent=80)
    rows = docs.select("doc_id", near_duplicates.text_key().alias("key")).join(classes, "key")
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", group.alias("component_id"), group.eqNullSafe(F.col("doc_id")).alias("kept"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page and its length."""
    texts = main_text.extracted(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match best for each document whose id is divisible by 100; it may be among them."""
    docs = _table(spark, data_dir, "documents")
    return ranked_search.top_documents(docs, docs.filter("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"), k=10)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text; every third label is held out."""
    docs, held_out = _table(spark, data_dir, "documents"), _held_out(3, 1)
    scorer = compression_quality.fit_quality(docs, _table(spark, data_dir, "labels").filter(~held_out))
    return _judged(compression_quality.quality_scores(docs, scorer), held_out)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the copy of its text that stays, and how many there are."""
    found = exact_duplicates.exact_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(exact_duplicates.normalised("doc.text").cast("binary"), 256)
    return found.select("doc.doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document under a network trained on all of them."""
    return word_prediction.likelihoods(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; every fifth label is held out."""
    docs, held_out = _table(spark, data_dir, "documents"), _held_out(5, 0)
    scorer = toxic_passages.fit_toxicity(docs, _table(spark, data_dir, "labels").filter(~held_out))
    return _judged(toxic_passages.toxicity_scores(docs, scorer), held_out)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and its text decoded from them, as digests."""
    return byte_pairs.encoded(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, data_dir, "documents"), vocabulary, size=2048)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece tokens of every document, and its text decoded from them, as digests."""
    found = sentence_pieces.encoded(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How byte-level and SentencePiece tokens of every document lie over each other, and how usual their links are in all documents."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    index = token_alignment.link_index(_table(spark, data_dir, "documents"), *files)
    return token_alignment.document_alignments(index).drop("groups")
