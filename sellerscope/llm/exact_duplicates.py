"""Exact duplicates by radix partitioning from the first byte on.

Texts are split by their leading bytes, and only groups that still hold several
texts are split further, by more bytes each time. A group is done when one text
is left or all its texts have ended; then they are equal, without any digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.stages import written

#: Bytes compared in the first round, and how many times more in each further one.
FIRST_BYTES = 128
GROWTH = 16


def normalised(column: str = "text"):
    """The text with each run of ASCII white space as one space; null counts as empty.

    The pattern passes over single spaces, which are most of them.
    """
    runs = "[\\x09-\\x0D][\\x20\\x09-\\x0D]*|\\x20[\\x20\\x09-\\x0D]+"
    return F.regexp_replace(F.coalesce(F.col(column), F.lit("")), runs, " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Say for each row of ``docs`` (doc_id, text, any others) which copy of its text stays.

    Texts are equal when they agree after :func:`normalised`. ``docs`` must come
    from files, so that its rows keep their order when read again. Returns one
    row per row of ``docs``:

    * ``doc``: the input row as a struct
    * ``keep_id``: smallest doc_id of the group; null only if all its ids are null
    * ``group_size``: rows with this text
    * ``kept``: true for exactly one row of each group, also where ids repeat or are null

    Each round counts rows per group inside every task before the shuffle, so a
    text with very many copies arrives as one row per task.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.monotonically_increasing_id().alias("row"))
    length, done = FIRST_BYTES, []
    while True:
        body = normalised("doc.text").cast("binary")
        rows = rows.withColumn("lead", F.substring(body, 1, length)).withColumn("ended", F.length(body) <= length)
        order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("doc_id"), "row")
        groups = rows.groupBy("lead", "ended").agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
        split = written(rows.join(groups.filter("group_size > 1"), ["lead", "ended"], "left").drop("lead"), "split")
        done.append(
            split.filter("group_size is null or ended").select(
                "doc",
                F.when(F.col("group_size").isNull(), F.col("doc.doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"),
            )
        )
        rows = split.filter("group_size is not null and not ended").select("doc", "row")
        if rows.isEmpty():
            break
        length *= GROWTH
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result
