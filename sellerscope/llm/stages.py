"""Tables written between the steps of a job, so that a lost executor costs one step."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sellerscope.session import shared_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    The result has no lineage beyond the written files, and values that depend on
    the order of execution (generated ids) are fixed from here on.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark).rstrip('/')}/sellerscope-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
