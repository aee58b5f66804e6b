"""Tables that are kept current by merging one load after the other.

Plain Parquet has no MERGE, so :class:`PartitionVersions` splits a table into
partitions and writes a new ``__load=<id>`` version of those that a load
touches. Repeating a load writes the same version again from the same earlier
ones, so a restart changes nothing. Two small tables of this kind tell new rows
from those that came before: :class:`SeenIds` for rows with an id and
:class:`SeenPieces` for rows without one.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerscope.session import file_system

_LOAD = "__load"
_PART = "__part"
#: Column of a load that names the file of each row.
FILE = "__file"


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def month_part(day: str) -> Column:
    return F.concat(F.lit("m"), F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none")))


class PartitionVersions:
    """A table split by a derived string partition; merges write new versions.

    With ``append`` the versions of a partition add up; otherwise the latest
    one holds all its rows.
    """

    def __init__(self, path: str, schema: T.StructType | str, part: Column, append: bool = False):
        self.path, self.part, self.append = path, part, append
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: dict[str, list[int]] = {}  # by this object

    def parts_of(self, df: DataFrame) -> list[str]:
        """Partitions a DataFrame touches (a small distinct list)."""
        return [r[0] for r in df.select(self.part.alias(_PART)).distinct().collect()]

    def _children(self, spark: SparkSession, path: str) -> list[str]:
        fs, p = file_system(spark, path)
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []

    def _dirs(self, spark: SparkSession, before: int | None, parts) -> list[str]:
        found = []
        for part in self._children(spark, self.path) if parts is None else [f"{_PART}={p}" for p in parts]:
            at = os.path.join(self.path, part)
            loads = [int(m[1]) for d in self._children(spark, at) if (m := re.fullmatch(rf"{_LOAD}=(\d+)", d))]
            loads = sorted(x for x in loads if before is None or x < before)
            found += [os.path.join(at, f"{_LOAD}={x}") for x in (loads if self.append else loads[-1:])]
        return found

    def read(self, spark: SparkSession, before: int | None = None, parts=None) -> DataFrame:
        """The current rows, or those before load ``before``, of all or the given partitions."""
        dirs = self._dirs(spark, before, parts)
        return spark.read.schema(self.schema).parquet(*dirs) if dirs else spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, load: int) -> None:
        """Write ``df`` as version ``load`` of each partition it touches, in few files."""
        rows = df.select(*self.schema.names).withColumn(_PART, self.part).withColumn(_LOAD, F.lit(int(load)))
        (rows.hint("rebalance", _PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(_PART, _LOAD).parquet(self.path))

    def drop_superseded(self, spark: SparkSession, parts: list[str], load: int) -> None:
        """Remove versions that this object wrote and that are older than the
        one before ``load``, which a repetition of ``load`` would need."""
        for part in [] if self.append else parts:
            loads = self._written.setdefault(part, [])
            loads.append(load)
            while len(loads) > 2:
                fs, p = file_system(spark, os.path.join(self.path, f"{_PART}={part}", f"{_LOAD}={loads.pop(0)}"))
                fs.delete(p, True)

    def superseded(self, spark: SparkSession) -> list[str]:
        """Versions, also of earlier runs, that neither readers nor a repetition of the last load need.

        They may be removed once whoever began to read them before has finished.
        """
        found = []
        for part in [] if self.append else self._children(spark, self.path):
            at = os.path.join(self.path, part)
            loads = sorted(int(m[1]) for d in self._children(spark, at) if (m := re.fullmatch(rf"{_LOAD}=(\d+)", d)))
            found += [os.path.join(at, f"{_LOAD}={x}") for x in loads[:-2]]
        return found

    def merge(self, new: DataFrame, load: int, combine) -> None:
        """Replace the partitions that ``new`` touches by ``combine(old rows, new)``."""
        if parts := self.parts_of(new):
            spark = new.sparkSession
            self.write(combine(self.read(spark, load, parts), new), load)
            self.drop_superseded(spark, parts, load)


class SeenIds:
    """Ids of earlier loads, stored by month, so that a load reads only the months it touches."""

    def __init__(self, path: str, key: str, day: str):
        self.key, self.day = key, day
        self.table = PartitionVersions(path, f"{key} long, {day} date", month_part(day), append=True)

    def new_rows(self, rows: DataFrame, load: int) -> DataFrame:
        """Rows of ``rows`` with ids that no earlier load brought. Rows with one id must be copies; one of them stays."""
        seen = self.table.read(rows.sparkSession, load, self.table.parts_of(rows))
        new = rows.distinct().join(seen.select(self.key), self.key, "left_anti").persist()
        self.table.write(new, load)
        return new


class SeenPieces:
    """Tells rows that are sent again from new ones where rows have no id.

    A piece is what one file holds of one day, known by its row count and the sum
    of its row hashes. It was sent before if an earlier piece of that day, or all
    of them together, have the same. A piece of one or two rows can equal another
    by chance, so it counts as sent before only if its whole file does.
    """

    CHANCE_ROWS = 2

    def __init__(self, path: str, day: str):
        self.day = day
        self.table = PartitionVersions(path, "day date, n long, hashes decimal(38,0)", month_part("day"), append=True)

    def new_rows(self, rows: DataFrame, load: int) -> DataFrame:
        """Rows of ``rows`` (with the column ``FILE``) without the pieces that were sent before."""
        columns = [c for c in rows.columns if c != FILE]
        row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
        pieces = rows.groupBy(FILE, F.col(self.day).alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("hashes")).persist()
        old = self.table.read(rows.sparkSession, load, self.table.parts_of(pieces))
        totals = old.groupBy("day").agg(F.sum("n").alias("n"), F.sum("hashes").cast("decimal(38,0)").alias("hashes"))
        known = old.unionByName(totals).distinct().withColumn("known", F.lit(True))
        same = ["day", "n", "hashes"]
        copy = F.row_number().over(Window.partitionBy(*same).orderBy(FILE)) > 1
        marked = pieces.withColumn("copy", copy).join(known, same, "left").withColumn(
            "again", F.col("copy") | F.coalesce("known", F.lit(False)))
        files = marked.groupBy(FILE).agg(F.min("again").alias("whole"))
        sent = marked.join(files, FILE).where(F.col("again") & (F.col("whole") | (F.col("n") > self.CHANCE_ROWS)))
        sent = sent.select(FILE, F.col("day").alias(self.day)).persist()
        self.table.write(pieces.join(sent.withColumnRenamed(self.day, "day"), [FILE, "day"], "left_anti"), load)
        return rows.join(sent, [FILE, self.day], "left_anti").select(*columns)
