"""Reading the inputs and publishing results.

Each input is a Parquet table ``<data_dir>/<name>.parquet`` (a file or a
folder of part files), or any path or catalog table that a map from input name
to place gives. Reads use the declared schema from
:mod:`sellerscope.sources.schemas`, so Catalyst can prune columns and push
filters into the scan without inferring anything.
"""

from __future__ import annotations

import os
import time
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.session import file_system
from sellerscope.sources.schemas import DECLARED


class SchemaMismatch(ValueError):
    """An input lacks a declared column or stores it with another type."""


def is_path(place: str) -> bool:
    """Places with a slash are paths, others catalog names."""
    return "/" in place


def table_path(source: str | Mapping[str, str], name: str) -> str:
    """The place of input ``name``: in the folder ``source``, or as that map gives it."""
    return os.path.join(source, f"{name}.parquet") if isinstance(source, str) else source[name]


def schema_problems(found, name: str) -> list[str]:
    """What ``found`` lacks of the declared columns of input ``name``. Extra columns are allowed."""
    have = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for f in DECLARED[name].fields:
        t = have.get(f.name.lower())
        if t is None:
            problems.append(f"missing column {f.name}")
        elif t != f.dataType:
            problems.append(f"{f.name} is {t.simpleString()}, expected {f.dataType.simpleString()}")
    return problems


def check_schema(found, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` has every declared column of ``name`` with the declared type."""
    if problems := schema_problems(found, name):
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def check_parts(spark: SparkSession, path: str, name: str) -> None:
    """Compare the footer of every part file of an input with its declared schema, in tasks.

    Spark itself looks at one part only and reads columns that others lack as NULL.
    """
    files = spark.read.parquet(path).inputFiles()
    if len(files) < 2:
        return

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs, parquet
        from pyspark.sql.pandas.types import from_arrow_schema

        for batch in batches:
            found = []
            for uri in batch.column(0).to_pylist():
                system, at = fs.FileSystem.from_uri(uri)
                with system.open_input_file(at) as f:
                    schema = from_arrow_schema(parquet.read_schema(f), prefer_timestamp_ntz=True)
                found += [f"{p} in {uri}" for p in schema_problems(schema, name)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["problem"])

    parts = spark.createDataFrame([(f,) for f in files], "uri string").repartition(min(len(files), 1000))
    if problems := parts.mapInArrow(check, "problem string").take(5):
        raise SchemaMismatch(f"{name}: " + "; ".join(p[0] for p in problems))


def read_input(spark: SparkSession, source: str | Mapping[str, str], name: str, *, validate: bool = True) -> DataFrame:
    """Read one input with its declared schema.

    With ``validate`` the stored schema is compared with the declared one
    first (a metadata-only read), so a mismatch fails before any job runs.
    """
    place = table_path(source, name)
    if not is_path(place):
        table = spark.table(place)
        check_schema(table.schema, name)
        return table.select(*DECLARED[name].names)
    if validate:
        check_schema(spark.read.parquet(place).schema, name)
    return spark.read.schema(DECLARED[name]).parquet(place)


def read_inputs(spark: SparkSession, source: str | Mapping[str, str], names) -> dict[str, DataFrame]:
    """Validate every part of every named input, then return them; nothing else runs on a mismatch."""
    found = {n: read_input(spark, source, n) for n in names}
    for n in names:
        if is_path(place := table_path(source, n)):
            check_parts(spark, place, n)
    return found


class Publisher:
    """Writes the results of a run beside the ones in use, then switches readers over to all of them at once.

    A target with a slash is a folder in which each run adds a version; a version
    counts once the single file exists that ends its run. Other targets are catalog
    names: each becomes a view of a table partitioned by version, and one view names
    the versions in use. So each kind of target is switched by one step, paths first. A
    run that fails switches nothing. Earlier versions stay, so whoever reads them can
    finish; :func:`superseded` lists those that may go.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.version, self.written = spark, f"v{time.time_ns():020d}", []

    def write(self, target: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``target`` and read it back."""
        self.written.append(target)
        if is_path(target):
            df.write.parquet(place := os.path.join(target, self.version))
            return self.spark.read.parquet(place)
        table = f"{target}_versions"
        df.withColumn(_VERSION, F.lit(self.version)).write.mode("append").partitionBy(_VERSION).saveAsTable(table)
        return self.spark.table(table).where(F.col(_VERSION) == self.version).drop(_VERSION)

    def publish(self) -> None:
        """Make all written versions the current ones."""
        paths = [t for t in self.written if is_path(t)]
        if paths:
            fs, end = file_system(self.spark, os.path.join(paths[0], _ENDED, self.version))
            for target in paths:
                _write_text(self.spark, os.path.join(target, self.version, _RUN), fs.makeQualified(end).toString())
            fs.create(end).close()
        if names := [t for t in self.written if not is_path(t)]:
            self._switch_views(names)

    def _switch_views(self, names: list[str]) -> None:
        current, spark = f"{names[0]}_current", self.spark
        known = dict(map(tuple, spark.table(current).collect())) if spark.catalog.tableExists(current) else {}

        def show(versions: dict[str, str]) -> None:
            rows = ", ".join(f"('{t}', '{v}')" for t, v in versions.items())
            spark.sql(f"CREATE OR REPLACE VIEW {current} AS SELECT * FROM VALUES {rows} AS t(target, version)")

        show({t: known.get(t, "") for t in {**known, **dict.fromkeys(names)}})  # new names have no rows until the switch
        for t in names:
            columns = ", ".join(f"`{c}`" for c in spark.table(f"{t}_versions").columns if c != _VERSION)
            in_use = f"(SELECT max(version) FROM {current} WHERE target = '{t}')"
            spark.sql(f"CREATE OR REPLACE VIEW {t} AS SELECT {columns} FROM {t}_versions WHERE {_VERSION} = {in_use}")
        show(known | dict.fromkeys(names, self.version))


#: Column of the version in catalog tables, the file in each version that names the one that ends its run, and the folder of the latter.
_VERSION, _RUN, _ENDED = "_version", "_RUN", "_ended_runs"


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that is either whole or not there."""
    (fs, p), (_, begun) = file_system(spark, path), file_system(spark, f"{path}.begun")
    out = fs.create(begun)
    out.writeUTF(text)
    out.close()
    fs.rename(begun, p)


def _ended(spark: SparkSession, version: str) -> bool:
    """Whether the run that wrote the version folder has published it."""
    fs, p = file_system(spark, os.path.join(version, _RUN))
    if not fs.exists(p):
        return False
    stream = fs.open(p)
    end = stream.readUTF()
    stream.close()
    fs, p = file_system(spark, end)
    return fs.exists(p)


def _versions(spark: SparkSession, target: str) -> list[str]:
    """The version folders of a target, the latest first."""
    fs, p = file_system(spark, os.path.join(target, "v*"))
    return sorted((str(s.getPath()) for s in fs.globStatus(p) or []), reverse=True)


def published(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a result that a :class:`Publisher` wrote."""
    if not is_path(target):
        return spark.table(target)
    for version in _versions(spark, target):
        if _ended(spark, version):
            return spark.read.parquet(version)
    raise FileNotFoundError(f"nothing is published in {target}")


def published_together(spark: SparkSession, targets: list[str]) -> dict[str, DataFrame]:
    """The results in the folders ``targets`` of the latest run that published all of them."""
    by_run = [{v.rsplit("/", 1)[1]: v for v in _versions(spark, t)} for t in targets]
    for run in sorted(set.intersection(*map(set, by_run)), reverse=True):
        if all(_ended(spark, versions[run]) for versions in by_run):
            return {t: spark.read.parquet(versions[run]) for t, versions in zip(targets, by_run, strict=True)}
    raise FileNotFoundError(f"no run has published all of {targets}")


def superseded(spark: SparkSession, target: str, days: float = 7) -> list[str]:
    """Version folders of ``target`` that were replaced, or left by a failed run, at least ``days`` days ago.

    Nothing reads them but what began before. The library removes none of them itself.
    """
    limit, replaced_at, found = time.time_ns() - days * 86400e9, None, []
    for version in _versions(spark, target):
        if replaced_at is not None and replaced_at <= limit:
            found.append(version)
        if _ended(spark, version):
            replaced_at = int(version.rsplit("/v", 1)[1])
    return found
