"""The layered lake on plain Parquet: bronze, quarantine, silver, gold.

Write patterns:

* ``append_batch``: one folder per micro-batch id, written in overwrite mode,
  so a replayed batch is stored once; a new column widens the table, a changed
  column type is an error.
* ``append_new_rows``: append only rows not already stored (NULLs compare equal).
* ``upsert``: merge on a key into a table stored by day, rewriting only the
  days in which rows are replaced and adding files to those that only gain rows.
* ``overwrite``: full refresh of data and schema, optionally laid out by key.

Tables and streaming checkpoints live under a run folder inside the session's
shared checkpoint directory (``spark.checkpoint.dir``), never on a machine-local
path of a cluster. A single writer per table is assumed.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from cellpulse.operators.cleaning import latest_per_key


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up when the session has none.

    A cluster must name a shared folder in ``spark.checkpoint.dir``. Only a
    local session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="cellpulse-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def new_run_root(spark: SparkSession, name: str = "lake") -> str:
    """A fresh folder for one run's tables, inside the shared directory."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value):
    """A session setting that holds inside the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _day_folder(day, column: str) -> str:
    if day is None:
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    if isinstance(day, (_dt.date, _dt.datetime)):
        day = day.isoformat()[:10]
    return f"{column}={day}"


def _stored_order(schema: StructType, partition_by) -> StructType:
    """The schema as a partitioned read returns it: partition columns last."""
    parts = list(partition_by or [])
    fields = [f for f in schema.fields if f.name not in parts]
    return StructType(fields + [schema[p] for p in parts])


def align(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with exactly the columns of ``schema``: missing ones NULL, types cast."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def _on_days(day: str, days) -> Column:
    """Whether a row lies on one of these days. As literals they prune the stored days."""
    listed = F.col(day).isin([d for d in days if d is not None])
    return listed | F.col(day).isNull() if None in days else listed


def _checksum(df: DataFrame, columns) -> Column:
    """A 64-bit checksum of a row over these columns; those it lacks count as NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    values = [F.lit(None) if c not in types else F.map_entries(c) if isinstance(types[c], MapType) else F.col(c)
              for c in columns]
    # The checksum skips NULLs, so it also covers where they are.
    return F.xxhash64(*values, *[v.isNull() for v in values])


def _as_they_are(rows: DataFrame) -> DataFrame:
    return rows


#: Days that a task writes at the same time; rows of further days are sorted first.
OPEN_DAYS = 8
#: What reading reports where nothing is stored: no such folder, or one without data files.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class Lake:
    """Parquet tables under ``root/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Recorded schemas read or written through this instance (one writer per table).
        self._schemas: dict[tuple[str, str], StructType] = {}
        shared_dir(spark)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint_location(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    # -- reading --------------------------------------------------------------

    def read(self, layer: str, name: str, batches: bool = False) -> DataFrame | None:
        """The table, or None when nothing is stored yet.

        Tables written here carry their schema in a small file, so reading
        never merges the footers of every stored file. ``batches`` tables
        (bronze) are read file by file; others with partition discovery.
        """
        known = self.stored_schema(layer, name)
        reader = self.spark.read
        reader = reader.schema(known) if known is not None else reader.option("mergeSchema", "true")
        if batches:
            reader = reader.option("recursiveFileLookup", "true")
        try:
            return reader.parquet(self.path(layer, name))
        except AnalysisException as error:
            if error.getCondition() not in NO_TABLE:
                raise
            return None

    def exists(self, layer: str, name: str) -> bool:
        return self.read(layer, name) is not None

    # -- micro-batch tables and consumer progress -----------------------------

    def batch_ids(self, layer: str, name: str) -> list[int]:
        """Ids of the micro-batch folders of a batch table (a listing of folder names)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        ids = []
        for status in fs.listStatus(path):
            m = re.fullmatch(r"batch_(\d+)", status.getPath().getName())
            if m and status.isDirectory():
                ids.append(int(m.group(1)))
        return sorted(ids)

    def read_batches(self, layer: str, name: str, ids) -> DataFrame | None:
        """Only the given micro-batches of a batch table."""
        paths = [f"{self.path(layer, name)}/batch_{int(i):012d}" for i in ids]
        if not paths:
            return None
        known = self.stored_schema(layer, name)
        reader = self.spark.read.schema(known) if known is not None else \
            self.spark.read.option("mergeSchema", "true")
        return reader.option("recursiveFileLookup", "true").parquet(*paths)

    def progress(self, consumer: str) -> int:
        """The last batch id a consumer has merged, -1 when none."""
        df = self.read("_progress", consumer)
        if df is None:
            return -1
        return int(df.agg(F.max("last_batch")).collect()[0][0])

    def set_progress(self, consumer: str, last_batch: int) -> None:
        """Record the last batch id a consumer merged (written after the merge succeeds)."""
        row = self.spark.createDataFrame([(consumer, int(last_batch))], "consumer string, last_batch long")
        row.coalesce(1).write.mode("overwrite").parquet(self.path("_progress", consumer))

    # -- writing --------------------------------------------------------------

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by=None,
                  cluster_by=None) -> None:
        """Replace the table whole, data and schema.

        With ``cluster_by``, rows are range-partitioned on (partition, cluster)
        columns and sorted, so each day's files hold rows in cluster-key order
        and a lookup of one key touches few files.
        """
        partition_by = list(partition_by or [])
        if cluster_by:
            keys = partition_by + list(cluster_by)
            df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        self._save_schema(layer, name, _stored_order(df.schema, partition_by))

    def _schema_path(self, layer: str, name: str) -> str:
        # A folder starting with '_' is skipped by Spark's file listing.
        return f"{self.path(layer, name)}/_schema"

    def stored_schema(self, layer: str, name: str) -> StructType | None:
        """The recorded schema of a table (one small file), None when not recorded."""
        import json

        if (layer, name) in self._schemas:
            return self._schemas[(layer, name)]
        try:
            lines = self.spark.read.text(self._schema_path(layer, name)).collect()
        except AnalysisException:
            return None
        if not lines:
            return None
        schema = StructType.fromJson(json.loads(lines[0][0]))
        self._schemas[(layer, name)] = schema
        return schema

    def _save_schema(self, layer: str, name: str, schema: StructType) -> None:
        (self.spark.createDataFrame([(schema.json(),)], "value string").coalesce(1)
             .write.mode("overwrite").text(self._schema_path(layer, name)))
        self._schemas[(layer, name)] = schema

    def _widened(self, layer: str, name: str, schema: StructType) -> StructType:
        known = self.stored_schema(layer, name)
        if known is None:
            return schema
        names = {f.name for f in known.fields}
        return StructType(list(known.fields) + [f for f in schema.fields if f.name not in names])

    def append_batch(self, batch: DataFrame, layer: str, name: str, batch_id: int) -> None:
        """Store a micro-batch once under its id; new columns widen, type changes fail.

        The table's schema is kept in one small file and widened before the
        batch is written, so neither appends nor reads have to merge the
        footers of every stored file.
        """
        known = self.stored_schema(layer, name)
        if known is None:
            existing = self.read(layer, name, batches=True)
            known = existing.schema if existing is not None else StructType([])
        old = {f.name: f.dataType for f in known.fields}
        for f in batch.schema.fields:
            if f.name in old and old[f.name] != f.dataType:
                raise ValueError(
                    f"column {f.name!r} of {layer}.{name} changes type from "
                    f"{old[f.name].simpleString()} to {f.dataType.simpleString()}")
        added = [f for f in batch.schema.fields if f.name not in old]
        if added or not known.fields:
            self._save_schema(layer, name, StructType(list(known.fields) + added))
        batch.write.mode("overwrite").parquet(f"{self.path(layer, name)}/batch_{int(batch_id):012d}")

    def append_new_rows(self, rows: DataFrame, layer: str, name: str,
                        stamp: dict[str, Column] | None = None, scope: str | None = None) -> int:
        """Append the distinct ``rows`` not stored yet, plus ``stamp`` columns.

        Rows are compared on their own columns with NULLs equal, so a rerun
        adds nothing. With ``scope`` (e.g. the landing-file column), only
        stored rows sharing a scope value with the new rows are compared, so
        the work follows the new rows rather than the whole stored table.
        Nothing is written when there is nothing new. Returns rows appended.
        """
        new = rows.distinct()
        existing = self.read(layer, name)
        if existing is not None:
            candidates = align(existing, rows.schema)
            if scope is not None and scope in rows.columns:
                scopes = new.select(scope).distinct()
                candidates = candidates.join(scopes, candidates[scope].eqNullSafe(scopes[scope]), "left_semi")
            new = new.subtract(candidates)
        new = new.checkpoint()
        if new.isEmpty():
            return 0
        out = new.withColumns(stamp or {})
        self._save_schema(layer, name, self._widened(layer, name, out.schema))
        out.write.mode("append").parquet(self.path(layer, name))
        return new.count()

    @contextmanager
    def written(self, rows: DataFrame, name: str):
        """``rows`` written once as Parquet and read back; the files are removed when the block ends."""
        path = f"{new_run_root(self.spark, 'merge')}-{name}"
        rows.write.option("compression", "zstd").parquet(path)
        try:
            yield self.spark.read.schema(rows.schema).parquet(path)
        finally:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def upsert(self, source: DataFrame, layer: str, name: str, keys, day: str = "event_date",
               order: list[Column] | None = None, cluster_by=None, materialized: bool = False,
               finish: Callable[[DataFrame], DataFrame] = _as_they_are) -> list:
        """Merge ``source`` into a table stored by ``day`` on ``keys``; returns the days changed.

        A matched key is replaced in every column (its day may change), a new
        key is inserted, other rows stay. Only days with a replaced row are
        rewritten, days that only gain rows get further files, and a batch that is
        stored already changes nothing (see ``_changed_days``);
        a day whose last row moved away is emptied. With ``order``, the first
        version under that order wins instead of the source. ``materialized``
        says the source is already checkpointed. ``finish`` gives the source the table's columns,
        row by row and without changing keys and day; new rows are shuffled before it, not after.
        """
        if materialized:
            return self._merge(source, layer, name, list(keys), day, order, cluster_by, finish)
        with self.written(source, name) as src:
            return self._merge(src, layer, name, list(keys), day, order, cluster_by, finish)

    def _merge(self, src: DataFrame, layer: str, name: str, keys: list, day: str, order, cluster_by, finish) -> list:
        target = self.read(layer, name)
        if target is None:
            # Dealt by day, so that a first load does not leave a file per day and task.
            days = [r[0] for r in src.select(day).distinct().collect()]
            self._write_days(src, layer, name, day, cluster_by, keys, "overwrite", finish)
            return days
        rewritten, extended = self._changed_days(finish(src), target, keys, day)
        if rewritten:
            stored, new = target.filter(_on_days(day, rewritten)), finish(src).filter(_on_days(day, rewritten))
            if order is None:
                merged = stored.join(src.select(*keys).distinct(), keys, "left_anti").unionByName(
                    new, allowMissingColumns=True)
            else:
                # Stored keys hardly repeat, so sorting the rows before they are dealt by key would drop none.
                merged = latest_per_key(stored.unionByName(new, allowMissingColumns=True).repartition(*keys), keys, order)
            with self.written(merged, name) as rows:
                self.replace_days(rows, layer, name, rewritten, day, cluster_by=cluster_by, balance_by=keys)
        if extended:
            # The empty part gives the new rows the stored column types.
            self._write_days(src.filter(_on_days(day, extended)), layer, name, day, cluster_by, keys, "append",
                             lambda new: target.filter(F.lit(False)).unionByName(finish(new), allowMissingColumns=True))
        return rewritten + extended

    def _changed_days(self, src: DataFrame, target: DataFrame, keys: list, day: str) -> tuple[list, list]:
        """The days in which ``src`` replaces stored rows, and those to which it only adds rows.

        Only keys, days and a checksum of each row are compared, so whole rows are not shuffled.
        Keys that repeat count as replaced.
        """
        shaped = target.filter(F.lit(False)).unionByName(src, allowMissingColumns=True)
        stored = (target.select(*keys, F.col(day).alias("old_day"), _checksum(target, shaped.columns).alias("old_sum"))
                  .join(src.select(*keys).distinct(), keys, "left_semi"))
        # Merged: a batch that is stored already finds as many rows as it holds, too many to broadcast.
        found = (shaped.select(*keys, F.col(day).alias("new_day"), _checksum(shaped, shaped.columns).alias("new_sum"))
                 .join(stored.hint("merge"), keys, "left"))
        once = F.count(F.lit(1)).over(Window.partitionBy(*keys)) == 1
        # Days are bounded by the calendar, not by the data.
        pairs = (found.select("new_day", "old_day", F.col("old_sum").isNotNull().alias("stored"), once.alias("once"),
                              F.coalesce(F.col("old_sum") == F.col("new_sum"), F.lit(False)).alias("same"))
                 .distinct().collect())
        rewritten, unchanged, gaining = set(), set(), set()
        for r in pairs:
            if r["once"] and r["same"]:
                unchanged.add(r["new_day"])
            elif r["once"] and not r["stored"]:
                gaining.add(r["new_day"])
            else:
                rewritten |= {r["new_day"], r["old_day"]} if r["stored"] else {r["new_day"]}
        rewritten |= unchanged & gaining
        return list(rewritten), list(gaining - rewritten)

    def replace_days(self, rows: DataFrame, layer: str, name: str, days, day: str = "event_date",
                     cluster_by=None, balance_by=None) -> None:
        """Replace the given days of a table stored by ``day`` with ``rows``.

        Days present in ``rows`` are overwritten (dynamic partition overwrite);
        listed days without rows are emptied. ``rows`` must not be a lazy read
        of the same table (checkpoint it first).
        """
        path = self.path(layer, name)
        present = {r[0] for r in rows.select(day).distinct().collect()}
        self._write_days(rows, layer, name, day, cluster_by, balance_by, "overwrite")
        emptied = [d for d in days if d not in present]
        if emptied:
            empty = self.spark.createDataFrame([], rows.drop(day).schema)
            for d in emptied:
                empty.write.mode("overwrite").parquet(f"{path}/{_day_folder(d, day)}")

    def _write_days(self, rows: DataFrame, layer: str, name: str, day: str, cluster_by, balance_by, mode: str,
                    finish: Callable[[DataFrame], DataFrame] = _as_they_are) -> None:
        """Write rows into the folders of their days, dealt by day so that a day has few files."""
        self._save_schema(layer, name, self._widened(layer, name, _stored_order(finish(rows).schema, [day])))
        keys = [day] + list(cluster_by or balance_by or [])
        layout = rows.repartitionByRange(*keys)
        if cluster_by:
            layout = layout.sortWithinPartitions(*keys)
        # A task has rows of few days, so it need not sort them to write one day after the other.
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_DAYS):
            (finish(layout).write.mode(mode).option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
                   .partitionBy(day).parquet(self.path(layer, name)))


def export_text_files(df: DataFrame, root: str, name_col: str, content_col: str) -> DataFrame:
    """Write each row's ``content_col`` as UTF-8 to ``root/<name_col>``, from the executors.

    Returns (name, bytes) receipts. Rewriting the same rows leaves the same
    files. ``root`` must be reachable from every executor (a shared folder).
    """
    from pyspark.sql.types import LongType, StringType, StructField

    out_schema = StructType([StructField(name_col, StringType()), StructField("bytes", LongType())])

    def write_partition(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        filesystem.create_dir(base, recursive=True)
        for pdf in batches:
            sizes = []
            for name, content in zip(pdf[name_col], pdf[content_col]):
                data = content.encode("utf-8")
                with filesystem.open_output_stream(f"{base}/{name}") as stream:
                    stream.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({name_col: pdf[name_col], "bytes": pd.Series(sizes, dtype="int64")})

    return df.select(name_col, content_col).mapInPandas(write_partition, out_schema)


def local_path(uri: str) -> str:
    """A ``file:`` URI as a plain path (other schemes are returned unchanged)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


__all__ = ["Lake", "align", "export_text_files", "local_path", "new_run_root", "shared_dir"]


def folder_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a path exists (an empty folder counts); its files are not listed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
