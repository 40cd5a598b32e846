"""Written intermediate tables: atomic, resumable, laid out by entity.

A job writes its reused intermediates (script-days, class episodes,
combination periods, code matches, measurement series) once, in the shared
working folder, and reads them back.  This cuts the lineage, so a lost
executor only recomputes from the last written table, and a restarted job
skips tables that are complete.

A table is written to a fresh staging folder and renamed into place when
complete, so readers never see partial output and a rerun never doubles it.
Nothing already written is ever deleted.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A written table is complete when Spark's commit marker is present."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """Short digest of input locations, sizes and modification times.

    Used to name intermediate tables so that tables built from other or
    changed inputs are never mistaken for current ones.
    """
    digest = hashlib.sha1(extra.encode())
    for path in sorted(paths):
        fs, jpath = _jvm_fs(spark, path)
        digest.update(path.encode())
        if fs.exists(jpath):
            status = fs.getFileStatus(jpath)
            summary = fs.getContentSummary(jpath)
            digest.update(f"{status.getModificationTime()}:{summary.getLength()}".encode())
    return digest.hexdigest()[:16]


def total_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Size of the files at those of ``paths`` that exist."""
    found = [(fs, jpath) for fs, jpath in (_jvm_fs(spark, path) for path in paths) if fs.exists(jpath)]
    return sum(fs.getContentSummary(jpath).getLength() for fs, jpath in found)


def write_atomic(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 buckets: tuple[int, str, list[str]] | None = None) -> str:
    """Write ``df`` to ``path`` via a fresh staging folder and a rename.

    ``buckets`` is the number of buckets, the column by which rows are cut into them, as the planner does it, and the
    columns by which each is sorted.
    Returns ``path``.  If another writer completed the table first, its
    output is kept and the staging folder is left for the operator to clear.
    """
    spark = df.sparkSession
    # The staging folder starts with "_" so that readers of the parent
    # folder (partition discovery included) never see partial output.  They
    # do look into such folders if the name holds an equals sign.
    parent, _, name = path.rstrip("/").rpartition("/")
    name = name.replace("=", "-")
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if buckets:
        # Spark writes buckets only into named tables.  Dropping the name leaves the files.
        name_for_now = f"writing_{uuid.uuid4().hex}"
        n, key, sort_by = buckets
        writer.bucketBy(n, key).sortBy(*sort_by).option("path", staging).format("parquet").saveAsTable(name_for_now)
        spark.sql(f"DROP TABLE {name_for_now}")
    else:
        writer.parquet(staging)
    fs, src = _jvm_fs(spark, staging)
    _, dst = _jvm_fs(spark, path)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if is_complete(spark, path):
        return path
    if fs.exists(dst):  # what a stopped copy left; set aside, as readers must not see it
        _, aside = _jvm_fs(spark, f"{path.rstrip('/').rpartition('/')[0]}/_incomplete-{name}-{uuid.uuid4().hex[:12]}")
        if not fs.rename(dst, aside):
            raise OSError(f"{path} is incomplete and cannot be set aside")
    if not fs.rename(src, dst) and not is_complete(spark, path):
        raise OSError(f"{staging} could not be renamed to {path}")
    return path


def materialise(spark: SparkSession, path: str, build, layout_key: str | None = "patid",
                sort_by: list[str] | None = None) -> DataFrame:
    """Return the table at ``path``, building and writing it first if absent.

    ``build`` is a zero-argument function returning the DataFrame.  Rows are
    rebalanced on ``layout_key`` (adaptive execution splits a hot key and
    merges small partitions) and sorted within files, so readers of one
    entity touch few row groups.
    """
    if not is_complete(spark, path):
        df = build()
        if layout_key:
            df = df.hint("rebalance", layout_key)
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        write_atomic(df, path)
    if not is_complete(spark, path):
        raise OSError(f"{path} is incomplete")
    return spark.read.parquet(path)


def materialise_buckets(spark: SparkSession, path: str, build, key: str, n: int, sort_by: list[str] | None = None) -> DataFrame:
    """Return the table below ``path`` in ``n`` buckets by ``key``, written first if absent.

    Tables only join without a shuffle if their buckets match.  Each bucket is one file, so no key may hold a large share of
    the rows; patients do not.  Files unfold to many times their size in memory, which the planner does not know when it
    looks for tables small enough to pass through the driver to every executor.  The hint keeps it from taking these.
    """
    sort_by = sort_by or [key]
    path = f"{path.rstrip('/')}-{n}-buckets"
    if not is_complete(spark, path):
        write_atomic(build().repartition(n, key), path, buckets=(n, key, sort_by))
    name = "buckets_" + hashlib.sha1(path.encode()).hexdigest()
    if not spark.catalog.tableExists(name):
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {n} BUCKETS "
                  f"LOCATION '{location}'")
    return spark.table(name).hint("merge")
