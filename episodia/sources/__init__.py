"""Access to the source extracts and to the written intermediate tables."""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from episodia.session import work_dir
from episodia.sources.store import fingerprint, materialise, materialise_buckets, total_bytes
from episodia.sources.tables import FIXED_TABLES, SCHEMAS, read_file, read_table, table_path


# Bytes of source files for each bucket of a written table, and the fewest buckets.  Rows in a bucket, and so the memory of
# a task, stay the same however large the extract is.
BUCKET_BYTES = 8_000_000
FEWEST_BUCKETS = 8


def parameters(build) -> str:
    """The plain values that a build function takes from the call around it, such as a window in days."""
    cells = zip(build.__code__.co_freevars, build.__closure__ or ())
    plain = {n: c.cell_contents for n, c in cells if isinstance(c.cell_contents, (int, float, str, tuple, list))}
    return "".join(f"-{n}={v}" for n, v in sorted(plain.items()))


def portions(spark: SparkSession, paths: list[str]) -> int:
    """How many portions of a fixed size the files at ``paths`` make."""
    return max(FEWEST_BUCKETS, -(-total_bytes(spark, paths) // BUCKET_BYTES))


def code_version() -> str:
    """Digest of the package's job code, so that tables of earlier code are not taken for current ones."""
    digest = hashlib.sha1()
    for path in sorted(Path(__file__).parents[1].glob("*/*.py")):
        if path.parent.name in ("functions", "operators", "plans", "sources"):
            digest.update(path.read_bytes())
    return digest.hexdigest()


class Extracts:
    """One data folder of extracts plus the job's written intermediates.

    Derived DataFrames are memoised per instance so that a plan which needs
    the same intermediate twice builds it once (and Spark can reuse its
    exchanges).  Written tables live under the shared working folder in a
    sub-folder named by a fingerprint of the inputs, so a rerun on the same
    inputs resumes from them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store_root: str | None = None, files: dict[str, str] | None = None):
        """``files`` names tables that lie elsewhere than in ``data_dir``, such as those of another release."""
        self.spark = spark
        # Tables that lie by patient also join on more columns, such as patient and date, where they lie.
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        self.data_dir = data_dir.rstrip("/")
        self._memo: dict[str, DataFrame] = {}
        self._store_root = store_root
        self._files = files or {}
        self._key: str | None = None
        self._n_buckets: int | None = None

    # -- sources -----------------------------------------------------------
    def table_path(self, name: str) -> str:
        return self._files.get(name) or table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_file(self.spark, self.table_path(name), name)

    def lookup(self, name: str) -> DataFrame:
        """A fixed lookup table; the planner broadcasts it if its size in bytes allows."""
        if name not in FIXED_TABLES:
            raise ValueError(f"{name} grows with the data and is no lookup")
        return self.table(name)

    # -- derived -----------------------------------------------------------
    def derived(self, name: str, build) -> DataFrame:
        name += parameters(build)
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def key(self) -> str:
        if self._key is None:
            paths = [self.table_path(n) for n in sorted(SCHEMAS)]
            self._key = fingerprint(self.spark, paths, extra=self.data_dir + code_version())
        return self._key

    @property
    def n_buckets(self) -> int:
        """Buckets of every written table, by the size of the extract."""
        if self._n_buckets is None:
            self._n_buckets = portions(self.spark, [self.table_path(n) for n in sorted(SCHEMAS)])
        return self._n_buckets

    def by_patient(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt out by patient as written tables are.

        What follows by patient, such as removing repeats, grouping and joining written tables, needs no other shuffle.
        """
        return rows.repartition(self.n_buckets, "patid")

    def store_path(self, name: str) -> str:
        root = self._store_root or work_dir(self.spark)
        return f"{root.rstrip('/')}/tables-{self.key}/{name}"

    def stored(self, name: str, build, layout_key: str | None = "patid",
               sort_by: list[str] | None = None) -> DataFrame:
        """Written intermediate table ``name`` (built on first use).

        It lies in buckets by ``layout_key`` that the planner knows, so tables of the same key join and are grouped by it
        without a shuffle.
        """
        name += parameters(build)
        if name not in self._memo:
            path = self.store_path(hashlib.sha1(name.encode()).hexdigest()[:12] if "=" in name else name)
            self._memo[name] = (
                materialise_buckets(self.spark, path, build, layout_key, self.n_buckets, sort_by) if layout_key
                else materialise(self.spark, path, build, layout_key=None, sort_by=sort_by))
        return self._memo[name]

    def bucketed(self, name: str, build, key: str = "patid") -> DataFrame:
        """Written table ``name`` in buckets by ``key``."""
        if name not in self._memo:
            self._memo[name] = materialise_buckets(self.spark, self.store_path(name), build, key, self.n_buckets)
        return self._memo[name]


__all__ = ["Extracts", "portions", "read_table", "SCHEMAS"]
