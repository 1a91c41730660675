"""Parquet tables that change only by committed, all-or-nothing steps.

A table folder holds one ``run=<version>-<unique>`` folder per write and a
``_commits`` folder of small numbered JSON files.  Each write goes to a fresh
run folder; only
when the Spark job has finished is the next commit file created, in one
exclusive create that fails if another writer took that number first.  A
commit either replaces the table's contents or appends to them, and carries
the highest request id it holds, so an incremental loader knows where to
resume.  Readers see exactly the committed data folders: files of a job
that was stopped part-way are never read, and nothing is deleted to hide
them.  (Superseded and abandoned run folders stay until an operator
removes them.)  All committed runs are read by one scan: the run folders
are listed as partition folders of the table root, so a table fed by
thousands of incremental runs is still a single file scan.  Every hundredth
commit is followed by a summary of all commits so far, so that a table's state
is read from one summary and the few commits after it.
"""

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from readership.sources import fs

COMMITS = "_commits"
RUN = "run"
SUMMARY = ".summary"
#: Commits from one summary to the next.
SUMMARY_EVERY = 100


class CommitConflict(RuntimeError):
    pass


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType | None, partition_by: tuple[str, ...] = ()):
        """Without a schema, the table has the one it was written with."""
        self.spark = spark
        self.root = fs.qualify(spark, root).rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)

    # Reading ---------------------------------------------------------------

    def commits(self) -> list[dict]:
        names = fs.list_names(self.spark, f"{self.root}/{COMMITS}")
        summary = max((n for n in names if n.endswith(SUMMARY)), default=None)
        entries = self._read_entry(summary) if summary else []
        newer = (n for n in names if n.endswith(".json") and int(n.removesuffix(".json")) > len(entries))
        return entries + [self._read_entry(n) for n in newer]

    def _read_entry(self, name: str):
        return json.loads(fs.read_text(self.spark, f"{self.root}/{COMMITS}/{name}"))

    def live_commits(self, entries: list[dict] | None = None) -> list[dict]:
        """The commits whose data is visible: the last replace and the appends after it."""
        entries = self.commits() if entries is None else entries
        start = max((i for i, c in enumerate(entries) if c["op"] == "replace"), default=0)
        return entries[start:]

    def high_water(self, entries: list[dict] | None = None):
        """The highest id committed so far (or in the commits given), or None for an empty table."""
        marks = [c["high_water"] for c in self.live_commits(entries) if c.get("high_water") is not None]
        return max(marks) if marks else None

    def read(self) -> DataFrame:
        live = self.live_commits()
        if self.schema is None:
            return self.spark.read.option("basePath", self.root).parquet(*(f"{self.root}/{c['dir']}" for c in live)).drop(RUN)
        folders = [f"{self.root}/{c['dir']}" for c in live if c.get("rows", 0) > 0]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        with_run = StructType(self.schema.fields + [StructField(RUN, StringType())])
        scan = self.spark.read.schema(with_run).option("basePath", self.root).parquet(*folders)
        return scan.select(*self.schema.fieldNames())

    # Writing ---------------------------------------------------------------

    def _write(
        self, df: DataFrame, op: str, id_column: str | None, seen: list[dict] | None = None, label: str | None = None
    ) -> dict:
        seen = self.commits() if seen is None else seen
        version = len(seen) + 1
        folder = f"{RUN}={fs.unique_name(f'v{version:06d}')}"
        stats = Observation(f"commit_{fs.unique_name('obs').replace('-', '_')}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if id_column:
            metrics.append(F.max(id_column).alias("high_water"))
        observed = df.select(*(self.schema or df.schema).fieldNames()).observe(stats, *metrics)
        writer = observed.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/{folder}")
        got = stats.get
        entry = {"version": version, "op": op, "dir": folder, "rows": int(got.get("rows") or 0)}
        if id_column:
            entry["high_water"] = got.get("high_water")
        if entry.get("high_water") is None and op == "append" and id_column:
            entry["high_water"] = self.high_water(seen)
        if label is not None:
            entry["label"] = label
        self._commit(entry, seen)
        return entry

    def _commit(self, entry: dict, seen: list[dict]) -> None:
        version = entry["version"]
        name = f"{self.root}/{COMMITS}/{version:012d}"
        if not fs.create_exclusive(self.spark, f"{name}.json", json.dumps(entry)):
            raise CommitConflict(f"another writer committed version {version} of {self.root} first")
        if version % SUMMARY_EVERY == 0:
            fs.create_exclusive(self.spark, f"{name}{SUMMARY}", json.dumps([*seen, entry]))

    def replace(self, df: DataFrame, id_column: str | None = None, seen: list[dict] | None = None) -> dict:
        """Make ``df`` the table's whole content; ``seen`` as in ``append``."""
        return self._write(df, "replace", id_column, seen)

    def append(
        self, df: DataFrame, id_column: str | None = None, seen: list[dict] | None = None, label: str | None = None
    ) -> dict:
        """Add ``df`` to the table's content; earlier data is not rewritten.

        ``seen`` are the commits that ``df`` was made with regard to: if another
        one has come since, nothing is committed and CommitConflict is raised.
        ``label`` names the data: what was once committed under it isn't added again.
        """
        seen = self.commits() if seen is None else seen
        for done in seen:
            if label is not None and done.get("label") == label:
                return done
        return self._write(df, "append", id_column, seen, label)
