"""A versioned table store that publishes several tables together.

Parquet files cannot be updated in place, and overwriting a table that a
reader is scanning is unsafe. The store therefore never rewrites a file:
every write goes to a fresh version folder, and a manifest names, for each
table, the folder holding each of its partitions. Once every table of a
change has been written, one new manifest is written; readers resolve tables
through the newest manifest, so a change is seen whole or not at all. A run
that stops half-way leaves orphan folders that no manifest names, and the
previous state stays current.

Manifests are numbered, and each number can be taken once: of two jobs that
change the same state, the second fails. Earlier manifests and their folders
stay, so the tables can be read as any publication left them.

Tables are partitioned by the month of a date column. A change may replace
a table whole or only the months it touches, so posting one day rewrites one
month of the ledger, not the whole ledger. Manifests also carry marks, small
notes such as "this quarter is finished", that jobs use to resume.

Everything goes through Spark's readers and writers and the Hadoop file
system of the session, so the same code runs on a local disk, HDFS or an
object store.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partition folders are named <PART>=<yyyy-MM>; rows whose date is null go to
# Spark's default partition name.
PART = "_part"
NULL_PART = "__HIVE_DEFAULT_PARTITION__"
WHOLE = "*"

# Files are capped in rows; their size otherwise follows adaptive
# execution's advisory partition size (see `publish`).
MAX_RECORDS_PER_FILE = 5_000_000


def new_version() -> str:
    """A version id that sorts by creation time and never repeats."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def month_key(d) -> str:
    """The partition name of the month holding date `d`."""
    d = _dt.date.fromisoformat(str(d)[:10])
    return f"{d.year:04d}-{d.month:02d}"


def month_keys(start, end) -> list[str]:
    """Partition names of every month from `start` to `end`, inclusive."""
    s = _dt.date.fromisoformat(str(start)[:10]).replace(day=1)
    e = _dt.date.fromisoformat(str(end)[:10])
    out = []
    while s <= e:
        out.append(f"{s.year:04d}-{s.month:02d}")
        s = (s.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return out


def month_of(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


@dataclass
class Change:
    """New contents for one table.

    `rows` holds every row of the partitions it replaces. `month_column` names
    the date column that partitions the table (None: one unpartitioned
    folder). `months` lists the partitions replaced: None replaces the whole
    table; a list replaces those months only, and a listed month without rows
    becomes empty. `spread` names the columns that order the rows inside each
    written file, after the month. `grain` is "month", or "day" for tables
    read one day at a time.
    """

    rows: DataFrame
    month_column: str | None = None
    months: list[str] | None = None
    marks: dict[str, str] = field(default_factory=dict)
    spread: list[str] = field(default_factory=list)
    grain: str = "month"


class TableStore:
    """Tables under one base folder, published together through manifests.

    Given a `publication`, the store is read as that publication left it and
    cannot be changed.
    """

    def __init__(self, spark: SparkSession, base: str, publication: int | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self._fixed = publication
        self._seen: tuple[dict[str, str], dict[str, str]] | None = None
        self._seen_at = 0
        self.last_error: Exception | None = None

    # --- file system ---------------------------------------------------------------------------

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]

    # --- manifests -----------------------------------------------------------------------------

    def _manifest_path(self, number: int) -> str:
        return f"{self.base}/_manifests/{number:012d}.json"

    def _manifest(self) -> tuple[dict[str, str], dict[str, str]]:
        """The newest manifest, read once per store object and refreshed by
        its own publications."""
        if self._seen is None:
            self._seen_at = self._newest() if self._fixed is None else self._fixed
            self._seen = self._read_manifest(self._seen_at)
        return self._seen

    def _newest(self) -> int:
        """The number of the newest manifest, 0 before the first."""
        fs, p = self._fs(f"{self.base}/_manifests")
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return max((int(n[:12]) for n in names if n.endswith(".json") and n[:12].isdigit()), default=0)

    def _read_manifest(self, number: int) -> tuple[dict[str, str], dict[str, str]]:
        if number == 0:
            return {}, {}
        found = json.loads(self.spark.read.text(self._manifest_path(number), wholetext=True).first()["value"])
        return found["tables"], found["marks"]

    def _commit(self, number: int, tables: dict[str, str], marks: dict[str, str]) -> None:
        """Writes a manifest under a name of its own, then gives it its number.
        The second step fails if another job has taken the number."""
        fs, final = self._fs(self._manifest_path(number))
        _, draft = self._fs(f"{self.base}/_manifests/draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(json.dumps({"tables": tables, "marks": marks}).encode())
        out.close()
        sc = self.spark.sparkContext
        try:
            if fs.getUri().getScheme() == "file":  # Hadoop's local rename may replace a file; a link never does
                os.link(draft.toUri().getPath(), final.toUri().getPath())
            else:
                hadoop = sc._jvm.org.apache.hadoop.fs
                plain = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
                hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration()).rename(draft, final, plain)
        finally:
            if fs.exists(draft):
                fs.delete(draft, False)

    @property
    def publication(self) -> int:
        """The number of the publication that this store object reads."""
        self._manifest()
        return self._seen_at

    def current(self) -> dict[str, dict[str, str]]:
        """Table name to {partition: folder}, as of the newest manifest."""
        entries, _ = self._manifest()
        out: dict[str, dict[str, str]] = {}
        for key, folder in entries.items():
            name, part = key.split("|", 1)
            out.setdefault(name, {})[part] = folder
        return out

    def marks(self) -> dict[str, str]:
        return self._manifest()[1]

    def has(self, name: str) -> bool:
        """Whether the table was ever published here, even if it is now empty."""
        return name in self.current() or f"table:{name}" in self.marks()

    def read(self, name: str, months: list[str] | None = None, schema: T.StructType | None = None) -> DataFrame | None:
        """The current rows of a table, or of some of its months only. A table
        never published is None; a published table with no rows left is
        empty when `schema` is given."""
        parts = self.current().get(name)
        if parts is None:
            if schema is not None and self.has(name):
                return self.spark.createDataFrame([], schema)
            return None
        # A table stored by day has partitions named <month>-<day>.
        folders = sorted(f for p, f in parts.items() if months is None or p[:7] in months or p == WHOLE)
        return self._read_folders(parts, folders, schema)

    def read_unless_shared(self, name: str, other: TableStore, schema: T.StructType) -> DataFrame:
        """The rows of a table outside the partitions that `other`, another
        publication of the same store, holds unchanged."""
        parts, known = self.current().get(name, {}), set(other.current().get(name, {}).values())
        return self._read_folders(parts, sorted(f for f in parts.values() if f not in known), schema)

    def _read_folders(self, parts: dict[str, str], folders: list[str], schema: T.StructType | None) -> DataFrame | None:
        if not folders:
            if schema is None:
                any_folder = next(iter(parts.values()), None)
                if any_folder is None:
                    return None
                schema = self.spark.read.parquet(any_folder).schema
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*folders)

    # --- writes --------------------------------------------------------------------------------

    def publish(self, changes: dict[str, Change], version: str | None = None, marks: dict[str, str] | None = None,
                label: str | None = None) -> int:
        """Writes every change, then one manifest naming all current folders.
        The mark `publication:<label>` then names its number.

        Returns 1 when the change is published and 0 when any write failed,
        in which case nothing of it is visible and `last_error` holds the
        cause. Rows outside the months that a change lists make it fail, as
        does a manifest published by another job since this store read one.
        """
        if self._fixed is not None:
            raise ValueError("an earlier publication cannot be changed")
        version = version or new_version()
        entries, old_marks = self._manifest()
        number = self._seen_at + 1
        entries = dict(entries)
        new_marks = {**old_marks, **(marks or {}), **({f"publication:{label}": str(number)} if label else {})}
        try:
            for name, ch in changes.items():
                root = f"{self.base}/{name}/v={version}"
                new_marks.update(ch.marks)
                new_marks[f"table:{name}"] = "published"
                if ch.months is None:
                    entries = {k: v for k, v in entries.items() if not k.startswith(name + "|")}
                else:
                    replaced = [k for k in entries if k.startswith(name + "|") and k[len(name) + 1:][:7] in ch.months]
                    for k in replaced:
                        entries.pop(k)
                if ch.month_column is None:
                    ch.rows.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(root)
                    entries[f"{name}|{WHOLE}"] = root
                    continue
                fmt = "yyyy-MM-dd" if ch.grain == "day" else "yyyy-MM"
                rows = ch.rows.withColumn(PART, F.date_format(F.col(ch.month_column), fmt))
                if ch.months is not None:
                    month = month_of(F.col(ch.month_column))
                    outside = F.concat(F.lit(f"{name}: row outside the replaced months, in "), F.coalesce(month, F.lit("none")))
                    rows = rows.withColumn(PART, F.when(month.isin(*ch.months), F.col(PART)).otherwise(
                        F.raise_error(outside).cast("string")))
                # Rebalanced by partition: adaptive execution splits a large
                # month over several tasks and merges small ones, so files come
                # out near the advisory size whatever the data. Each file is
                # sorted by the spread columns, so Parquet row-group statistics
                # let a reader skip to one client.
                order = [F.col(PART), *[F.col(c) for c in ch.spread]]
                rows = rows.hint("rebalance", PART).sortWithinPartitions(*order)
                rows.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(
                    PART).parquet(root)
                for d in self._list_dirs(root):
                    part = os.path.basename(d).split("=", 1)[1]
                    entries[f"{name}|{part}"] = d
            if self._newest() != self._seen_at:
                raise RuntimeError(f"{self.base}: another job has published since this one read the tables")
            self._commit(number, entries, new_marks)
        except Exception as err:
            self.last_error = err
            return 0
        self.last_error = None
        self._seen, self._seen_at = (entries, new_marks), number
        return 1

    def seed(self, name: str, rows: DataFrame, month_column: str | None, spread: list[str] | None = None) -> None:
        """Loads a table into the store once, when it holds no version yet."""
        if not self.has(name):
            if self.publish({name: Change(rows, month_column, spread=list(spread or []))}, label=f"{name} delivered") != 1:
                raise RuntimeError(f"could not seed table {name}")


def upsert(store: TableStore, name: str, new_rows: DataFrame, keys: list[str], month_column: str,
           months: list[str], spread: list[str] | None = None) -> Change:
    """The change that replaces stored rows sharing a key with `new_rows`.

    Only the listed months are read and rewritten; `new_rows` must fall in
    them. Stored rows of those months with another key stay as they are.
    """
    old = store.read(name, months)
    kept = old.join(new_rows.select(*keys).distinct(), keys, "left_anti") if old is not None else None
    merged = new_rows if kept is None else kept.unionByName(new_rows.select(*kept.columns))
    return Change(merged, month_column, months, spread=list(spread or keys))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    It is read from `spark.checkpoint.dir` (or the context's checkpoint
    folder). A local session without one gets a fresh folder of its own, set
    as the context's checkpoint folder; a cluster session without one is an
    error, because state kept on one machine's disk would not survive losing
    it.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return str(root).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gainsledger-"))
    return str(spark.sparkContext.getCheckpointDir()).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes DataFrame.checkpoint() write under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{new_version()}"
