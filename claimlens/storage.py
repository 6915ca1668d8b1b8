"""Where jobs write their tables, and how they cut long lineages.

Jobs write under the shared folder the session names in spark.checkpoint.dir
(or a folder the caller passes), so that every executor can read what another
wrote and a lost executor does not lose finished work.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A session running in local mode with no folder configured gets a fresh
    local one; on a cluster the setting is required, since a machine-local
    folder would not be visible to the other executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="claimlens-checkpoints-")
        sc.setCheckpointDir(d)
        return d
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")


def new_work_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of a job; nothing is ever reused or removed."""
    root = (base or shared_dir(spark)).rstrip("/")
    return f"{root}/claimlens/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str = "stage") -> DataFrame:
    """Write df once as a Parquet table in the shared folder and read it back.

    Used where one expensive result (the HTML pass) feeds several branches of
    a plan: Spark would otherwise recompute it once per branch. A Parquet table,
    unlike an RDD checkpoint, lets every branch read only the columns it uses
    and push its filters into the scan. The shuffle files behind it are no longer
    needed then and are removed at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    WRITTEN[table] = path
    return table


#: Where each table that materialize returned lies.
WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete tables that materialize wrote, once nothing reads them any more."""
    for table in tables:
        path = WRITTEN.pop(table)
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, whatever store it is in."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class StoredTable:
    """A Parquet table made of named parts, each written once.

    A part counts once Spark has committed it, so a job that dies half-way leaves
    the table as it was, and writing a part that is already there changes nothing.
    Jobs name a part after the input it covers, such as a crawl, which makes them
    safe to repeat. Parts are never changed or removed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)

    def parts(self) -> dict[str, str]:
        """Folder of each complete part by name, in order of the names."""
        at, files = hadoop_path(self.spark, self.path)
        if not files.exists(at):
            return {}
        new_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        found: dict[str, str] = {}
        for folder in sorted(s.getPath().toString() for s in files.listStatus(at)):
            name = folder.rsplit("/", 1)[1].rsplit(".", 1)[0]
            if name not in found and files.exists(new_path(folder, "_SUCCESS")):
                found[name] = folder
        return found

    def add(self, name: str, rows: DataFrame) -> bool:
        """Write a part unless it is there; tells whether it was written."""
        if name in self.parts():
            return False
        ordered = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])
        ordered.write.parquet(f"{self.path}/{name}.{uuid.uuid4().hex}")
        return True

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """All parts, or those named; without any, a table without rows."""
        parts = self.parts()
        folders = list(parts.values()) if names is None else [parts[n] for n in names if n in parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def last(self) -> DataFrame:
        """The part whose name is last, for tables of which each part is a whole new state."""
        return self.read(list(self.parts())[-1:])
