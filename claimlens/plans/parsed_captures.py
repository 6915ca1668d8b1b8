"""Parsed captures as stored tables, so that no page is read twice."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import storage
from claimlens.operators import extract
from claimlens.sources.tables import read_table, table_path

CAPTURE_KINDS = ("list", "subtable", "detail", "catalog")


def parsed(spark: SparkSession, tables_dir: str, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """The HTML pass over the captures of some kinds, or of all.

    Each kind is parsed once a session and kept in the shared checkpoint folder;
    jobs after the first read the stored table, each only its own columns. The
    table's files are part of its name there, so changed captures are parsed anew.
    """
    caps = read_table(spark, tables_dir, "page_captures")
    at, files = storage.hadoop_path(spark, table_path(tables_dir, "page_captures"))
    size, changed = files.getContentSummary(at), files.getFileStatus(at).getModificationTime()
    of = f"{at} {size.getLength()} {size.getFileCount()} {changed}"
    folder = f"{storage.shared_dir(spark)}/claimlens/parsed/{hashlib.sha256(of.encode()).hexdigest()[:24]}"
    store = storage.StoredTable(spark, folder, extract.parsed_schema(caps))
    others = ~F.coalesce(F.col("kind").isin(*CAPTURE_KINDS), F.lit(False))
    wanted = {k: F.col("kind") == k for k in kinds or CAPTURE_KINDS} | ({} if kinds else {"other": others})
    known = store.parts()
    for name, rows in wanted.items():
        if name not in known:
            store.add(name, extract.parse_captures(caps.where(rows)))
    return store.read(wanted)


def store_parsed_captures(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Add the captures that `target` lacks, parsed, and return the whole stored table.

    Only new captures have their markup read; they are found by snapshot_id, so
    portions may come in any order, and a run without new captures adds nothing.
    """
    table = storage.StoredTable(spark, target or storage.new_work_dir(spark, "parsed_captures"), extract.STORED_COLUMNS)
    add_parsed_captures(read_table(spark, tables_dir, "page_captures"), table)
    return table.read()


def add_parsed_captures(captures: DataFrame, table: storage.StoredTable) -> int:
    """Parse the captures that the table lacks and add them; returns how many.

    New captures are found by their ids alone. Markup is then read only in crawls
    that have any, and repeated rows are left out after parsing, when they are small.
    """
    known = table.read().select("snapshot_id")
    ids = captures.select("snapshot_id", "capture_id").dropDuplicates(["snapshot_id"])
    new = storage.materialize(ids.join(known, "snapshot_id", "left_anti"), "new-captures")
    count = new.count()
    if count:
        rows = captures
        if table.parts():
            crawls = [r[0] for r in new.select("capture_id").distinct().collect()]  # few, however many pages they have
            rows = rows.where(F.col("capture_id").isin(crawls) | F.col("capture_id").isNull())
            rows = rows.join(new.select("snapshot_id"), "snapshot_id", "left_semi")
        table.add(uuid.uuid4().hex, extract.stored_captures(extract.parse_captures(rows)).dropDuplicates(["snapshot_id"]))
    storage.discard(new)
    return count
