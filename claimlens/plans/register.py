"""The stored register: ledger, declared totals and current claims, moved forward crawl by crawl.

Each table has one part per crawl. The ledger's parts hold the crawl's rows; those of
the declared totals and the current claims hold the whole state after the crawl. A
crawl's parts are computed from its captures and the parts before it, so a run that
died can simply be repeated, and applying a crawl again changes no table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import schemas, storage
from claimlens.operators import extract, history, totals
from claimlens.plans import ingest
from claimlens.plans.parsed_captures import parsed

QUARANTINE = "snapshot_id bigint, capture_id int, entity_num bigint, kind string, page_no int, row_pos int, reason string"
TOTALS = (
    "entity_num bigint, principal_debtor string, debtor string, declared_total bigint, extracted_at timestamp, "
    "worker_id string, capture_id int"
)
REPORT = (
    "capture_id int, entity_num bigint, rows_added bigint, claims_new bigint, claims_reopened bigint, "
    "claims_changed bigint, claims_closed bigint, active_claims bigint, declared_total bigint, class string"
)


def part_name(capture_id: int) -> str:
    """A crawl's part; names sort as the crawls do."""
    return f"crawl-{capture_id:010d}"


def state_before(table: storage.StoredTable, name: str) -> DataFrame:
    """The state that the part before `name` holds."""
    return table.read([p for p in table.parts() if p < name][-1:])


def crawls_of(captures: DataFrame) -> list[int]:
    """The crawls' ids in order; there are few, however many pages each has."""
    return sorted(r[0] for r in captures.select("capture_id").where(F.col("capture_id").isNotNull()).distinct().collect())


def merge_claims(table: storage.StoredTable, rows: DataFrame, ends: DataFrame, capture_id: int) -> bool:
    """Write the current claims after a crawl, from its ledger rows and the entities whose lists it read whole."""
    name = part_name(capture_id)
    parts = table.parts()
    if name in parts:
        return False
    if parts and name < max(parts):
        raise ValueError(f"crawl {capture_id} comes before one that is applied already")
    state = state_before(table, name).select(*history.STATE_COLUMNS)
    return table.add(name, history.merge_capture(state, history.claim_snapshots(rows), ends, capture_id))


class Register:
    """The stored tables of one register, under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = storage.StoredTable(spark, f"{folder}/ledger", schemas.INGESTED_LEDGER)
        self.quarantine = storage.StoredTable(spark, f"{folder}/quarantine", QUARANTINE)
        self.totals = storage.StoredTable(spark, f"{folder}/declared_totals", TOTALS)
        self.claims = storage.StoredTable(spark, f"{folder}/current_claims", history.STATE_SCHEMA)
        self.report = storage.StoredTable(spark, f"{folder}/report", REPORT)

    def apply_crawl(self, pages: DataFrame, capture_id: int) -> bool:
        """Apply one crawl's parsed captures; False if it was applied before."""
        name = part_name(capture_id)
        if name in self.report.parts():
            return False
        pages = pages.where(F.col("capture_id") == capture_id)
        last_pages = extract.detect_last_page(pages)
        ends = last_pages.where("reached_end")
        self.quarantine.add(name, ingest.quarantine(pages))
        self.ledger.add(name, ingest.ledger_rows(pages))
        readings = ingest.footer_readings(pages).withColumn("capture_id", F.lit(capture_id))
        both = state_before(self.totals, name).unionByName(readings.drop("snapshot_id"))
        columns = F.struct(*[f.name for f in self.totals.schema.fields])
        newest = both.groupBy("entity_num").agg(F.max_by(columns, F.struct("extracted_at", "capture_id")).alias("r"))
        self.totals.add(name, newest.select("r.*"))
        merge_claims(self.claims, self.ledger.read([name]), ends, capture_id)
        return self.report.add(name, self.changes(name, last_pages))

    def changes(self, name: str, last_pages: DataFrame) -> DataFrame:
        """What a crawl did to each debtor it read, and whether the register agrees with the site."""
        rows = self.ledger.read([name]).groupBy("entity_num").agg(F.count(F.lit(1)).alias("rows_added"))
        claims = self.claims.read([name]).groupBy("entity_num").agg(
            *[F.count_if(F.col("change") == c).alias(f"claims_{c}") for c in ("new", "reopened", "changed", "closed")],
            F.count_if("active").alias("active_claims"),
        )
        declared = self.totals.read([name]).select("entity_num", "declared_total")
        counts = ["rows_added", "claims_new", "claims_reopened", "claims_changed", "claims_closed", "active_claims"]
        joined = last_pages.select("capture_id", "entity_num")
        for side in (rows, claims, declared):
            joined = joined.join(side, "entity_num", "left")
        return joined.select(
            "capture_id", "entity_num", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "declared_total"
        ).withColumn("class", totals.agreement("active_claims", "declared_total"))


def update_register_by_crawl(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Apply every crawl that the register in `target` lacks, in order, and return the report on all of them."""
    register = Register(spark, target or storage.new_work_dir(spark, "register"))
    pages = parsed(spark, tables_dir)
    for capture_id in crawls_of(pages):
        register.apply_crawl(pages, capture_id)
    return register.report.read()


def current_claims(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge every crawl that the current-claims table in `target` lacks, in order, and return its newest state."""
    table = storage.StoredTable(spark, target or storage.new_work_dir(spark, "current_claims"), history.STATE_SCHEMA)
    pages = parsed(spark, tables_dir)
    for capture_id in crawls_of(pages):
        if part_name(capture_id) not in table.parts():
            own = pages.where(F.col("capture_id") == capture_id)
            ends = extract.detect_last_page(own).where("reached_end")
            merge_claims(table, ingest.ledger_rows(own, number=False), ends, capture_id)
    return table.last().select(*history.STATE_COLUMNS)
