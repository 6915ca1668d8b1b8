"""Reports that join the register's sources: crawl coverage, status board and waiting times.

All joins are by debtor or by claim. What is joined to a debtor's claims has one row a
debtor and crawl, so a debtor with many claims only repeats a small row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CRAWL_ENTITY = ["capture_id", "entity_num"]


def crawl_coverage(
    catalog: DataFrame, attempts: DataFrame, captures: DataFrame, closed: DataFrame, last_pages: DataFrame, missing: DataFrame
) -> DataFrame:
    """How far each crawl got with each debtor that is listed, was attempted or has captures.

    The outcome is closed (the site shows no list), cut_short (the last page wasn't
    reached), gaps (pages are missing before it), whole, failed (attempted or captured,
    but no page is usable) or not_tried. `closed`, `last_pages` and `missing` are the
    results of flag_unavailable, detect_last_page and missing_pages.
    """
    tried = attempts.groupBy(*CRAWL_ENTITY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("ended_at").isNull()).alias("unended"),
        F.max("started_at").alias("last_started_at"),
        F.max_by(F.struct("crawler_version"), F.struct("started_at", "attempt_id")).alias("latest"),
    )
    listed = catalog.select("capture_id", F.col("position").alias("entity_num"))
    found = listed.unionByName(attempts.select(*CRAWL_ENTITY)).unionByName(captures.select(*CRAWL_ENTITY)).dropna().distinct()
    captured = captures.select(*CRAWL_ENTITY).distinct().withColumn("captured", F.lit(True))
    gaps = missing.select(*CRAWL_ENTITY).distinct().withColumn("gap", F.lit(True))
    joined = found
    for side in (tried, captured, closed, last_pages, gaps):
        joined = joined.join(side, CRAWL_ENTITY, "left")
    outcome = (
        F.when(F.col("unavailable"), "closed")
        .when(~F.col("reached_end"), "cut_short")
        .when(F.col("reached_end") & (F.col("gap") | (F.col("n_pages") < F.col("last_page_seen"))), "gaps")
        .when(F.col("reached_end"), "whole")
        .when(F.col("attempts").isNotNull() | F.col("captured"), "failed")
        .otherwise("not_tried")
    )
    return joined.select(
        *CRAWL_ENTITY,
        outcome.alias("outcome"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("unended", F.lit(0)).alias("unended"),
        "last_started_at",
        F.col("latest.crawler_version").alias("crawler_version"),
    )


def status_board(control: DataFrame, log: DataFrame, events: DataFrame, agreement: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each debtor's queue state, totals and audit verdict side by side, and which of them disagree.

    `log` names the debtors of the declared-totals log; `events`, `agreement` and
    `verdicts` are the results of entity_status,
    reconcile_totals and audit_verdict_by_entity. The newest control row of a debtor counts.
    """
    stored = control.groupBy("entity_num").agg(F.max_by(F.struct("status", "rows_extracted"), "id").alias("stored"))
    joined = stored.select("entity_num")
    for side in (log, events, agreement):
        joined = joined.unionByName(side.select("entity_num"))
    joined = joined.dropna().distinct()
    sides = (
        stored,
        events.select("entity_num", F.col("status").alias("event_status")),
        agreement.select("entity_num", "declared_total", "distinct_items", "class"),
        verdicts.select("entity_num", "verdict"),
    )
    for side in sides:
        joined = joined.join(side, "entity_num", "left")
    board = joined.select(
        "entity_num",
        F.col("stored.status").alias("stored_status"),
        F.col("stored.rows_extracted").alias("stored_rows"),
        "event_status",
        "declared_total",
        F.coalesce("distinct_items", F.lit(0)).cast("bigint").alias("distinct_items"),
        F.coalesce("class", F.lit("undeclared")).alias("class"),
        "verdict",
    )
    checks = {
        "status": ~F.col("stored_status").eqNullSafe(F.col("event_status")),
        "rows": F.col("stored_rows") != F.col("distinct_items"),
        "total": F.col("class").isin("short", "excess"),
        "audit": F.col("verdict") == "error",
    }
    return board.withColumn("divergences", F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()])))


def waiting_times(claims: DataFrame, snapshots: DataFrame, times: DataFrame) -> DataFrame:
    """Days until each claim's turn, if its debtor's queue goes on moving as it did between the first and last crawl.

    `claims` are the claims still listed, `snapshots` the claims of every crawl, and
    `times` (capture_id, entity_num, at) tells when a crawl read a debtor. The pace is
    the median number of places that claims moved up a day. A queue that stands still
    or grows at the front has no forecast.
    """
    bounds = snapshots.groupBy("entity_num").agg(F.min("capture_id").alias("a"), F.max("capture_id").alias("b"))
    ends = snapshots.join(bounds, "entity_num").where((F.col("a") < F.col("b")) & F.col("capture_id").isin(F.col("a"), F.col("b")))
    moved = (
        ends.groupBy("entity_num", "claim_no")
        .agg((F.min_by("row_pos", "capture_id") - F.max_by("row_pos", "capture_id")).alias("places"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 2)
        .groupBy("entity_num", "places")
        .agg(F.count(F.lit(1)).alias("claims"))
        .groupBy("entity_num")
        .agg(F.percentile("places", F.lit(0.5), F.col("claims")).alias("places"))
    )
    first, last = (times.select("entity_num", F.col("capture_id").alias(x), F.col("at").alias(f"{x}_at")) for x in "ab")
    days = (F.unix_micros("b_at") - F.unix_micros("a_at")) / F.lit(86_400_000_000)
    pace = (
        moved.join(bounds, "entity_num")
        .join(first, ["entity_num", "a"])
        .join(last, ["entity_num", "b"])
        .select("entity_num", F.when(days > 0, F.col("places") / days).alias("places_per_day"))
    )
    read = times.select("entity_num", F.col("capture_id").alias("last_capture_id"), F.col("at").alias("counted_from"))
    place = F.col("row_pos") + 1
    return (
        claims.join(read, ["entity_num", "last_capture_id"], "left")
        .join(pace, "entity_num", "left")
        .select(
            "entity_num",
            "claim_no",
            place.cast("int").alias("place"),
            "counted_from",
            "places_per_day",
            F.when(F.col("places_per_day") > 0, place / F.col("places_per_day")).alias("wait_days"),
        )
    )
