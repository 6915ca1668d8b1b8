"""Queue progress: entity state, backlogs, resume points and worker reports.

Worker events are delivered at least once and out of order. Every fold here
orders by `seq`, so duplicates and late arrivals change nothing, and every
fold is a partial aggregate (max_by, min_by, count), so an entity with very
many events is combined map-side instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens import layout
from claimlens.operators.numbering import record_numbers

STATUS_COLUMNS = [
    "entity_num",
    "status",
    "worker_id",
    "started_at",
    "finished_at",
    "last_page",
    "rows_extracted",
    "validated",
    "validation_holder",
]


def _latest(value: Column, sets: Column) -> Column:
    """Value written by the highest-seq event that sets this field (NULL if none)."""
    return F.max_by(value, F.when(sets, F.col("seq")))


def status_aggregates() -> list[Column]:
    ev = F.col("event")
    status_value = (
        F.when(ev == "claimed", F.lit(layout.STATUS_PROCESSING))
        .when(ev == "finished", F.lit(layout.STATUS_DONE))
        .when(ev == "failed", F.lit(layout.STATUS_FAILED))
    )
    holder_sets = ev.isin("validation_claimed", "validated", "validation_released")
    return [
        _latest(status_value, status_value.isNotNull()).alias("status"),
        _latest(F.col("worker_id"), ev == "claimed").alias("worker_id"),
        _latest(F.col("ts"), ev == "claimed").alias("started_at"),
        _latest(F.col("ts"), ev == "finished").alias("finished_at"),
        _latest(F.col("page_no"), ev == "page_saved").alias("last_page"),
        _latest(F.col("rows_extracted"), ev == "finished").alias("rows_extracted"),
        _latest(F.lit(True), ev == "validated").alias("validated"),
        _latest(F.when(ev == "validation_claimed", F.col("worker_id")), holder_sets).alias("validation_holder"),
        F.max("seq").alias("last_seq"),
    ]


def finish_status(folded: DataFrame) -> DataFrame:
    return folded.select(
        "entity_num",
        F.coalesce("status", F.lit(layout.STATUS_PENDING)).alias("status"),
        *STATUS_COLUMNS[2:],
    )


def entity_status(control: DataFrame | None, events: DataFrame) -> DataFrame:
    """Current state per entity, each field from its latest write by seq.

    Entities known only to the control table are stacked in as events that set
    nothing, so one aggregation covers both sources without a join.
    """
    ev = events.select("entity_num", "seq", "ts", "event", "worker_id", "page_no", "rows_extracted")
    if control is not None:
        ev = ev.unionByName(
            control.select(
                "entity_num",
                F.lit(None).cast("bigint").alias("seq"),
                F.lit(None).cast("timestamp").alias("ts"),
                F.lit(None).cast("string").alias("event"),
                F.lit(None).cast("string").alias("worker_id"),
                F.lit(None).cast("int").alias("page_no"),
                F.lit(None).cast("bigint").alias("rows_extracted"),
            )
        )
    return finish_status(ev.groupBy("entity_num").agg(*status_aggregates()))


def _queue_rank(rows: DataFrame) -> DataFrame:
    """Add queue_rank: 1-based position by id, without a single-task window.

    Ids are unique, so buckets of consecutive ids hold a bounded number of rows;
    the numbering helper sums bucket counts and ranks inside each bucket.
    """
    bucketed = rows.withColumn("_bucket", F.floor(F.col("id") / F.lit(1024)))
    ranks = record_numbers(bucketed.select("id", "_bucket"), [], page="_bucket", pos="id")
    return rows.join(ranks.withColumnRenamed("record_no", "queue_rank"), "id").withColumn(
        "queue_rank", F.col("queue_rank").cast("bigint")
    )


def extraction_backlog(control: DataFrame, n: int | None = None) -> DataFrame:
    pending = control.where(F.col("status") == F.lit(layout.STATUS_PENDING)).select(
        "id",
        "entity_num",
        "principal_debtor",
        (F.coalesce(F.col("last_page"), F.lit(0)) + 1).cast("int").alias("start_page"),
    )
    out = _queue_rank(pending)
    if n is not None:
        out = out.where(F.col("queue_rank") <= n)
    return out.select("id", "entity_num", "principal_debtor", "start_page", "queue_rank")


def validation_backlog(control: DataFrame, n: int | None = None) -> DataFrame:
    todo = control.where(
        ~F.col("validated").eqNullSafe(F.lit(True)) & F.col("validation_worker_id").isNull()
    ).select("id", "entity_num", "principal_debtor", "status")
    out = _queue_rank(todo)
    if n is not None:
        out = out.where(F.col("queue_rank") <= n)
    return out.select("id", "entity_num", "principal_debtor", "status", "queue_rank")


def queue_status_counts(control: DataFrame) -> DataFrame:
    return control.groupBy("status").agg(
        F.count(F.lit(1)).alias("entities"),
        F.coalesce(F.sum("rows_extracted"), F.lit(0)).cast("bigint").alias("rows_extracted"),
        F.count_if(F.col("validated").eqNullSafe(F.lit(True))).alias("validations_done"),
    )


def _resume_columns(page_no: Column, row_pos: Column) -> list[Column]:
    size = F.lit(layout.PAGE_SIZE)
    page = F.when(row_pos.isNotNull(), F.floor((row_pos + 1) / size) + 1).otherwise(page_no)
    row = F.when(row_pos.isNotNull(), F.pmod(row_pos + 1, size)).otherwise(F.lit(0))
    return [page.cast("int").alias("resume_page"), row.cast("int").alias("resume_row")]


def resume_points(ledger: DataFrame) -> DataFrame:
    """Per entity, where extraction resumes: from its row with the highest id."""
    last = ledger.groupBy("entity_num").agg(
        F.max("id").alias("last_id"), F.max_by(F.struct("page_no", "row_pos"), F.col("id")).alias("r")
    )
    return last.where(F.col("r.page_no").isNotNull() | F.col("r.row_pos").isNotNull()).select(
        "entity_num", "last_id", *_resume_columns(F.col("r.page_no"), F.col("r.row_pos"))
    )


def resume_points_global(ledger: DataFrame) -> DataFrame:
    """The single resume point of a sequential run (distributed top-1 by id)."""
    last = ledger.select("entity_num", "id", "page_no", "row_pos").orderBy(F.col("id").desc()).limit(1)
    return last.where(F.col("page_no").isNotNull() | F.col("row_pos").isNotNull()).select(
        "entity_num", F.col("id").alias("last_id"), *_resume_columns(F.col("page_no"), F.col("row_pos"))
    )


def prepare_queue(
    control: DataFrame,
    events: DataFrame,
    catalog: DataFrame,
    short: DataFrame,
    as_of: dt.datetime | None = None,
    idle: dt.timedelta = dt.timedelta(hours=6),
) -> DataFrame:
    """The control table with debtors to extract again set to pending, and why (`reason`).

    `catalog` lists the debtors of the site (entity_num, principal_debtor); those the
    table lacks are `new`. A failed debtor is `failed`; one in work without an event in
    the last `idle` before `as_of` is `stalled`; a finished one that `short` lists has
    fewer claims than the site declares and is `incomplete`. New and incomplete ones
    start from the first page, so their last page is cleared.
    """
    last = events.groupBy("entity_num").agg(F.max("ts").alias("_last"))
    now = events.agg(F.max("ts").alias("_now")) if as_of is None else events.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("_now"))
    status = F.col("status")
    quiet = F.coalesce(F.col("_last") <= F.col("_now") - F.lit(idle), F.lit(True))
    reason = (
        F.when(F.col("_new"), F.lit("new"))
        .when(status == layout.STATUS_FAILED, F.lit("failed"))
        .when((status == layout.STATUS_PROCESSING) & quiet, F.lit("stalled"))
        .when((status == layout.STATUS_DONE) & F.col("_short"), F.lit("incomplete"))
    )
    missing = catalog.join(control.select("entity_num"), "entity_num", "left_anti").withColumn("_new", F.lit(True))
    rows = (
        control.withColumn("_new", F.lit(False))
        .unionByName(missing, allowMissingColumns=True)
        .join(last, "entity_num", "left")
        .join(short.withColumn("_short", F.lit(True)), "entity_num", "left")
        .join(F.broadcast(now))  # one row
        .withColumn("reason", reason)
    )
    anew = F.coalesce(F.col("reason").isin("new", "incomplete"), F.lit(False))
    return rows.withColumns(
        {
            "status": F.when(F.col("reason").isNotNull(), F.lit(layout.STATUS_PENDING)).otherwise(status),
            "last_page": F.when(~anew, F.col("last_page")),
        }
    ).select(*control.columns, "reason")


def worker_throughput(events: DataFrame) -> DataFrame:
    """Pages saved and entities finished per worker and UTC hour, each event once."""
    from claimlens.functions.text import utc_hour

    ev = events.where(F.col("event").isin("page_saved", "finished"))
    return ev.groupBy("worker_id", utc_hour("ts").alias("hour")).agg(
        F.countDistinct(F.when(F.col("event") == "page_saved", F.col("seq"))).alias("pages_saved"),
        F.countDistinct(F.when(F.col("event") == "finished", F.col("seq"))).alias("entities_finished"),
    )


def stalled_entities(events: DataFrame, as_of: dt.datetime, idle: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    folded = events.groupBy("entity_num").agg(*status_aggregates(), F.max("ts").alias("last_event_at"))
    state = finish_status(folded).join(folded.select("entity_num", "last_event_at"), "entity_num")
    cutoff = F.lit(as_of - idle).cast("timestamp")
    idle_us = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_event_at")
    return state.where(
        (F.col("status") == F.lit(layout.STATUS_PROCESSING)) & (F.col("last_event_at") <= cutoff)
    ).select(
        "entity_num",
        "worker_id",
        "last_page",
        "last_event_at",
        F.floor(idle_us / F.lit(60_000_000)).cast("bigint").alias("idle_minutes"),
    )


def entity_run_durations(events: DataFrame) -> DataFrame:
    """Per extraction run (claim to next claim) of an entity: outcome, duration, pages.

    Claims per entity are few, so each entity's sorted claim list is attached
    to its events and an event's run is the number of claims at or before it.
    No window spans an entity's events.
    """
    ev = events.where(~F.col("event").isin("validation_claimed", "validated", "validation_released")).dropDuplicates(["seq"])
    claims = (
        ev.where(F.col("event") == "claimed")
        .groupBy("entity_num")
        .agg(F.sort_array(F.collect_list(F.struct("seq", "ts", "worker_id"))).alias("claims"))
    )
    tagged = ev.join(claims, "entity_num").select(
        "entity_num",
        "seq",
        "ts",
        "event",
        "page_no",
        F.size(F.filter("claims", lambda c: c["seq"] <= F.col("seq"))).alias("run_no"),
        "claims",
    ).where(F.col("run_no") > 0)
    end = F.col("event").isin("finished", "failed")
    runs = tagged.groupBy("entity_num", "run_no").agg(
        F.first(F.get("claims", F.col("run_no") - 1)).alias("claim"),
        F.min_by(F.struct("event", "ts"), F.when(end, F.col("seq"))).alias("end"),
        F.countDistinct(F.when(F.col("event") == "page_saved", F.col("page_no"))).alias("pages"),
    )
    ended = F.col("end.ts")
    return runs.select(
        "entity_num",
        F.col("run_no").cast("int").alias("run_no"),
        F.col("claim.worker_id").alias("worker_id"),
        F.col("claim.ts").alias("started_at"),
        ended.alias("ended_at"),
        ((F.unix_micros(ended) - F.unix_micros("claim.ts")) / F.lit(1e6)).cast("double").alias("seconds"),
        F.col("pages").cast("bigint").alias("pages"),
        F.coalesce(F.col("end.event"), F.lit("open")).alias("outcome"),
    )
