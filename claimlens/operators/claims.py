"""Claim-level views of the ledger: canonical claims, money, creditors, identities.

A canonical claim is one item (debtor, claim_no, sei, protocol) with the
columns of its highest-id save. It is built with max_by, a partial aggregate,
and carries along the ledger columns later reports need, so no report has to
join back to the ledger by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens import layout, schemas, storage
from claimlens.functions.text import blank_to_null, name_key, parse_amount, space_trim, ustrip
from claimlens.operators.audit import ITEM

CANONICAL_COLUMNS = ["id", "entity_num", "page_no", "row_pos", "rank_no", "amount_text", "created_at"]


def canonical_claims(base: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per item: its latest save (highest id) and how often it was saved."""
    carried = CANONICAL_COLUMNS + (extra or [])
    return base.groupBy(*ITEM).agg(
        F.max_by(F.struct(*carried), F.col("id")).alias("r"), F.count(F.lit(1)).alias("times_saved")
    ).select(*ITEM, *[F.col(f"r.{c}").alias(c) for c in carried], "times_saved")


def due_year_backlog(canonical: DataFrame) -> DataFrame:
    """Per entity, due year and nature: claims, parsed face value total, unparsed count.

    `canonical` must carry the ledger's `due` and `nature` columns.
    """
    amount = parse_amount(F.col("amount_text"))
    return canonical.groupBy(
        "entity_num",
        blank_to_null(space_trim("due")).alias("due"),
        blank_to_null(space_trim("nature")).alias("nature"),
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(amount).cast("decimal(20,2)").alias("amount"),
        F.count_if(amount.isNull()).alias("unparsed"),
    )


def face_value_totals(canonical: DataFrame) -> DataFrame:
    amount = parse_amount(F.col("amount_text"))
    return canonical.groupBy("entity_num").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(amount).cast("decimal(20,2)").alias("total_amount"),
        F.max(amount).cast("decimal(18,2)").alias("max_amount"),
        F.count_if(amount.isNull()).alias("unparsed"),
    )


def beneficiary_index(ledger: DataFrame) -> DataFrame:
    """One row per named beneficiary of each ledger row, with a case- and form-blind key."""
    parts = F.filter(
        F.transform(F.split(F.coalesce("beneficiaries", F.lit("")), r" \| "), lambda p: ustrip(p)),
        lambda p: p != F.lit(""),
    )
    exploded = ledger.select("id", "entity_num", F.posexplode(parts).alias("i", "name"))
    return exploded.select(
        "id",
        (F.col("i") + 1).cast("int").alias("ordinal"),
        "entity_num",
        "name",
        name_key(F.col("name")).alias("name_key"),
    )


def _creditor_claims(canonical: DataFrame) -> DataFrame:
    """Canonical claims with a non-blank creditor and its matching key."""
    creditor = ustrip(F.col("creditor"))
    return canonical.where(creditor.isNotNull() & (creditor != F.lit(""))).select(
        "debtor", creditor.alias("creditor"), name_key(creditor).alias("creditor_key")
    )


def top_creditors(canonical: DataFrame, k: int = 100) -> DataFrame:
    """Creditors holding the most distinct claims across all debtors (distributed top-k)."""
    return (
        _creditor_claims(canonical)
        .groupBy("creditor_key")
        .agg(
            F.min("creditor").alias("any_name"),
            F.count(F.lit(1)).alias("claims"),
            F.countDistinct("debtor").alias("debtors"),
        )
        .orderBy(F.col("claims").desc(), F.col("creditor_key").asc())
        .limit(k)
    )


def approx_top_creditors(canonical: DataFrame, k: int = 100) -> DataFrame:
    """Heavy-hitter creditor keys.

    Counting per key with a map-side partial aggregate already reads the ledger
    once and shuffles only one row per key and partition, and its counts are
    exact, which is inside the required error bound.
    """
    return (
        _creditor_claims(canonical)
        .groupBy("creditor_key")
        .agg(F.count(F.lit(1)).alias("approx_claims"))
        .orderBy(F.col("approx_claims").desc(), F.col("creditor_key").asc())
        .limit(k)
    )


EXACT_BELOW = 2_000


def approx_distinct_items_by_entity(base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct items per entity from a HyperLogLog++ sketch, exact for small entities.

    One pass builds a sketch per entity; entities whose estimate is below
    EXACT_BELOW are recounted exactly from their own rows (a bounded amount of
    data), so small entities are never approximate.
    """
    item = F.struct(*ITEM)
    approx = base.groupBy("entity_num").agg(F.approx_count_distinct(item, rsd).alias("approx_items"))
    small = approx.where(F.col("approx_items") < EXACT_BELOW).select("entity_num")
    exact = (
        base.join(small, "entity_num", "left_semi")
        .select("entity_num", *ITEM)
        .distinct()
        .groupBy("entity_num")
        .agg(F.count(F.lit(1)).alias("exact_items"))
    )
    return approx.join(exact, "entity_num", "left").select(
        "entity_num", F.coalesce("exact_items", "approx_items").cast("bigint").alias("approx_items")
    )


QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_face_value_quantiles(canonical: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of parsed face values per entity.

    percentile_approx keeps a bounded summary per entity; its rank error is at
    most n/accuracy, and with fewer values than `accuracy` it is exact.
    """
    amounts = canonical.select("entity_num", parse_amount(F.col("amount_text")).alias("amount")).where(
        F.col("amount").isNotNull()
    )
    q = F.percentile_approx("amount", list(QUANTILES), accuracy)
    return amounts.groupBy("entity_num").agg(F.count(F.lit(1)).alias("amounts"), q.alias("q")).select(
        "entity_num",
        "amounts",
        *[F.get("q", i).cast("decimal(18,2)").alias(name) for i, name in enumerate(("q25", "q50", "q75", "q90"))],
    )


def claim_identity_components(base: DataFrame) -> DataFrame:
    """Connected components of rows sharing a claim number (per debtor), SEI or protocol.

    Rows of one claim number are one node, named by its smallest id. Among the nodes
    that share a SEI, protocol or id, the smallest stands for the shared value, so
    only nodes that share one with another node, as pairs of ids, take part in the
    rounds that follow. These form a bipartite graph; min-label propagation runs
    over it with joins and partial aggregates until no label changes. Each
    round's labels are checkpointed to the shared folder, so the lineage stays
    short and a lost executor costs only the current round.
    """
    id_key = F.concat(F.lit("i\u0001"), F.col("id"))
    claim_key = F.concat(F.lit("c\u0001"), F.col("debtor"), F.lit("\u0001"), F.col("claim_no"))
    sei_key = F.when(F.col("sei") != F.lit(layout.NO_SEI), F.concat(F.lit("s\u0001"), F.col("sei")))
    prot_key = F.when(F.col("protocol") != F.lit(layout.NO_PROTOCOL), F.concat(F.lit("p\u0001"), F.col("protocol")))
    rows = base.where(F.col("id").isNotNull()).select(
        "id", F.coalesce(claim_key, id_key).alias("claim"), F.array(id_key, sei_key, prot_key).alias("keys")
    )
    nodes = storage.materialize(rows.join(rows.groupBy("claim").agg(F.min("id").alias("node")), "claim").drop("claim"))
    keyed = nodes.select("node", F.explode("keys").alias("shared")).where(F.col("shared").isNotNull()).distinct()
    first = keyed.groupBy("shared").agg(F.min("node").alias("key"))
    pairs = storage.materialize(
        keyed.join(first, "shared").where(F.col("node") != F.col("key")).select(F.col("node").alias("id"), "key").distinct()
    )
    edges = pairs.unionByName(pairs.select(F.col("key").alias("id"), "key").distinct())
    labels = edges.select("id", F.col("id").alias("label")).distinct()
    while True:
        key_label = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("label"))
        new = (
            edges.join(key_label, "key")
            .groupBy("id")
            .agg(F.min("label").alias("candidate"))
            .join(labels, "id", "right")
            .select("id", F.least(F.coalesce("candidate", "label"), F.col("label")).alias("label"), F.col("label").alias("old"))
        )
        new = storage.materialize(new)
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new.select("id", "label")
        if changed == 0:
            break
    found = labels.withColumnRenamed("id", "node")
    labels = nodes.select("id", "node").join(found, "node", "left").select("id", F.coalesce("label", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "id", F.col("label").alias("component_id"), F.col("component_size").cast("bigint")
    )


def cumulative_resave_batches(ledger: DataFrame) -> DataFrame:
    """Saves in which earlier pages were re-inserted under one stamped slot.

    The legacy crawler re-saved every earlier row of a run at each page save
    and stamped all of them with the last row's page and position (often with
    entity number 1). Such a save shows up as one (entity_num, debtor, page_no,
    row_pos) group holding more distinct claims than the stamped page can hold
    up to the stamped position; a mere re-read of a slot holds one or two.
    Reports rows, distinct claims, how many of them the stamped page could
    hold, and the save-time and id span of the group.
    """
    keys = ["entity_num", "debtor", "page_no", "row_pos"]
    claim = blank_to_null(space_trim("claim_no"))
    rows = ledger.select(
        "id", "created_at", "entity_num", space_trim("debtor").alias("debtor"), "page_no", "row_pos", claim.alias("claim")
    )
    capacity = F.pmod(F.col("row_pos"), F.lit(layout.PAGE_SIZE)) + 1
    batches = rows.where(F.col("row_pos").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("claim").alias("distinct_claims"),
        F.min("created_at").alias("first_saved"),
        F.max("created_at").alias("last_saved"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return batches.withColumn("claims_that_fit", capacity.cast("bigint")).where(
        F.col("distinct_claims") > F.col("claims_that_fit")
    )


def _render_length(name: str, dtype) -> Column:
    from pyspark.sql import types as T

    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return F.when(c != F.lit(""), F.length(c))
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit(4))
    if isinstance(dtype, T.TimestampType):
        micros = F.unix_micros(c)
        return F.when(c.isNotNull(), F.when(F.pmod(micros, F.lit(1_000_000)) != 0, F.lit(26)).otherwise(F.lit(19)))
    return F.when(c != F.lit(0), F.length(c.cast("string")))


def column_width_profile(df: DataFrame) -> DataFrame:
    """Per column: longest rendered text (header included) and display width min(len + 2, 50).

    One aggregation computes every column's maximum; the one-row result is
    then unpivoted, so the table is read once.
    """
    fields = df.schema.fields
    agg = df.agg(*[F.max(_render_length(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("m")) for i, f in enumerate(fields)]
    )
    out = agg.select(F.inline(rows))
    max_len = F.greatest(F.length("column_name"), F.coalesce("m", F.lit(0)))
    return out.select(
        "column_name",
        max_len.cast("int").alias("max_length"),
        F.least(max_len + 2, F.lit(50)).cast("int").alias("width"),
    )


def ledger_fill_rates(ledger: DataFrame) -> DataFrame:
    """Per entity and written column: NULL, blank, N/A placeholder and filled counts.

    One grouped aggregation with three counters per column, then an unpivot.
    """
    from pyspark.sql import types as T

    aggs = [F.count(F.lit(1)).alias("rows")]
    names = [n for n, _ in schemas.LEDGER_WRITTEN]
    types = dict(schemas.LEDGER_WRITTEN)
    for i, n in enumerate(names):
        c = F.col(n)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(types[n], T.StringType):
            s = ustrip(c)
            aggs.append(F.count_if(s == F.lit("")).alias(f"b{i}"))
            aggs.append(F.count_if(s == F.lit(layout.PROFILE_PLACEHOLDER)).alias(f"p{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
            aggs.append(F.lit(0).cast("bigint").alias(f"p{i}"))
    per_entity = ledger.groupBy("entity_num").agg(*aggs)
    stacked = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"b{i}").alias("blank_count"),
                F.col(f"p{i}").alias("placeholder_count"),
            )
            for i, n in enumerate(names)
        ]
    )
    return per_entity.select("entity_num", "rows", F.inline(stacked)).select(
        "entity_num",
        "column_name",
        "rows",
        "null_count",
        "blank_count",
        "placeholder_count",
        (F.col("rows") - F.col("null_count") - F.col("blank_count") - F.col("placeholder_count")).alias("filled"),
    )
