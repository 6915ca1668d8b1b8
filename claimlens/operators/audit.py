"""Ledger audit: repeated items, repeated slots and unstable slots.

An *item* is (debtor, claim_no, sei, protocol) after normalization; a *slot* is
(page_no, row_pos). The audit reads the ledger once per grouping family and
aggregates with map-side partial aggregation, so a debtor or item holding a
large share of the rows is combined before any shuffle and never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens import layout
from claimlens.functions.text import blank_to_null, digits_to_bigint, space_trim, utc_iso

ITEM = ["debtor", "claim_no", "sei", "protocol"]
SLOT = ["page_no", "row_pos"]
UNSTABLE_KEY = ["debtor", "claim_no", "page_no", "row_pos"]

SECTION_A = "A_RESUMO"
SECTION_B = "B_TOP_ITENS_REPETIDOS"
SECTION_C = "C_TOP_REPETICAO_MESMO_ALVO"
SECTION_D = "D_XPATH_INSTAVEL"

SUMMARY_COLUMNS = [
    "total_rows",
    "repeated_items",
    "item_excess",
    "same_slot_repeats",
    "slot_excess",
    "unstable_slots",
]

REPORT_COLUMNS = [
    "section",
    "debtor",
    "claim_no",
    "sei_no",
    "protocol",
    "page_no",
    "row_pos",
    "n",
    "details",
    "section_order",
    "sort_value",
]


def normalize_ledger(
    ledger: DataFrame, entity_num: int | None = None, extra: list[str] | None = None
) -> DataFrame:
    """The audit base: trimmed keys, sentinels, numeric rank and amount text.

    Rows whose debtor or claim number is blank after trimming spaces are
    dropped. The optional entity filter is applied first, so it reaches the scan.
    `extra` ledger columns are carried along unchanged.
    """
    if entity_num is not None:
        ledger = ledger.where(F.col("entity_num") == F.lit(entity_num))
    debtor = blank_to_null(space_trim("debtor"))
    claim_no = blank_to_null(space_trim("claim_no"))
    rank_txt = blank_to_null(space_trim("sub_open_rank"))
    return ledger.where(debtor.isNotNull() & claim_no.isNotNull()).select(
        "id",
        "entity_num",
        "created_at",
        debtor.alias("debtor"),
        claim_no.alias("claim_no"),
        F.coalesce(blank_to_null(space_trim("sei_no")), F.lit(layout.NO_SEI)).alias("sei"),
        F.coalesce(blank_to_null(space_trim("protocol")), F.lit(layout.NO_PROTOCOL)).alias(
            "protocol"
        ),
        rank_txt.alias("rank_txt"),
        digits_to_bigint(rank_txt).alias("rank_no"),
        F.coalesce(
            blank_to_null(space_trim("sub_face_value")), blank_to_null(space_trim("face_value"))
        ).alias("amount_text"),
        "page_no",
        "row_pos",
        *(extra or []),
    )


def _slot_counts(base: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per item and slot, with first and last save time."""
    return base.groupBy(*keys, *ITEM, *SLOT).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("created_at").alias("first_saved"),
        F.max("created_at").alias("last_saved"),
    )


def _item_counts(slots: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per item, rolled up from the slot counts."""
    return slots.groupBy(*keys, *ITEM).agg(
        F.sum("n").alias("times_saved"),
        F.countDistinct("page_no").alias("distinct_pages"),
        F.countDistinct("row_pos").alias("distinct_positions"),
        F.min("first_saved").alias("first_saved"),
        F.max("last_saved").alias("last_saved"),
    )


def _unstable(base: DataFrame, keys: list[str]) -> DataFrame:
    return (
        base.groupBy(*keys, *UNSTABLE_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("sei").alias("distinct_sei"),
            F.countDistinct("protocol").alias("distinct_protocol"),
            F.countDistinct("rank_no").alias("distinct_ranks"),
            F.countDistinct("amount_text").alias("distinct_amounts"),
        )
        .where(
            F.greatest("distinct_sei", "distinct_protocol", "distinct_ranks", "distinct_amounts")
            > 1
        )
    )


def audit_repeated_items(base: DataFrame) -> DataFrame:
    """Items saved more than once, with distinct pages and positions and save times."""
    return (
        _item_counts(_slot_counts(base, []), [])
        .where(F.col("times_saved") > 1)
        .select(*ITEM, "times_saved", "distinct_pages", "distinct_positions", "first_saved", "last_saved")
    )


def audit_same_slot_repeats(base: DataFrame) -> DataFrame:
    """Item and slot combinations saved more than once; NULL slots group together."""
    return (
        _slot_counts(base, [])
        .where(F.col("n") > 1)
        .select(*ITEM, *SLOT, F.col("n").alias("times_in_slot"), "first_saved", "last_saved")
    )


def audit_unstable_slots(base: DataFrame) -> DataFrame:
    """Slots of one debtor and claim whose saves disagree on SEI, protocol, rank or amount."""
    return _unstable(base, []).select(
        *UNSTABLE_KEY,
        "rows",
        "distinct_sei",
        "distinct_protocol",
        "distinct_ranks",
        "distinct_amounts",
    )


def _zero(name: str) -> Column:
    return F.lit(0).cast("bigint").alias(name)


def _audit_numbers(
    base: DataFrame,
    keys: list[str],
    slots: DataFrame | None = None,
    unstable: DataFrame | None = None,
) -> DataFrame:
    """The six audit numbers, per `keys` (one global row when keys is empty).

    Three partial results (item level, slot level, unstable slots) are stacked
    and summed, which needs no join and yields a row of zeros for empty input.
    Callers that already hold the slot counts and unstable slots pass them in,
    so the ledger is not aggregated twice.
    """
    slots = _slot_counts(base, keys) if slots is None else slots
    unstable = _unstable(base, keys) if unstable is None else unstable
    items = slots.groupBy(*keys, *ITEM).agg(F.sum("n").alias("times_saved"))
    item_part = items.groupBy(*keys).agg(
        F.sum("times_saved").alias("total_rows"),
        F.count_if(F.col("times_saved") > 1).alias("repeated_items"),
        F.sum(F.col("times_saved") - 1).alias("item_excess"),
        _zero("same_slot_repeats"),
        _zero("slot_excess"),
        _zero("unstable_slots"),
    )
    slot_part = slots.groupBy(*keys).agg(
        _zero("total_rows"),
        _zero("repeated_items"),
        _zero("item_excess"),
        F.count_if(F.col("n") > 1).alias("same_slot_repeats"),
        F.sum(F.col("n") - 1).alias("slot_excess"),
        _zero("unstable_slots"),
    )
    unstable_part = unstable.groupBy(*keys).agg(
        *[_zero(c) for c in SUMMARY_COLUMNS[:5]],
        F.count(F.lit(1)).alias("unstable_slots"),
    )
    stacked = item_part.unionByName(slot_part).unionByName(unstable_part)
    return stacked.groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COLUMNS]
    )


def audit_summary(base: DataFrame) -> DataFrame:
    """Exactly one row with the six audit numbers; zeros for empty input."""
    return _audit_numbers(base, []).select(*SUMMARY_COLUMNS)


def audit_verdict_by_entity(base: DataFrame) -> DataFrame:
    """The six numbers per entity, and `error` exactly when a same-slot repeat exists."""
    return _audit_numbers(base, ["entity_num"]).select(
        "entity_num",
        *SUMMARY_COLUMNS,
        F.when(F.col("same_slot_repeats") > 0, F.lit("error")).otherwise(F.lit("ok")).alias("verdict"),
    )


def _json(*pairs: tuple[str, Column]) -> Column:
    return F.to_json(
        F.struct(*[c.alias(k) for k, c in pairs]), {"ignoreNullFields": "false"}
    )


def _section(
    name: str,
    order: int,
    df: DataFrame,
    *,
    debtor: Column | None,
    claim_no: Column | None,
    sei: Column | None,
    protocol: Column | None,
    page_no: Column | None,
    row_pos: Column | None,
    n: Column | None,
    details: Column,
) -> DataFrame:
    def typed(c: Column | None, t: str) -> Column:
        return (c if c is not None else F.lit(None)).cast(t)

    n_col = typed(n, "bigint")
    return df.select(
        F.lit(name).alias("section"),
        typed(debtor, "string").alias("debtor"),
        typed(claim_no, "string").alias("claim_no"),
        typed(sei, "string").alias("sei_no"),
        typed(protocol, "string").alias("protocol"),
        typed(page_no, "int").alias("page_no"),
        typed(row_pos, "int").alias("row_pos"),
        n_col.alias("n"),
        details.alias("details"),
        F.lit(order).cast("int").alias("section_order"),
        (n_col if n is not None else F.lit(0).cast("bigint")).alias("sort_value"),
    )


def audit_sections(base: DataFrame) -> DataFrame:
    """Summary and the three finding lists stacked as sections A to D."""
    slots = _slot_counts(base, [])
    items = _item_counts(slots, [])
    unstable = _unstable(base, [])
    summary = _audit_numbers(base, [], slots, unstable)

    a = _section(
        SECTION_A,
        1,
        summary,
        debtor=None,
        claim_no=None,
        sei=None,
        protocol=None,
        page_no=None,
        row_pos=None,
        n=None,
        details=_json(
            ("total_linhas", F.col("total_rows")),
            ("itens_logicos_repetidos", F.col("repeated_items")),
            ("excesso_total_por_item_logico", F.col("item_excess")),
            ("repeticoes_no_mesmo_alvo", F.col("same_slot_repeats")),
            ("excesso_total_no_mesmo_alvo", F.col("slot_excess")),
            ("xpaths_instaveis", F.col("unstable_slots")),
        ),
    )
    b = _section(
        SECTION_B,
        2,
        items.where(F.col("times_saved") > 1),
        debtor=F.col("debtor"),
        claim_no=F.col("claim_no"),
        sei=F.col("sei"),
        protocol=F.col("protocol"),
        page_no=None,
        row_pos=None,
        n=F.col("times_saved"),
        details=_json(
            ("paginas_distintas", F.col("distinct_pages")),
            ("xpaths_distintos", F.col("distinct_positions")),
            ("criado_em_min", utc_iso("first_saved")),
            ("criado_em_max", utc_iso("last_saved")),
        ),
    )
    c = _section(
        SECTION_C,
        3,
        slots.where(F.col("n") > 1),
        debtor=F.col("debtor"),
        claim_no=F.col("claim_no"),
        sei=F.col("sei"),
        protocol=F.col("protocol"),
        page_no=F.col("page_no"),
        row_pos=F.col("row_pos"),
        n=F.col("n"),
        details=_json(
            ("criado_em_min", utc_iso("first_saved")),
            ("criado_em_max", utc_iso("last_saved")),
        ),
    )
    d = _section(
        SECTION_D,
        4,
        unstable,
        debtor=F.col("debtor"),
        claim_no=F.col("claim_no"),
        sei=None,
        protocol=None,
        page_no=F.col("page_no"),
        row_pos=F.col("row_pos"),
        n=F.col("rows"),
        details=_json(
            ("seis_distintos", F.col("distinct_sei")),
            ("protocolos_distintos", F.col("distinct_protocol")),
            ("ordens_distintas", F.col("distinct_ranks")),
            ("valores_distintos", F.col("distinct_amounts")),
        ),
    )
    return a.unionByName(b).unionByName(c).unionByName(d)


def report_order() -> list[Column]:
    """Report order: section, count descending, then keys ascending, NULLs last."""
    return [
        F.col("section_order").asc_nulls_last(),
        F.col("sort_value").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("debtor", "claim_no", "sei_no", "protocol", "page_no", "row_pos")],
    ]


def ledger_audit_report(sections: DataFrame, limit: int = 400) -> DataFrame:
    """The sorted report cut to one global limit (a large section B can hide C and D)."""
    return sections.orderBy(*report_order()).limit(limit)


def audit_top_findings(sections: DataFrame, k: int = 3) -> DataFrame:
    """First k findings of sections C and D in report order, without the global limit.

    Each section takes a distributed top-k (every partition keeps k rows), so no
    task ever holds a whole section; ranks are then numbered over at most 2k rows.
    """
    from pyspark.sql import Window

    tops = [
        sections.where(F.col("section") == F.lit(s)).orderBy(*report_order()).limit(k)
        for s in (SECTION_C, SECTION_D)
    ]
    top = tops[0].unionByName(tops[1])
    w = Window.partitionBy("section").orderBy(*report_order())
    return top.withColumn("rank_in_section", F.row_number().over(w).cast("int"))
