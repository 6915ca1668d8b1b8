"""Mixing sources to target weights down a tree of domains, languages and sources.

A token budget is handed down the tree by weight. A node that can't use its part
(it has too few tokens, even repeated) leaves the rest to its siblings; only when
all of them are full does it go back to the level above. Each leaf then fills its
part from seeded orders of its documents: whole epochs first, then a prefix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.storage import materialize

LEVELS = ("domain", "lang", "source")
NO_VALUE = "\u0000none"  # a node of its own for rows without a value
BUCKET_ROWS = 2_000  # rows of a leaf that are put in order together


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def node_weight(level: str, weights: Mapping[str, Mapping[str, float]], siblings, keep_unlisted: bool = False) -> Column:
    """A node's weight among its siblings.

    Listed nodes get their weight; the share that the listed siblings leave of 1
    goes to the others in proportion to their tokens. Where a level's weights sum to
    1 and `keep_unlisted` is set, the others keep their share of the tokens and the
    listed weights are scaled to the rest.
    """
    listed = weights.get(level, {})
    own = F.lit(None).cast("double")
    for value, weight in sorted(listed.items()):
        own = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(own)
    total = F.coalesce(F.sum(own).over(siblings), F.lit(0.0))
    others = F.coalesce(F.sum(F.when(own.isNull(), F.col("tokens"))).over(siblings), F.lit(0))
    if keep_unlisted and sum(listed.values()) > 1 - 1e-9:
        every = F.sum("tokens").over(siblings)
        scaled = F.try_divide(own * (every - others), total * every)
        return F.when(own.isNull(), F.try_divide(F.col("tokens"), every)).otherwise(scaled)
    left = F.greatest(F.lit(1.0) - total, F.lit(0.0))
    return F.coalesce(own, F.try_divide(left * F.col("tokens"), others))


def fill(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's `budget` over its nodes: min(capacity, rate * weight), one rate a parent.

    In order of capacity / weight the first nodes fill up, and the rate is the
    largest that the nodes from any place on would get, so one pass is enough.
    """
    ordered = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onward = ordered.rowsBetween(0, Window.unboundedFollowing)
    unused = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    return (
        nodes.filter((F.col("weight") > 0) & (F.col("capacity") > 0))
        .withColumn("rate", unused / F.sum("weight").over(onward))
        .withColumn("rate", F.max("rate").over(Window.partitionBy(*parent)))
        .withColumn("budget", F.least("capacity", F.col("rate") * F.col("weight")))
        .drop("rate")
    )


def leaf_budgets(
    leaves: DataFrame,
    weights: Mapping[str, Mapping[str, float]],
    levels: Sequence[str],
    max_epochs: int | None,
    budget: float | None,
    budget_share: float,
    keep_unlisted: bool = False,
) -> DataFrame:
    """Each leaf's `budget` in tokens; `leaves` has the levels, `tokens` and `n_rows`."""
    nodes = leaves.agg(F.sum("tokens").alias("all_tokens")).select(
        F.lit("all").alias("root"),
        (F.lit(float(budget)) if budget is not None else F.col("all_tokens") * F.lit(float(budget_share))).alias("budget"),
    )
    if max_epochs is None:  # any node with words can take all of its parent's budget
        capacity = F.when(F.col("tokens") > 0, F.col("budget")).otherwise(0.0)
    else:
        capacity = F.col("tokens") * F.lit(float(max_epochs))
    path = ["root"]
    for level in levels:
        sums = leaves.withColumn("root", F.lit("all")).groupBy(*path, level).agg(F.sum("tokens").alias("tokens"))
        siblings = Window.partitionBy(*path)
        nodes = fill(
            sums.join(nodes, path)
            .withColumn("capacity", capacity)
            .withColumn("weight", node_weight(level, weights, siblings, keep_unlisted))
            .withColumn("node", F.col(level)),
            path,
        ).select(*path, level, "budget")
        path = [*path, level]
    return leaves.join(nodes.drop("root"), list(levels))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, Mapping[str, float]],
    levels: Sequence[str] = LEVELS,
    budget: float | None = None,
    budget_share: float = 1.0,
    max_epochs: int | None = 4,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    epoch: str | None = "epoch",
    keep_unlisted: bool = False,
) -> DataFrame:
    """The documents of the mix: the input's columns and `epoch` (from 0), one row a use.

    `weights` maps a level to its nodes' weights. The budget is `budget` tokens
    or `budget_share` of the input's. A document enters a leaf's last, partial
    epoch when its middle lies within the rest of the leaf's budget, so a leaf
    misses its budget by half a document at most. A level that the table lacks is
    one node; rows with a null level form a node of their own. Nodes that `weights`
    doesn't list share what the listed ones leave of 1. If that is nothing they are
    left out, unless `keep_unlisted` is set: then they keep their share of the tokens
    and the listed weights are scaled to the rest. `max_epochs=None` repeats documents
    as often as the weights need, so that they are met whatever the input's shares;
    the mix is no larger for it. Documents without words cost nothing and come with each whole epoch of their leaf; leaves
    without any words are left out. `epoch=None` leaves that column out.
    """
    names = [f"__{x}" for x in levels]
    node = [
        (F.coalesce(F.col(x).cast("string"), F.lit(NO_VALUE)) if x in docs.columns else F.lit("all")).alias(n)
        for x, n in zip(levels, names)
    ]
    # place in the seeded order: a uniform number from the key
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key).cast("string")), 11) * F.lit(2.0**-53)
    rows = docs.select("*", *node, word_count(F.col(text)).alias("__tokens"), place.alias("__place"))

    leaves = materialize(
        rows.groupBy(*names).agg(F.sum("__tokens").alias("tokens"), F.count(F.lit(1)).alias("n_rows")), "mix-leaves"
    )
    wanted = leaf_budgets(
        leaves, {f"__{k}": v for k, v in weights.items()}, names, max_epochs, budget, budget_share, keep_unlisted
    )
    plan = materialize(
        wanted.select(
            *names,
            F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("__whole"),
            (F.col("budget") % F.col("tokens")).alias("__rest"),
            F.ceil(F.col("n_rows") / BUCKET_ROWS).alias("__buckets"),
        ),
        "mix-plan",
    )

    bucket = F.floor(F.col("__place") * F.col("__buckets"))
    upto = Window.partitionBy(*names).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # the bucket in which each leaf's partial epoch ends
    ends = (
        rows.select(*names, "__place", "__tokens")
        .join(plan, names)
        .groupBy(*names, "__whole", "__rest", "__buckets", bucket.alias("__bucket"))
        .agg(F.sum("__tokens").alias("__sum"))
        .withColumn("__upto", F.sum("__sum").over(upto))
        .filter(F.col("__upto") >= F.col("__rest"))
        .groupBy(*names, "__whole", "__rest", "__buckets")
        .agg(F.min(F.struct("__bucket", (F.col("__upto") - F.col("__sum")).alias("before"))).alias("__end"))
    )
    placed = rows.join(materialize(ends, "mix-ends"), names).withColumn("__bucket", bucket)

    whole = F.col("__whole") + F.when(F.col("__bucket") < F.col("__end.__bucket"), 1).otherwise(0)
    sure = placed.filter(whole > 0).select(
        *docs.columns, F.explode(F.sequence(F.lit(0), whole.cast("int") - 1)).alias("__epoch")
    )
    inside = Window.partitionBy(*names).orderBy("__place", key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        placed.filter(F.col("__bucket") == F.col("__end.__bucket"))
        .withColumn("__middle", F.sum("__tokens").over(inside) - F.col("__tokens") / 2 + F.col("__end.before"))
        .filter((F.col("__middle") < F.col("__rest")) & (F.col("__tokens") > 0))
        .select(*docs.columns, F.col("__whole").cast("int").alias("__epoch"))
    )
    mixed = sure.unionByName(last)
    if epoch is None:
        return mixed.select(*docs.columns)
    return mixed.select(*[c for c in docs.columns if c != epoch], F.col("__epoch").alias(epoch))
