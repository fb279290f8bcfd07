"""Mixing sources to target weights by a tree of budgets.

Documents hang in a tree, for instance domain, language, source.  A token
budget flows from the root to the leaves: each node shares its budget
among its children by weight, and no child gets more than its subtree can
fill.  What a child cannot use goes to its siblings first; only when all
of them are full does it go back up, to the siblings of their parent.  A
leaf fills its budget with whole epochs over its documents and then with the
first documents of one more epoch, in an order drawn from a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.corpus import whole_text, written
from cyclewise.session import broadcast_if_small

# A leaf's documents are summed in 2^SLOT_BITS slices of their seeded order before any are compared one by one.
SLOT_BITS = 12


def estimated_tokens(text: Column) -> Column:
    """One token for every four bytes begun."""
    return F.ceil(F.octet_length(text) / 4).cast("long")


def _branch(names: list[str] | list[Column]) -> Column:
    """One text that tells the branch of the tree apart, missing values included."""
    return F.to_json(F.struct(*names), {"ignoreNullFields": "false"}) if names else F.lit("")


def _share_out(nodes: DataFrame, name: str, weight: Column) -> DataFrame:
    """Split the ``budget`` of each branch ``above`` among its nodes by weight, none above its ``capacity``.

    Nodes are filled in the order in which a rising common level would fill
    them.  A node is full if the level that fills it costs its siblings no
    more than the budget; the rest divide what remains by weight.
    """
    siblings = Window.partitionBy("above")
    by_level = siblings.orderBy("level", name)
    filled = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = by_level.rowsBetween(1, Window.unboundedFollowing)
    return (
        nodes.withColumn("weight", F.greatest(weight.cast("double"), F.lit(1e-9)))
        .withColumn("level", F.col("capacity") / F.col("weight"))
        .withColumn("full", F.sum("capacity").over(filled) + F.col("level") * F.coalesce(F.sum("weight").over(later), F.lit(0.0)) <= F.col("budget"))
        .withColumn("left", F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(siblings))
        .withColumn("open", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings))
        .withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(F.col("left") * F.col("weight") / F.col("open")))
        .drop("weight", "level", "full", "left", "open")
    )


def leaf_budgets(supply: DataFrame, levels: list[str], weights: list[Column], total: Column, max_epochs: int) -> DataFrame:
    """(levels, tokens, budget) for each leaf of ``supply`` (levels, tokens).

    ``weights`` has one expression for each level, over that level's node:
    its name columns and the ``tokens`` below it.  ``total`` is an
    expression over the ``tokens`` of the whole tree.  A leaf can be used
    ``max_epochs`` times at most.
    """
    tree = supply.agg(F.sum("tokens").alias("tokens")).select(F.lit("").alias("above"), total.cast("double").alias("budget"))
    for depth, weight in enumerate(weights):
        own = levels[: depth + 1]
        nodes = (supply.groupBy(*own).agg(F.sum("tokens").alias("tokens"), (F.sum("tokens") * float(max_epochs)).alias("capacity"))
                 .withColumn("above", _branch(levels[:depth])))
        shared = _share_out(nodes.join(tree, "above"), levels[depth], weight)
        tree = shared.select(_branch(own).alias("above"), "budget")
    return shared.select(*levels, "tokens", "budget")


def mix(docs: DataFrame, levels: dict[str, Column], weights: list[Column], total: Column, max_epochs: int, seed: int,
        tokens: Column | None = None) -> DataFrame:
    """``docs`` with ``epoch``: a document appears once for each epoch that uses it, from 1.

    ``levels`` names the tree's levels, root first, with an expression over ``docs`` for each;
    a missing value is a branch of its own.  ``tokens`` measures a document
    (default: its bytes over four).  The last epoch of a leaf ends with the
    document that fills the budget.  Documents in leaves without any token
    are kept once.  Repeated rows are kept or left together.
    """
    docs = docs.drop("epoch")
    branch = _branch([expression.alias(name) for name, expression in levels.items()])
    size = F.coalesce(tokens if tokens is not None else estimated_tokens(whole_text()), F.lit(0)).cast("long")
    slim = written(docs.select("doc_id", *(e.alias(n) for n, e in levels.items()), size.alias("tokens"), branch.alias("leaf")), "measured")

    budgets = leaf_budgets(slim.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), list(levels), weights, total, max_epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1).cast("int")
    leaves = written(budgets.select(_branch(list(levels)).alias("leaf"), whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest")), "leaves")
    small, _ = broadcast_if_small(leaves)

    # The last epoch's documents, first by slices of their order, then one by one in the slice where the budget ends.
    def order(whole: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col(whole) + 1, F.col("doc_id"))

    drawn = (slim.join(small, "leaf").where("rest >= 1")
             .select("leaf", "tokens", "rest", order("whole").alias("order")).withColumn("slot", F.shiftright("order", 64 - SLOT_BITS)))
    before = Window.partitionBy("leaf").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    last_slots = (drawn.groupBy("leaf", "slot").agg(F.sum("tokens").alias("tokens"), F.max("rest").alias("rest"))
                  .withColumn("used", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
                  .where("used < rest AND used + tokens >= rest").select("leaf", "slot", "used"))
    earlier = Window.partitionBy("leaf").orderBy("order").rangeBetween(Window.unboundedPreceding, -1)
    ends = (drawn.join(last_slots, ["leaf", "slot"])
            .withColumn("used", F.col("used") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
            .where("used < rest").groupBy("leaf").agg(F.max("order").alias("end")))
    plan = leaves.join(ends, "leaf", "left").select(F.col("leaf").alias("_leaf"), F.col("whole").alias("_whole"), F.col("end").alias("_end"))
    plan, _ = broadcast_if_small(written(plan, "leaf-plan"))
    copies = F.col("_whole") + F.when(order("_whole") <= F.col("_end"), 1).otherwise(0)
    return (docs.withColumn("_leaf", branch).join(plan, "_leaf").withColumn("epoch", copies).where("epoch > 0")
            .select(*(F.col(f"`{c}`") for c in docs.columns), F.explode(F.sequence(F.lit(1), F.col("epoch"))).alias("epoch")))
