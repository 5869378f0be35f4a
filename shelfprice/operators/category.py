"""The category tree: depth and path of every node, checks, and sales rolled up the tree.

In the stored table ``parent`` holds a node's *own* code and ``child`` the code of
its parent; the root's parent was loaded as the text ``NULL``.

Depths are resolved by pointer jumping: every unresolved node keeps a jump target
and the codes between it and that target; each round either resolves the node
through an already resolved target or doubles its jump. A tree of depth ``d``
needs about ``log2(d) + 1`` rounds of joins whatever its size, and each round's
result is checkpointed so lineage stays short. Nodes whose chain ends at a missing
parent or loops never resolve and keep a null depth and path. A chain that comes back to a node it has passed
is set aside at once, with all that leads into it, so no path grows beyond twice the nodes on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions import measures
from shelfprice.session import materialize

ROOT_MARK = "NULL"
LEAF_DEPTH = 3
CODE_LIMIT = 10


def nodes(category: DataFrame) -> DataFrame:
    """``(category_id, code, parent_code)`` with a root's parent as null."""
    parent_code = F.when(F.col("child").isNull() | (F.col("child") == ROOT_MARK), F.lit(None)
                         ).otherwise(F.col("child"))
    return category.select("category_id", F.col("parent").alias("code"), parent_code.alias("parent_code"))


def _resolve(category: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(resolved, looping)``: resolved nodes with depth, code path and id path; nodes in or into loops."""
    n = nodes(category)
    owners = (n.filter(F.col("code").isNotNull()).groupBy("code")
              .agg(F.min("category_id").alias("target")))
    linked = n.join(owners.withColumnRenamed("code", "parent_code"), "parent_code", "left")
    resolved = materialize(linked.filter(F.col("parent_code").isNull()).select(
        "category_id", F.lit(0).alias("depth"), F.array("code").alias("codes"),
        F.array("category_id").alias("ids")))
    pending = materialize(linked.filter(F.col("parent_code").isNotNull() & F.col("target").isNotNull())
                          .select("category_id", "target", F.lit(1).alias("dist"),
                                  F.array("code").alias("codes"), F.array("category_id").alias("ids")))
    looping = pending.select("category_id").limit(0)
    while not pending.isEmpty():
        astray = pending.join(looping.select(F.col("category_id").alias("target")), "target", "left_semi").select("category_id")
        passed, pending = pending, pending.join(astray, "category_id", "left_anti")
        r = resolved.select(F.col("category_id").alias("target"), F.col("depth").alias("_d"),
                            F.col("codes").alias("_c"), F.col("ids").alias("_i"))
        done = (pending.join(r, "target", "inner")
                .select("category_id", (F.col("_d") + F.col("dist")).alias("depth"),
                        F.concat("_c", "codes").alias("codes"), F.concat("_i", "ids").alias("ids")))
        p = passed.select(F.col("category_id").alias("target"), F.col("target").alias("_t"),
                           F.col("dist").alias("_dist"), F.col("codes").alias("_c"), F.col("ids").alias("_i"))
        jumped = (pending.join(p, "target", "inner")
                  .select("category_id", F.col("_t").alias("target"), (F.col("dist") + F.col("_dist")).alias("dist"),
                          F.concat("_c", "codes").alias("codes"), F.concat("_i", "ids").alias("ids")))
        resolved = materialize(resolved.unionByName(done))
        jumped = materialize(jumped.withColumn("circling", F.array_contains("ids", F.col("target"))))
        looping = materialize(looping.unionByName(astray).unionByName(jumped.where("circling").select("category_id")).distinct())
        pending = jumped.where("not circling").drop("circling")
    return resolved, looping


def tree_levels(category: DataFrame) -> DataFrame:
    """Every node's code, parent code, depth, path from the root (codes joined by ``/``) and leaf flag."""
    return _levels(category, _resolve(category)[0])


def _levels(category: DataFrame, resolved: DataFrame) -> DataFrame:
    n = nodes(category)
    parents = n.filter(F.col("parent_code").isNotNull()).select(F.col("parent_code").alias("code")).distinct()
    leaf = n.join(parents, "code", "left_anti").select("category_id").distinct().withColumn("is_leaf", F.lit(True))
    return (n.join(resolved.select("category_id", "depth", "codes"), "category_id", "left")
            .join(leaf, "category_id", "left")
            .select("category_id", "code", "parent_code", F.col("depth").cast("int"),
                    F.array_join("codes", "/").alias("path"),
                    F.coalesce(F.col("is_leaf"), F.lit(False)).alias("is_leaf")))


def tree_check(category: DataFrame, product: DataFrame) -> DataFrame:
    """Nodes that break the tree's shape, one row per ``(category_id, problem)``."""
    resolved, looping = _resolve(category)
    n = nodes(category)
    levels = _levels(category, resolved)
    dup_codes = n.groupBy("code").agg(F.count("*").alias("_k")).filter(F.col("_k") > 1).select("code")
    duplicate = n.join(dup_codes, "code", "left_semi").select("category_id", F.lit("duplicate_code").alias("problem"))
    held = n.filter(F.col("code").isNotNull()).select(F.col("code").alias("parent_code")).distinct()
    orphan = (n.filter(F.col("parent_code").isNotNull()).join(held, "parent_code", "left_anti")
              .select("category_id", F.lit("orphan").alias("problem")))
    cycle = looping.select("category_id", F.lit("cycle").alias("problem"))
    shallow = (levels.filter(F.col("is_leaf") & F.col("depth").isNotNull() & (F.col("depth") != LEAF_DEPTH))
               .select("category_id", F.lit("shallow_leaf").alias("problem")))
    too_long = (n.filter(F.length("code") > CODE_LIMIT)
                .select("category_id", F.lit("code_too_long").alias("problem")))
    inner_ids = levels.filter(~F.col("is_leaf")).select("category_id")
    used = product.select("category_id").filter(F.col("category_id").isNotNull()).distinct()
    inner = (used.join(inner_ids, "category_id", "inner")
             .select("category_id", F.lit("inner_node_products").alias("problem")))
    return duplicate.unionByName(orphan).unionByName(cycle).unionByName(shallow) \
        .unionByName(too_long).unionByName(inner).distinct()


def category_sales_rollup(lines: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    """Lines, volume and revenue of every node: its own products' lines plus all its descendants'.

    Lines are summed per product id, then per category, before the tree is involved,
    so the explosion over ancestors touches one row per category, not per line.
    """
    per_id = (lines.filter(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count("*").alias("n_lines"), F.sum(measures.exact_volume()).alias("volume"),
                   F.sum(measures.exact_revenue()).alias("revenue")))
    per_cat = (per_id.join(product.select("product_id", "category_id").filter(F.col("category_id").isNotNull()),
                           "product_id", "inner")
               .groupBy("category_id")
               .agg(F.sum("n_lines").alias("n_lines"), F.sum("volume").alias("volume"),
                    F.sum("revenue").alias("revenue")))
    resolved, _ = _resolve(category)
    up = (per_cat.join(resolved.select("category_id", "ids"), "category_id", "inner")
          .select(F.explode("ids").alias("category_id"), "n_lines", "volume", "revenue")
          .groupBy("category_id")
          .agg(F.sum("n_lines").alias("n_lines"), F.sum("volume").alias("volume"),
               F.sum("revenue").alias("revenue")))
    return (resolved.select("category_id", "depth").join(up, "category_id", "left")
            .select("category_id", F.col("depth").cast("int"),
                    F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce(F.col("volume").cast("double"), F.lit(0.0)).alias("sales_amount"),
                    F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue")))
