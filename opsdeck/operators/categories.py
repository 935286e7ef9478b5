"""Category tree: paths to the root and subtree rollups.

The walk uses pointer doubling: every category keeps a pointer to an
ancestor and the path segment below it; each round joins the table with
itself on that pointer, so the pointer distance doubles and the number of
rounds is about log2 of the tree depth.  Each round's small state is
checkpointed to cut the lineage.  Categories whose parents form a cycle are
found first, by ids alone; the walk then ends at them as it ends at a root,
so no path grows longer than the tree is deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _cycles(categories: DataFrame) -> DataFrame:
    """``id, cycle`` of the categories on a cycle of parents; ``cycle`` is the smallest id on it.

    A row stays open while its pointer has a parent of its own.  Once pointers
    have jumped at least as many steps as there are open rows, every one of
    them points at a category on a cycle.
    """
    ids = categories.select(F.col("category_id").alias("id"), F.col("parent_category_id").alias("ptr"))
    state = (ids.where(F.col("ptr").isNotNull()).join(ids.select(F.col("id").alias("ptr")), "ptr", "left_semi")
                .select("id", "ptr", F.col("id").alias("cycle")).checkpoint())
    steps = 1
    while (n := state.count()) and steps <= n:
        above = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("_next"), F.col("cycle").alias("_low"))
        state = (state.join(above, "ptr")
                      .select("id", F.col("_next").alias("ptr"), F.least("cycle", "_low").alias("cycle")).checkpoint())
        steps *= 2
    return state.join(state.select(F.col("ptr").alias("id")).distinct(), "id", "left_semi").select("id", "cycle")


def _walk(categories: DataFrame) -> DataFrame:
    """Per category the segment of names and ids from its root (or the cycle above it) down, and that ``root``'s cycle."""
    checkpoint_dir(categories.sparkSession)
    cycles = _cycles(categories).checkpoint()
    known = categories.select(F.col("category_id").alias("parent"), F.lit(True).alias("_ok"))
    state = (categories.select(F.col("category_id").alias("id"), "name", F.col("parent_category_id").alias("parent"))
             .join(known, "parent", "left").join(cycles, "id", "left")
             .select("id", F.when(F.col("_ok") & F.col("cycle").isNull(), F.col("parent")).alias("ptr"),
                     F.array("name").alias("seg"), F.array("id").alias("seg_ids")).checkpoint())
    while not state.where(F.col("ptr").isNotNull()).isEmpty():
        above = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("_next"), F.col("seg").alias("_seg"),
                             F.col("seg_ids").alias("_ids"))
        done = F.col("ptr").isNull()
        state = (state.join(above, "ptr", "left")
                      .select("id", F.col("_next").alias("ptr"),
                              F.when(done, F.col("seg")).otherwise(F.concat("_seg", "seg")).alias("seg"),
                              F.when(done, F.col("seg_ids")).otherwise(F.concat("_ids", "seg_ids")).alias("seg_ids"))
                      .checkpoint())
    return (state.withColumn("root", F.col("seg_ids")[0])
                 .join(cycles.withColumnRenamed("id", "root"), "root", "left").select("id", "root", "cycle", "seg", "seg_ids"))


def category_paths(categories: DataFrame) -> DataFrame:
    """category_id, root_id, depth (0 for a root), path ('A > B > C'), in_cycle.

    A parent that is not stored ends the walk.  Categories on a cycle of
    parents, and those below one, have no root, depth or path; ``in_cycle`` is
    true only for those on it.
    """
    s = _walk(categories)
    rooted = F.col("cycle").isNull()
    return s.select(F.col("id").alias("category_id"),
                    F.when(rooted, F.col("root")).alias("root_id"),
                    F.when(rooted, F.size("seg") - 1).cast("int").alias("depth"),
                    F.when(rooted, F.array_join("seg", " > ")).alias("path"),
                    (~rooted & (F.col("id") == F.col("root"))).alias("in_cycle"))


CATEGORY_PATHS_SQL = """
WITH RECURSIVE walk(category_id, cur, depth, path) AS (
  SELECT category_id, category_id, 0, name FROM shop_categories
  UNION ALL
  SELECT w.category_id, p.category_id, w.depth + 1, p.name || ' > ' || w.path
  FROM walk w JOIN shop_categories c ON c.category_id = w.cur
  JOIN shop_categories p ON p.category_id = c.parent_category_id
  WHERE w.depth < 100)
SELECT category_id, arg_max(cur, depth) AS root_id, CAST(max(depth) AS INT) AS depth,
       arg_max(path, depth) AS path, false AS in_cycle
FROM walk GROUP BY category_id
"""


def category_tree_rollup(categories: DataFrame, links: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct products linked to each category directly, and anywhere in its subtree.

    Categories on one cycle are all below each other, so they share one
    subtree: it is summed once, under the smallest id on the cycle.
    """
    s = _walk(categories)
    above = F.when(F.col("cycle").isNull(), F.col("seg_ids")).otherwise(
        F.concat(F.array("cycle"), F.slice("seg_ids", F.lit(2), F.size("seg_ids"))))
    closure = s.select(F.col("id").alias("category_id"), F.explode(above).alias("ancestor"))
    subtree = F.when(F.col("id") == F.col("root"), F.coalesce("cycle", "id")).otherwise(F.col("id"))
    p = products.select("product_id", F.coalesce("is_active", F.lit(False)).alias("active"))
    l = (links.select("product_id", "category_id").where(F.col("product_id").isNotNull())
              .join(s.select(F.col("id").alias("category_id")), "category_id", "left_semi")
              .join(p, "product_id", "inner").distinct())
    direct = l.groupBy("category_id").agg(F.count(F.lit(1)).alias("direct"))
    sub = (l.join(closure, "category_id").select("ancestor", "product_id", "active").distinct()
            .groupBy(F.col("ancestor").alias("_subtree"))
            .agg(F.count(F.lit(1)).alias("total"), F.count_if("active").alias("active_total")))
    return (s.select(F.col("id").alias("category_id"), subtree.alias("_subtree"))
             .join(direct, "category_id", "left").join(sub, "_subtree", "left")
             .select("category_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["direct", "total", "active_total"]]))


CATEGORY_ROLLUP_SQL = """
WITH RECURSIVE up(category_id, ancestor, depth) AS (
  SELECT category_id, category_id, 0 FROM shop_categories
  UNION ALL
  SELECT u.category_id, p.category_id, u.depth + 1
  FROM up u JOIN shop_categories c ON c.category_id = u.ancestor
  JOIN shop_categories p ON p.category_id = c.parent_category_id
  WHERE u.depth < 100),
links AS (
  SELECT DISTINCT l.category_id, l.product_id, coalesce(p.is_active, false) AS active
  FROM product_categories l JOIN shop_products p ON p.product_id = l.product_id
  JOIN shop_categories c ON c.category_id = l.category_id),
direct AS (SELECT category_id, COUNT(*) AS direct FROM links GROUP BY category_id),
sub AS (
  SELECT ancestor AS category_id, COUNT(*) AS total, COUNT(*) FILTER (WHERE active) AS active_total
  FROM (SELECT DISTINCT u.ancestor, l.product_id, l.active FROM links l JOIN up u ON u.category_id = l.category_id)
  GROUP BY ancestor)
SELECT c.category_id, coalesce(d.direct, 0) AS direct, coalesce(s.total, 0) AS total,
       coalesce(s.active_total, 0) AS active_total
FROM shop_categories c LEFT JOIN direct d USING (category_id) LEFT JOIN sub s USING (category_id)
"""

def approx_order_total_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """n, p25, p50, p75 and p99 of stored totals per status (rank error about 1/accuracy)."""
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    a = (orders.where(F.col("total_amount").isNotNull()).groupBy("status")
               .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return a.select("status", "n", *[F.col("_q")[i].cast("decimal(12,2)").alias(name)
                                     for i, name in enumerate(["p25", "p50", "p75", "p99"])])
