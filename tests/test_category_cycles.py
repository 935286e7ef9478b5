"""Category paths and subtree counts when parents are missing or form a cycle."""

from __future__ import annotations

from opsdeck.operators import categories as c

# Made-up tree: 1 > 2 > 3; 4 and 5 and 6 are each other's parents, 7 > 8 hang below 5; 9 is its own parent; 10's parent is not stored.
PARENTS = {1: None, 2: 1, 3: 2, 4: 5, 5: 6, 6: 4, 7: 5, 8: 7, 9: 9, 10: 99}


def _categories(spark):
    return spark.createDataFrame([(i, f"c{i}", p) for i, p in PARENTS.items()],
                                 "category_id long, name string, parent_category_id long")


def test_only_categories_on_a_cycle_are_flagged(spark):
    got = {r.category_id: (r.root_id, r.depth, r.path, r.in_cycle) for r in c.category_paths(_categories(spark)).collect()}
    assert got == {1: (1, 0, "c1", False), 2: (1, 1, "c1 > c2", False), 3: (1, 2, "c1 > c2 > c3", False),
                   10: (10, 0, "c10", False), 7: (None, None, None, False), 8: (None, None, None, False),
                   **{i: (None, None, None, True) for i in (4, 5, 6, 9)}}


def test_subtree_counts_reach_through_cycles(spark):
    links = spark.createDataFrame([(i, i) for i in PARENTS] + [(8, 7), (1, 3)], "product_id long, category_id long")
    products = spark.createDataFrame([(i, i != 8) for i in PARENTS], "product_id long, is_active boolean")

    def below(top):
        """Every category from which following parents meets ``top``."""
        found = set()
        for start in PARENTS:
            at, seen = start, set()
            while at in PARENTS and at not in seen:
                seen.add(at)
                at = PARENTS[at]
            if top in seen:
                found.add(start)
        return found
    pairs = {(i, i) for i in PARENTS} | {(8, 7), (1, 3)}
    want = {}
    for top in PARENTS:
        held = {p for p, cat in pairs if cat in below(top)}
        want[top] = (len({p for p, cat in pairs if cat == top}), len(held), len(held - {8}))
    got = {r.category_id: (r.direct, r.total, r.active_total)
           for r in c.category_tree_rollup(_categories(spark), links, products).collect()}
    assert got == want
