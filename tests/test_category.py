"""The category tree: levels at any depth, broken shapes, and the roll-up law."""

from __future__ import annotations

from shelfprice import schemas
from shelfprice.operators import category
from tests.builders import line, products, sales as sales_df


def _chain_tree(spark, depth):
    # Node i has code "c{i}" and parent code "c{i-1}"; node 0 is the root (made up for the test).
    rows = [(0, "c0", "NULL")] + [(i, f"c{i}", f"c{i - 1}") for i in range(1, depth + 1)]
    return spark.createDataFrame(rows, schemas.CATEGORY)


def test_levels_at_any_depth(spark):
    levels = {r.category_id: r for r in category.tree_levels(_chain_tree(spark, 40)).collect()}
    assert levels[40].depth == 40
    assert levels[40].path == "/".join(f"c{i}" for i in range(41))
    assert levels[0].parent_code is None and levels[0].depth == 0
    assert levels[40].is_leaf and not levels[39].is_leaf


def test_broken_shapes_are_reported(spark):
    rows = [(1, "r", "NULL"), (2, "a", "r"), (3, "b", "a"), (4, "leaf", "b"), (5, "short", "r"),
            (6, "x", "y"), (7, "y", "x"), (8, "lost", "gone"), (9, "dup", "b"), (10, "dup", "b"),
            (11, "elevenchars", "b")]
    cat = spark.createDataFrame(rows, schemas.CATEGORY)
    prod = products(spark, [(1, "p", 2), (2, "q", 4)])
    problems = {(r.category_id, r.problem) for r in category.tree_check(cat, prod).collect()}
    assert (6, "cycle") in problems and (7, "cycle") in problems
    assert (8, "orphan") in problems
    assert (5, "shallow_leaf") in problems
    assert {(9, "duplicate_code"), (10, "duplicate_code")} <= problems
    assert (11, "code_too_long") in problems
    assert (2, "inner_node_products") in problems
    assert not any(cid == 4 for cid, _ in problems)
    levels = {r.category_id: r for r in category.tree_levels(cat).collect()}
    assert levels[6].depth is None and levels[8].path is None and levels[4].depth == 3


def test_all_that_leads_into_a_loop_is_reported(spark):
    """Nodes 0 to 4 form a loop, 5 to 11 a tail into it, 20 its own parent; 30 is a sound root. Made up for the test."""
    rows = [(i, f"c{i}", f"c{(i + 1) % 5}") for i in range(5)] + [(i, f"c{i}", f"c{i - 1}") for i in range(5, 12)]
    cat = spark.createDataFrame(rows + [(20, "c20", "c20"), (30, "c30", "NULL")], schemas.CATEGORY)
    found = category.tree_check(cat, products(spark, [])).where("problem = 'cycle'").collect()
    assert sorted(r.category_id for r in found) == [*range(12), 20]


def test_rollup_sums_children(spark):
    rows = [(1, "r", "NULL"), (2, "a", "r"), (3, "b", "r"), (4, "a1", "a"), (5, "a2", "a"), (6, "b1", "b")]
    cat = spark.createDataFrame(rows, schemas.CATEGORY)
    prod = products(spark, [(1, "p", 4), (2, "q", 5), (3, "s", 6), (4, "t", None), (5, "u", 99)])
    lines = sales_df(spark, [line(1, 0, 10, 1, 2, 1), line(2, 0, 5, 1, 1, 2), line(3, 0, 4, 0.5, 2, 3),
                             line(4, 0, 3, 1, 1, 4), line(5, 0, 3, 1, 1, 5), line(6, 0, None, 1, 1, 1)])
    up = {r.category_id: r for r in category.category_sales_rollup(lines, prod, cat).collect()}
    assert (up[4].n_lines, up[4].sales_amount, up[4].revenue) == (2, 3.0, 20.0)
    assert (up[2].n_lines, up[2].sales_amount, up[2].revenue) == (3, 4.0, 25.0)
    assert (up[1].n_lines, up[1].revenue) == (4, 29.0)
    assert up[1].n_lines == up[2].n_lines + up[3].n_lines
    assert (up[6].n_lines, up[6].depth) == (1, 2)
