"""Co-member pairs: tiled hot groups give exactly the brute-force pair counts."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from graphweave.operators.pairs import co_member_pairs, group_chunks


def brute_pairs(rows):
    groups = defaultdict(set)
    for g, m in rows:
        if g is not None and m is not None:
            groups[g].add(m)
    counts = defaultdict(int)
    for members in groups.values():
        for x, y in combinations(sorted(members), 2):
            counts[(x, y)] += 1
    return dict(counts)


def run_pairs(spark, rows, **kw):
    df = spark.createDataFrame(rows, "g string, m long")
    out = co_member_pairs(df, "g", "m", "a", "b", "n", **kw).collect()
    result = {(r["a"], r["b"]): r["n"] for r in out}
    assert len(result) == len(out), "a pair appeared twice"
    return result


# A hub group of 40 members, repeats, NULL groups and members, and a
# one-member group that yields no pair.
ODD_ROWS = (
    [("hub", i) for i in range(40)]
    + [("hub", 3), ("hub", 3), ("x", 1), ("x", 2), ("x", 2), ("y", 2), ("y", 39)]
    + [(None, 1), (None, 2), ("z", None), ("solo", 7)]
)


def test_split_hub_matches_brute_force(spark):
    expected = brute_pairs(ODD_ROWS)
    for tile_rows in (1, 3, 7, 1000):
        assert run_pairs(spark, ODD_ROWS, tile_rows=tile_rows) == expected


def test_every_group_is_cut_by_its_size(spark):
    df = spark.createDataFrame([("hub", i) for i in range(40)] + [("x", 1), ("x", 2), ("x", 3)],
                               "_g string, _m long")
    chunks = {r["_g"]: r["_s"] for r in group_chunks(df, tile_rows=2).collect()}
    assert chunks == {"hub": 20, "x": 2}


def test_tiled_plan_has_no_cartesian_product(spark):
    df = spark.createDataFrame(ODD_ROWS, "g string, m long")
    plan = co_member_pairs(df, "g", "m", "a", "b", "n")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                               st.one_of(st.none(), st.integers(0, 12))), max_size=60),
       tile_rows=st.integers(1, 5))
def test_random_groups_match_brute_force(spark, rows, tile_rows):
    assert run_pairs(spark, rows, tile_rows=tile_rows) == brute_pairs(rows)
