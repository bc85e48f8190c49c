"""Cutting hot groups into ordered slices."""

from __future__ import annotations

from partweave.operators import skew


def test_hot_group_is_cut_in_order_and_cool_groups_stay_whole(spark):
    # made up for the test: one hot group "h" with 40 items, one cool group "c"
    rows = [("h", f"p{i:02d}", 10) for i in range(40)] + [("h", "p05", 10)] + [("c", "x", 5), ("c", "y", 5)]
    df = spark.createDataFrame(rows, "g string, o string, w long")
    bounds = skew.plan_slices(df, "g", "o", "w", slice_weight=100)
    cut = skew.assign_slices(df, bounds, "g", "o").collect()
    assert len(cut) == len(rows)                       # every row matched exactly once
    hot = [r for r in cut if r["g"] == "h"]
    assert {r["whole"] for r in hot} == {False} and {r["whole"] for r in cut if r["g"] == "c"} == {True}
    by_value = {}
    for r in hot:
        by_value.setdefault(r["o"], set()).add(r["slice"])
    assert all(len(s) == 1 for s in by_value.values())  # equal order values share a slice
    ordered = [next(iter(by_value[o])) for o in sorted(by_value)]
    assert ordered == sorted(ordered) and len(set(ordered)) > 1  # slices follow the order, and there are several


def test_light_groups_take_the_same_path_as_one_slice(spark):
    df = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "g string, o string, w long")
    bounds = skew.plan_slices(df, "g", "o", "w", slice_weight=10)
    assert bounds.count() == 0
    assert {(r["slice"], r["whole"]) for r in skew.assign_slices(df, bounds, "g", "o").collect()} == {(0, True)}


def test_texts_with_a_long_shared_opening_are_cut_behind_it(spark):
    # made-up texts: 40 different ones share their first 3,000 bytes, 30 are equal, one is short
    texts = ["h" * 3000 + f"{i:02d}" for i in range(40)] + ["same"] * 30 + ["h"]
    df = spark.createDataFrame([("g", t.encode(), 10) for t in texts], "g string, body binary, w long")
    bounds = skew.plan_text_slices(df, "g", "body", "w", slice_weight=100)
    cut = skew.assign_slices(df, bounds, "g", "body").collect()
    assert len(cut) == len(texts)
    slices = {}
    for r in cut:
        slices.setdefault(r["slice"], []).append(bytes(r["body"]))
    assert max(len(set(s)) for s in slices.values()) <= 11 and len(slices) >= 5
    joined = [t for s in sorted(slices) for t in sorted(slices[s])]
    assert joined == sorted(t.encode() for t in texts)
