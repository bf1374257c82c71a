"""Chunked prefix scans against a direct loop, for any chunk width."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taskspark.plans.scan import LAST, MAX, SUM, Chunking, plan_chunks, plan_keys, prefix_scan, split_busy

rows_st = st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-50, 50))),
                   min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows_st, st.integers(1, 12))
def test_scans_match_loop(spark, data, width):
    recs = [(i * 3, k, v) for i, (k, v) in enumerate(data)]
    df = spark.createDataFrame(recs, "seq bigint, k int, v int")
    for kind in (LAST, MAX, SUM):
        got = {r["seq"]: r["out"] for r in prefix_scan(df, ["k"], "seq", {"out": F.col("v")}, kind,
                                                          Chunking(tuple(range(width, 120, width)))).collect()}
        for seq, k, _ in recs:
            earlier = [v for s, kk, v in recs if kk == k and s < seq and v is not None]
            if kind == LAST:
                want = earlier[-1] if earlier else None
            elif kind == MAX:
                want = max(earlier) if earlier else None
            else:
                want = sum(earlier)
            assert got[seq] == want, (kind, seq)


def test_stray_value_leaves_chunks_even(spark):
    df = spark.range(10_000).selectExpr("if(id = 0, 4000000000000000, id) seq")
    chunks = plan_chunks(df, "seq", min_chunks=8)
    sizes = [r["count"] for r in df.groupBy(chunks.chunk(F.col("seq"))).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2_000


def test_only_busy_keys_are_cut(spark):
    df = spark.range(12_000).selectExpr("if(id % 2 = 0, 0, id) k", "id seq")
    plan = plan_keys(df, "k", "seq", busy_rows=1_000)
    assert plan.busy == (0,) and plan.rows == 12_000
    sizes = [r["count"] for r in df.where("k = 0").groupBy(plan.chunk(F.col("seq"))).count().collect()]
    assert max(sizes) < 2_000
    counted = split_busy(df, "k", plan, lambda rows, chunks: prefix_scan(rows, ["k"], "seq", {"n": F.lit(1)}, SUM, chunks))
    assert {r["seq"]: r["n"] for r in counted.collect()} == {i: 0 if i % 2 else i // 2 for i in range(12_000)}
