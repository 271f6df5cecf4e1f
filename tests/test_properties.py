"""Properties on random inputs, checked against brute-force versions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.aggregates import pivot_counts
from quarry.operators.ids import assign_dense_ids
from quarry.plans import tennis

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 4)), min_size=1, max_size=25
)


def sequential_walk(rows):
    """Offer rows one at a time; skip a row whose id or key is already held."""
    ids, keys, accepted = set(), set(), []
    for seq, (i, k) in enumerate(rows):
        if (i is not None and i in ids) or k in keys:
            continue
        accepted.append(seq)
        keys.add(k)
        if i is not None:
            ids.add(i)
    return accepted


@SLOW
@given(keys=st.lists(st.integers(-50, 50), min_size=0, max_size=60, unique=True), parts=st.integers(1, 7), start=st.integers(0, 5))
def test_dense_ids_follow_order_for_any_partitioning(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(parts)
    got = sorted((r.id, r.k) for r in assign_dense_ids(df, ["k"], start=start, partitions=parts).collect())
    assert got == list(enumerate(sorted(keys), start))


def test_head_to_head_is_symmetric_and_pivots_sum_to_rows(spark, sf001):
    labelled = tennis.matches_with_lookups(spark, sf001)
    a, b = tennis.top_rivalry(labelled)
    ab, ba = tennis.h2h_rows(labelled, a, b), tennis.h2h_rows(labelled, b, a)
    assert sorted(map(tuple, ab.collect()), key=str) == sorted(map(tuple, ba.collect()), key=str)
    wins_ab = {r.player: r.wins for r in tennis.h2h_wins(ab, a, b).collect()}
    wins_ba = {r.player: r.wins for r in tennis.h2h_wins(ba, b, a).collect()}
    assert wins_ab == wins_ba and sum(wins_ab.values()) == ab.count()
    pivot = pivot_counts(ab, ["surface"], "winner_name", [a, b], ["wins_a", "wins_b"])
    assert pivot.agg(F.sum(F.col("wins_a") + F.col("wins_b"))).first()[0] == ab.count()
