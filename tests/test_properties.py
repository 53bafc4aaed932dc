"""Properties that hold for any flight table, checked on generated small tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.operators import aggregates, layout, topk
from tests.helpers import flights_from, rows_of

# Generated rows use few values so that groups repeat, plus the odd ones:
# NULL, case and trailing-space variants, numeric codes, negative delays.
codes = st.sampled_from([None, "AA", "aa", "AA ", "DL", "12345"])
airports = st.sampled_from([None, "JFK", "LAX", "jfk", "10397", "É"])
row = st.fixed_dictionaries(
    {
        "AIRLINE": codes,
        "DAY_OF_WEEK": st.sampled_from([None, 1, 2, 7, 9]),
        "ORIGIN_AIRPORT": airports,
        "DESTINATION_AIRPORT": airports,
        "DEPARTURE_DELAY": st.one_of(st.none(), st.integers(-60, 600)),
    }
)
tables = st.lists(row, min_size=0, max_size=40)
common = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@common
@given(rows=tables)
def test_grouped_counts_sum_to_row_count(spark, rows):
    df = flights_from(spark, rows)
    total = aggregates.row_count(df).collect()[0][0]
    assert total == len(rows)
    for report in (aggregates.airline_counts, aggregates.day_counts, aggregates.route_counts):
        assert (report(df).agg(F.sum("flight_count")).collect()[0][0] or 0) == total


@common
@given(rows=tables)
def test_airline_stats_is_counts_joined_to_means(spark, rows):
    df = flights_from(spark, rows)
    counts, means = aggregates.airline_counts(df).alias("c"), aggregates.avg_delay(df).alias("m")
    joined = counts.join(means, F.col("c.AIRLINE").eqNullSafe(F.col("m.AIRLINE")), "full").select(
        F.coalesce(F.col("c.AIRLINE"), F.col("m.AIRLINE")).alias("AIRLINE"), "flight_count", "avg_delay"
    )
    assert rows_of(joined) == rows_of(aggregates.airline_stats(df))


@common
@given(rows=tables, k=st.integers(1, 12))
def test_busy_routes_is_a_prefix_of_sorted_routes(spark, rows, k):
    df = flights_from(spark, rows)
    ranked = [tuple(r)[1:] for r in topk.sorted_routes(df, partitions=3).collect()]
    top = [tuple(r) for r in topk.busy_routes(df, k).collect()]
    assert top == ranked[:k]
    assert [r[0] for r in topk.sorted_routes(df, partitions=3).collect()] == list(range(1, len(ranked) + 1))


@common
@given(rows=tables)
def test_layout_and_cache_keep_rows(spark, rows):
    df = flights_from(spark, rows)
    cols = ["AIRLINE", "DAY_OF_WEEK", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DEPARTURE_DELAY"]
    assert rows_of(layout.partition_by_key(df, n=4).select(*cols)) == rows_of(df.select(*cols))
    with layout.cached(df) as kept:
        assert rows_of(kept.select(*cols)) == rows_of(df.select(*cols))
