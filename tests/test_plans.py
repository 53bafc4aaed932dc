"""The physical plans have the shape that keeps the reports cheap at scale."""

from __future__ import annotations

from contrail.operators import aggregates, approx, lookup, topk
from contrail.operators.summary import flight_summary
from contrail.plans.jobs import load_flights


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _flights(spark, data_dir):
    return load_flights(spark, f"{data_dir}/sf0.01/flights.parquet", "parquet")


def test_reports_read_only_their_columns_and_combine_before_shuffle(spark, data_dir):
    plan = _plan(aggregates.airline_stats(_flights(spark, data_dir)))
    assert "ReadSchema: struct<AIRLINE:string,DEPARTURE_DELAY:int>" in plan
    assert "partial_count" in plan and "partial_avg" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_summary_is_one_scan_and_one_shuffle(spark, data_dir):
    plan = _plan(flight_summary(_flights(spark, data_dir), ["total", "airline", "day", "route"]))
    assert plan.count("FileScan parquet") == 2  # the final plan and the initial plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Expand" in plan


def test_busy_routes_is_top_k_not_a_full_sort(spark, data_dir):
    plan = _plan(topk.busy_routes(_flights(spark, data_dir)))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_sorted_routes_numbers_one_checkpointed_copy(spark, data_dir):
    """Sizes and positions come from the same copy, so no range exchange is planned again."""
    plan = _plan(topk.sorted_routes(_flights(spark, data_dir)))
    assert "ExistingRDD" in plan and "rangepartitioning" not in plan


def test_lookups_broadcast_only_the_lists(spark, data_dir):
    flights = _flights(spark, data_dir)
    airlines = spark.read.parquet(f"{data_dir}/sf0.01/airlines.parquet")
    plan = _plan(lookup.airline_stats_named(flights, airlines))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_unmatched_codes_reads_flights_once(spark, data_dir):
    lists = [spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("airlines", "airports")]
    final = _plan(lookup.unmatched_codes(_flights(spark, data_dir), *lists)).split("== Initial Plan ==")[0]
    assert final.count("ORIGIN_AIRPORT:string") == 1 and final.count("FileScan parquet") == 3


def test_distinct_routes_reads_flights_once(spark, data_dir):
    plan = _plan(approx.distinct_routes_approx(_flights(spark, data_dir)))
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


def test_aggregate_over_key_partitioned_cache_needs_no_exchange(spark, data_dir):
    from contrail.operators import layout

    laid_out = layout.partition_by_key(_flights(spark, data_dir).select("AIRLINE", "DEPARTURE_DELAY"))
    with layout.cached(laid_out) as kept:
        kept.count()
        plan = _plan(aggregates.airline_stats(kept))
    final = plan.split("== Initial Plan ==")[0]
    assert "InMemoryTableScan" in final
    assert "Exchange" not in final.split("InMemoryTableScan")[0]
