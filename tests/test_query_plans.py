"""Tests for the physical plan properties that the jobs rely on to scale."""

import pyarrow.parquet as pq
import pytest

from tallyvane.plans import (
    colocated_feed,
    epidemic,
    evaluation,
    feed,
    property_sales,
    tfidf,
    training_data,
)
from tests.odd_tables import CASE_REPORTS, parse_ts
from tests.support import TINY_DIR, to_arrow_table, get_executed_plan, write_tables


@pytest.fixture
def small_skew_threshold(spark, like_a_cluster):
    conf_keys = [
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    for key in conf_keys:
        spark.conf.set(key, "1k")
    yield
    for key in conf_keys:
        spark.conf.unset(key)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_executed_plan(feed.liked_pairs(spark, TINY_DIR))
    assert "EqualTo(action,like)" in plan
    assert "ReadSchema: struct<user_id:bigint,post_id:bigint,action:string>" in plan


def test_lemmatization_uses_single_shuffle(spark):
    assert (
        get_executed_plan(tfidf.lemmatize_posts(spark, TINY_DIR)).count("Exchange hash")
        == 1
    )


def test_top_k_limit_is_applied_before_shuffle(spark):
    plan = get_executed_plan(evaluation.hit_rate_at_k(spark, TINY_DIR))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_feature_joins_split_skewed_post_and_user_partitions(
    spark, tmp_path, small_skew_threshold
):
    tables = ["posts", "user_profiles", "word_lemmas", "stop_words"]
    folder = write_tables(
        tmp_path, **{n: pq.read_table(f"{TINY_DIR}/{n}.parquet") for n in tables}
    )
    for day in range(1, 9):
        views = [
            (parse_ts(f"2021-11-0{day} 00:00:00.{i:04}"), 3, 7, "view", 0)
            for i in range(2_000)
        ]
        pq.write_to_dataset(
            to_arrow_table("feed_events", views), f"{folder}/feed_events.parquet"
        )
    assert (
        get_executed_plan(training_data.training_set(spark, folder)).count(
            "Join(skew=true)"
        )
        == 2
    )


def test_bucketed_feed_join_avoids_shuffle_and_isolates_skewed_user(
    spark, odd_dir, tmp_path, like_a_cluster
):
    events = [
        (parse_ts("2021-11-01"), user if user % 3 else 5, 7, "view", 0)
        for user in range(900)
    ]
    folder = write_tables(tmp_path, like=odd_dir, feed_events=events)
    for _ in range(2):
        views = colocated_feed.publish_colocated_feed(
            spark, folder, str(tmp_path), "by_user", 4
        )
    plan = get_executed_plan(views)
    assert (
        "SortMergeJoin" in plan
        and "Exchange hash" not in plan
        and "Bucketed: true" in plan
    )
    assert views.count() == 900 and views.filter("age = 50").count() == 301
    assert spark.table("by_user.busy_feed_events").count() == 301
    assert len(spark.table("by_user.feed_events").inputFiles()) == 4

    counts = colocated_feed.join_colocated(
        spark, "by_user", lambda df: df.groupBy("user_id").count()
    )
    assert get_executed_plan(counts).count("Exchange hash") == 1


def test_views_are_scored_without_python_udfs(spark):
    plan = get_executed_plan(evaluation.score_views(spark, TINY_DIR))
    assert "Python" not in plan and plan.count("FileScan") == 3


def test_coverage_view_limits_scans_and_uses_skew_join(
    spark, tmp_path, small_skew_threshold
):
    folder = write_tables(tmp_path, case_reports=CASE_REPORTS)
    for file_index in range(8):
        reports = [
            ("Canada", parse_ts("2020-03-03"), str(file_index * i))
            for i in range(2_000)
        ]
        table = to_arrow_table("vaccination_reports", reports)
        pq.write_to_dataset(table, f"{folder}/vaccination_reports.parquet")
    plan = get_executed_plan(epidemic.vaccination_coverage_view(spark, folder))
    assert plan.count("Join(skew=true)") == 1 and plan.count("FileScan") == 3


def test_duplicate_numbering_does_not_rescan_input(spark, monkeypatch):
    original_number_duplicates = property_sales.number_duplicates
    input_plans = []

    def capture_input_plan(sales):
        input_plans.append(get_executed_plan(sales))
        return original_number_duplicates(sales)

    monkeypatch.setattr(property_sales, "number_duplicates", capture_input_plan)
    property_sales.clean_property_sales(spark, TINY_DIR)
    assert [plan.count("FileScan") for plan in input_plans] == [0]
