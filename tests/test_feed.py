from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyvane.plans import colocated_feed, feed, training_data
from tallyvane.plans import recommender_sql as sql
from tests.odd_tables import FEED_EVENTS, parse_ts
from tests.support import TINY_DIR, assert_matches_sql, write_tables

EXPECTED = {
    feed.missing_value_profile: sql.MISSING_VALUE_PROFILE,
    feed.feed_profile: sql.FEED_PROFILE,
    feed.liked_pairs: sql.LIKED_PAIRS,
    feed.validate_feed_events: sql.DAILY_EVENT_STATUSES,
    feed.like_label_check: sql.LIKES_WITH_PRECEDING_VIEW,
    feed.user_interaction_features: sql.USER_INTERACTION_FEATURES,
    colocated_feed.publish_colocated_feed: sql.VIEWS_WITH_VIEWER_FEATURES,
    training_data.training_set: sql.TRAINING_SET,
    training_data.build_view_history_features: sql.VIEW_HISTORIES,
    training_data.impute_user_features: sql.IMPUTED_USERS,
    training_data.like_rate_by_feature: sql.LIKE_RATE_BY_FEATURE,
    training_data.encoder_routing: sql.ENCODER_SELECTION,
    training_data.one_hot_encode: sql.ONE_HOT_VIEWS,
    training_data.target_encode: sql.TARGET_ENCODED_VIEWS,
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_sql(spark, job, input_dir):
    assert_matches_sql(job(spark, input_dir), EXPECTED[job], input_dir)


def test_union_of_valid_and_quarantined_rows_matches_input(
    spark, odd_dir, tmp_path, like_a_cluster
):
    events = FEED_EVENTS + FEED_EVENTS[:1] * (2 * feed.COPIES_PER_RUN + 5)
    folder = write_tables(tmp_path / "in", like=odd_dir, feed_events=events)
    feed.validate_feed_events(spark, folder, str(tmp_path))
    valid = spark.read.parquet(f"{tmp_path}/valid_events").withColumn(
        "status", lit("ok")
    )
    quarantined = spark.read.parquet(f"{tmp_path}/quarantined_events")
    assert_matches_sql(valid.unionByName(quarantined), sql.EVENT_STATUSES, folder)


@pytest.mark.parametrize("events_per_period", [1, training_data.EVENTS_PER_PERIOD])
def test_history_features_exclude_same_timestamp_and_future_events(
    spark, odd_dir, tmp_path, events_per_period, monkeypatch
):
    monkeypatch.setattr(training_data, "EVENTS_PER_PERIOD", events_per_period)
    first, boundary, later = (
        parse_ts(f"2021-11-01 {t}") for t in ("09:59:59.999999", "10:00", "10:40")
    )
    events = [
        (first, 0, 1, "view", 0),
        (first, 1, 1, "like", 0),
        (later, 0, 1, "view", 0),
    ]
    events += [(boundary, 0, 1, "view", 1), (boundary, 0, 1, "like", 0)]
    events += [(boundary, 0, 2, "view", 0)]
    future_events = [
        (later, 0, 1, "like", 0),
        (parse_ts("2021-11-01 10:41"), 0, 1, "like", 0),
    ]
    for rows in (events, events + future_events):
        folder = write_tables(tmp_path, like=odd_dir, feed_events=rows)
        actual = training_data.build_view_history_features(spark, folder).collect()
        assert {(row.ts, row.post_id): row[4:] for row in actual} == {
            (first, 1): (0, 0, 0, 0, 0, 0, None),
            (boundary, 1): (1, 0, 1, 1, 1, 0, first),
            (boundary, 2): (1, 0, 0, 0, 1, 0, None),
            (later, 1): (3, 1, 2, 2, 3, 1, boundary),
        }


def test_skewed_hour_is_split_into_equal_sized_periods(spark, monkeypatch):
    monkeypatch.setattr(training_data, "EVENTS_PER_PERIOD", 10)
    times = [parse_ts(f"2021-11-01 10:{minute:02}") for minute in range(60)] + [
        parse_ts("2021-11-01 11:30")
    ]
    events = spark.createDataFrame([(ts,) for ts in times], "ts timestamp_ntz")
    sizes = training_data.with_periods(events).groupBy("period").count().collect()
    assert [size for _, size in sorted(sizes)] == [10] * 6 + [1]


def test_target_encoding_matches_known_values(spark, odd_dir, tmp_path):
    train_ts = parse_ts("2021-11-01")
    test_ts = parse_ts("2021-12-15")
    views = [
        (train_ts, 1, 1),
        (train_ts, 1, 1),
        (train_ts, 1, 0),
        (train_ts, 3, 0),
        (test_ts, 4, 1),
    ]
    events = [(ts, 0, post_id, "view", target) for ts, post_id, target in views]
    folder = write_tables(tmp_path, like=odd_dir, feed_events=events)
    encoded = training_data.target_encode(spark, folder).select(
        "post_id", "topic_encoded"
    )
    assert dict(encoded.collect()) == pytest.approx(
        {1: 0.525744, 3: 0.434946, 4: 0.5}, abs=1e-6
    )


def test_cutoff_controls_train_test_split(spark, odd_dir):
    encoded = training_data.one_hot_encode(
        spark, odd_dir, cutoff="2021-11-04 10:00:00"
    ).collect()
    assert Counter(row.split for row in encoded) == {"train": 3, "test": 8}
    assert {len(row.month_hot) for row in encoded} == {1}


def test_training_set_logs_split_statistics(spark, odd_dir, caplog):
    with caplog.at_level("INFO", "tallyvane"):
        training_data.training_set(spark, odd_dir)
    assert "The train split has 8 views from 2021-10-03 02:30:00" in caplog.text
    assert "The test split has 3 views from 2021-12-15 00:00:00" in caplog.text


def test_one_hot_encoding_falls_back_to_join_for_high_cardinality(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(training_data, "MAX_ONE_HOT_LEVELS", 1)
    assert_matches_sql(
        training_data.one_hot_encode(spark, odd_dir), sql.ONE_HOT_VIEWS, odd_dir
    )


def test_target_encoding_joins_above_broadcast_limit(
    spark, odd_dir, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(training_data, "MAX_BROADCAST_BYTES", 0)
    encoded = training_data.target_encode(spark, odd_dir)
    assert_matches_sql(encoded, sql.TARGET_ENCODED_VIEWS, odd_dir)


@pytest.mark.parametrize(
    "job", [training_data.one_hot_encode, training_data.target_encode]
)
def test_encoders_handle_empty_training_split(spark, job, odd_dir, tmp_path):
    test_events = [event for event in FEED_EVENTS if event[0] >= parse_ts("2021-12-15")]
    folder = write_tables(tmp_path, like=odd_dir, feed_events=test_events)
    assert_matches_sql(job(spark, folder), EXPECTED[job], folder)


@pytest.mark.parametrize("cap", [0, 1_000, 7_000, 10**6])
def test_capped_sample_has_exact_size_and_ignores_row_order(
    spark, cap, tmp_path, like_a_cluster
):
    source_events = pq.read_table(f"{TINY_DIR}/feed_events.parquet").to_pylist()
    events = [tuple(event.values()) for event in source_events] + FEED_EVENTS[
        :1
    ] * 8_000
    views = Counter((*event[:3], event[4]) for event in events if event[3] == "view")

    samples = []
    for name, rows in (("forward", events), ("backward", events[::-1])):
        folder = write_tables(tmp_path / name, feed_events=rows)
        samples.append(
            Counter(training_data.capped_training_views(spark, folder, cap).collect())
        )
    assert samples[0] == samples[1] <= views
    assert samples[0].total() == min(cap, views.total())
