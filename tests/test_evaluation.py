import hashlib
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyvane.functions.columns import assign_experiment_bucket
from tallyvane.plans import evaluation, experiments
from tallyvane.plans import recommender_sql as sql
from tests.odd_tables import parse_ts
from tests.support import (
    SMALL_DIR,
    TINY_DIR,
    assert_matches_sql,
    roc_auc,
    run_sql,
    write_tables,
)

EXPECTED = {
    evaluation.score_views: sql.SCORED_VIEWS,
    evaluation.roc_auc_by_split: sql.ROC_AUC_BY_SPLIT,
    evaluation.classification_report: sql.CLASSIFICATION_REPORT,
    evaluation.hit_rate_at_k: sql.MOST_LIKED_HIT_RATE,
    evaluation.deployed_hit_rate_at_k: sql.DEPLOYED_HIT_RATE,
    evaluation.model_acceptance_gate: sql.ACCEPTANCE_GATE,
    experiments.assign_arms: sql.USER_ARMS,
    experiments.arm_balance: sql.ARM_BALANCE,
    experiments.served_response_hits: sql.RESPONSE_HITS,
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_sql(spark, job, input_dir):
    assert_matches_sql(job(spark, input_dir), EXPECTED[job], input_dir)


def test_large_ensemble_of_scaled_trees_matches_original_scores(
    spark, odd_dir, tmp_path
):
    scaled_trees = run_sql(
        "SELECT ranker_trees.* REPLACE ([leaf / 16 FOR leaf IN leaves] AS leaves) "
        "FROM ranker_trees, range(16)",
        odd_dir,
    )
    folder = write_tables(tmp_path, like=odd_dir, ranker_trees=scaled_trees)
    assert_matches_sql(evaluation.score_views(spark, folder), sql.SCORED_VIEWS, odd_dir)


def test_classification_report_and_acceptance_gate_match_known_values(
    spark, monkeypatch
):
    """Two users liked post 6. The control model ranks it sixth for one and first for the other."""
    rows = [
        (
            parse_ts("2021-12-20"),
            user,
            post,
            int(post == 6),
            0.9 - post / 10 * user,
            post / 10,
        )
        for user in (1, 2)
        for post in range(1, 7)
        if user == 1 or post < 3
    ]
    rows += [
        (parse_ts("2021-12-20"), 2, 6, 1, 0.8, 0.6),
        (parse_ts("2021-11-01"), 3, 1, 1, 0.9, 0.9),
    ]
    schema = """ts timestamp_ntz, user_id long, post_id long, target int,
                control_probability double, test_probability double"""
    monkeypatch.setattr(
        evaluation, "score_views", lambda *_: spark.createDataFrame(rows, schema)
    )

    control, test = sorted(
        evaluation.classification_report(spark, "", [0.45]).collect()
    )
    assert control[2:] == pytest.approx((1, 6, 1, 1, 1 / 7, 1 / 2, 2 / 9))
    assert test[2:] == pytest.approx((2, 1, 0, 6, 2 / 3, 1, 4 / 5))
    gate_results = sorted(evaluation.model_acceptance_gate(spark, "").collect())
    assert gate_results == [("control", 2, 1, 0.5, False), ("test", 2, 2, 1.0, True)]


def test_popularity_baseline_hit_rate_matches_known_values(spark, odd_dir, tmp_path):
    """Posts are ranked 3, 1, 2. User 1 already liked the top two; user 9 has no prior likes."""
    train = [
        (parse_ts("2021-11-01"), user, post, "like", 0)
        for user, post in [(1, 3), (2, 3), (1, 1)]
    ]
    test = [
        (parse_ts("2021-12-20"), user, post, "like", 0)
        for user, post in [(1, 2), (2, 3), (9, 2)]
    ]
    folder = write_tables(tmp_path, like=odd_dir, feed_events=train + test)
    rates = evaluation.hit_rate_at_k(spark, folder, max_k=3).collect()
    assert rates == [(1, 3, 1, 1 / 3), (2, 3, 1, 1 / 3), (3, 3, 2, 2 / 3)]


def test_roc_auc_counts_ties_as_half(spark, like_a_cluster):
    rows = [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (0.9, 0)]
    scored = spark.createDataFrame(rows, "like_probability double, target int")
    assert evaluation.compute_exact_roc_auc(scored, []).first() == (
        2,
        3,
        pytest.approx(3.5 / 6),
    )
    assert evaluation.compute_exact_roc_auc(
        scored.where(scored.target == 0), []
    ).first() == (0, 3, None)


def test_approx_daily_roc_auc_is_within_tolerance(spark):
    scores = run_sql(sql.LABELLED_SCORES, TINY_DIR).to_pandas()
    by_arm_and_day = scores.groupby(["arm", scores.ts.dt.date])
    estimates = evaluation.approx_daily_roc_auc(spark, TINY_DIR).collect()
    assert len(estimates) == by_arm_and_day.ngroups
    for row in estimates:
        group = by_arm_and_day.get_group((row.arm, row.day))
        assert (
            row.positive_count == group.target.sum() == len(group) - row.negative_count
        )
        exact = (
            roc_auc(group.target, group.probability)
            if group.target.nunique() == 2
            else None
        )
        assert row.auc_estimate == pytest.approx(exact, abs=0.005)


def test_approx_reach_is_within_tolerance_and_ignores_duplicates_and_order(
    spark, odd_dir, tmp_path
):
    events = [
        (parse_ts(f"2021-{month}-0{day}"), user, post, "view", 0)
        for post, month, user_count in ((1, 10, 6_000), (1, 11, 1_000), (99, 10, 3))
        for day in (1, 2, 3)
        for user in range(day * user_count, (day + 1) * user_count)
    ]
    reach = []
    for name, rows in (("once", events), ("twice", events[::-1] * 2)):
        folder = write_tables(tmp_path / name, like=odd_dir, feed_events=rows)
        result = evaluation.approx_topic_reach(spark, folder).collect()
        reach.append({(row.topic, row.period): row.viewer_estimate for row in result})

    assert reach[0] == reach[1] and len(result) == 14
    for row in result:
        assert row.viewer_estimate == pytest.approx(row.view_count / 2, rel=0.03)


def test_experiment_buckets_use_full_md5_digest(spark):
    buckets = spark.range(-500, 500).select(
        "id", assign_experiment_bucket(col("id"), "sält")
    )
    for user_id, bucket in buckets.collect():
        assert (
            bucket
            == int.from_bytes(hashlib.md5(f"{user_id}sält".encode()).digest()) % 100
        )


def test_ab_significance_matches_known_values(spark, odd_dir, empty_dir, tmp_path):
    event_ts = parse_ts("2021-11-01 12:00")
    served = [
        (user, event_ts, "control" if user < 200 else "test", 1, 1)
        for user in range(400)
    ]
    likes = [(event_ts, user, 1, "like", 0) for user in range(90, 330)]
    folder = write_tables(tmp_path, served_posts=served, feed_events=likes)
    assert experiments.ab_significance(spark, folder).first() == pytest.approx(
        (200, 110, 200, 130, 0.55, 0.65, 0.1, 2.041241, math.erfc(2.041241 / 2**0.5)),
        abs=1e-6,
    )
    assert experiments.ab_significance(spark, odd_dir).first()[:4] == (2, 1, 1, 1)
    assert (
        experiments.ab_significance(spark, empty_dir).first() == (0,) * 4 + (None,) * 5
    )


def test_bootstrap_interval_matches_user_level_resampling(spark, empty_dir):
    responses = run_sql(sql.RESPONSE_HITS, SMALL_DIR).to_pandas()
    responses = responses[responses.groupby("user_id").arm.transform("nunique") == 1]
    rng = np.random.default_rng(1)
    observed = {}
    resampled = {}
    for arm, rows in responses.groupby("arm"):
        user_stats = (
            (rows.hit_posts > 0).groupby(rows.user_id).agg(["sum", "size"]).to_numpy()
        )
        totals = rng.choice(user_stats, (10_000, len(user_stats))).sum(axis=1)
        observed[arm], resampled[arm] = (rows.hit_posts > 0).mean(), totals[
            :, 0
        ] / totals[:, 1]
    low, high = np.percentile(resampled["test"] - resampled["control"], [2.5, 97.5])

    row = experiments.ab_bootstrap_interval(spark, SMALL_DIR).first()
    assert row[:2] == pytest.approx((observed["control"], observed["test"]))
    assert (row.ci_low, row.ci_high) == pytest.approx(
        (low, high), abs=0.08 * (high - low)
    )
    assert experiments.ab_bootstrap_interval(spark, SMALL_DIR).first() == row
    assert experiments.ab_bootstrap_interval(spark, empty_dir).first() == (None,) * 5
