"""Scoring minimizes the number of feed shuffles and the columns they carry."""

from tallyvane.plans import evaluation
from tallyvane.plans import recommender_sql as sql
from tests.support import TINY_DIR, assert_matches_sql, get_executed_plan


def test_only_posts_join_requires_shuffle(spark, like_a_cluster):
    plan = get_executed_plan(evaluation.score_views(spark, TINY_DIR))
    assert (
        plan.count("Exchange hashpartitioning(post_id")
        == plan.count("Exchange hash")
        == 2
    )


def test_scores_match_sql_when_users_exceed_broadcast_limit(
    spark, odd_dir, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(evaluation, "MAX_BROADCAST_USER_BYTES", 0)
    assert_matches_sql(
        evaluation.score_views(spark, odd_dir), sql.SCORED_VIEWS, odd_dir
    )
