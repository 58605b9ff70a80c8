"""Tests that feed jobs keep task sizes and shuffle counts bounded."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from tallyvane.plans import feed, training_data
from tallyvane.plans import recommender_sql as sql
from tests.support import get_executed_plan


def test_history_features_shuffle_once_by_post_and_once_by_user(
    spark, odd_dir, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    training_data.build_view_history_features(spark, odd_dir)
    assert plans[-1].count("Window [") == 4 and plans[-1].count("Exchange hash") == 2
