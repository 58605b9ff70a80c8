from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyvane.llm import whitening as jobs
from tests.llm.support import with_clashing_columns
from tests.support import SMALL_DIR, write_tables

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_vector_df(spark, vectors):
    return spark.createDataFrame(enumerate(vectors), VECTOR_SCHEMA)


def assert_whitening_matches_reference_svd(
    actual: pd.DataFrame, vectors: dict, n_components: int
) -> None:
    quantised = {
        i: np.floor(64 * np.array(v, float)).astype(int) + 1_000_000
        for i, v in vectors.items()
    }
    distinct = np.unique(list(quantised.values()), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    _, singular_values, axes = np.linalg.svd(
        (n * distinct - sums) / n, full_matrices=False
    )
    assert len(actual) == n_components * len(quantised) and (actual.n == n).all()
    assert (actual.identity_error < 1e-8).all()
    for component, rows in actual.groupby("component"):
        scaled_deviations = np.array(
            [n * quantised[vec_id] - sums for vec_id in rows.vec_id]
        )
        expected = (
            scaled_deviations
            / n
            @ axes[component - 1]
            / singular_values[component - 1]
            * np.sqrt(n)
        )
        sign = np.sign(expected @ rows.whitened)
        assert np.allclose(sign * rows.whitened, expected, atol=1e-8)
        assert rows.deviation.tolist() == (scaled_deviations**2).sum(axis=1).tolist()
        variance_ratio = (
            singular_values[component - 1] ** 2 / (singular_values**2).sum()
        )
        assert rows.explained.tolist() == pytest.approx(
            [variance_ratio] * len(rows), rel=1e-8
        )


def test_job_matches_reference_svd(spark, tmp_path):
    vectors = (
        pd.read_parquet(f"{SMALL_DIR}/embeddings.parquet").set_index("vec_id").embedding
    )
    actual = jobs.whiten_quantised_embeddings(
        spark, SMALL_DIR, str(tmp_path)
    ).toPandas()
    assert_whitening_matches_reference_svd(actual, vectors.to_dict(), 16)
    assert len(pd.read_parquet(tmp_path / "whitened_embeddings")) == len(vectors)


def test_job_handles_duplicates_invalid_vectors_and_low_rank(spark, tmp_path):
    valid = [[1.0, 2.0, 5.0, 0.5], [0.0, -1.0, 5.0, 3.0], [4.0, 1.0, 5.0, -2.0]]
    valid += [valid[0]] * 5 + [[1.001, 2.0, 5.0, 0.5]]
    invalid = [None, [], [1.0], [1.0] * 5_000]
    invalid += [
        [value, 0.0, 0.0, 0.0] for value in (None, float("nan"), float("inf"), 3e38)
    ]
    vectors = pa.array(valid + invalid, pa.list_(pa.float32()))
    table = pa.table(
        {"vec_id": range(len(vectors)), "embedding": vectors, "x": vectors}
    )
    input_dir = write_tables(tmp_path, embeddings=table)
    actual = jobs.whiten_quantised_embeddings(spark, input_dir).toPandas()
    assert_whitening_matches_reference_svd(actual, dict(enumerate(valid)), 2)

    for row_count in (0, 1):
        input_dir = write_tables(tmp_path, embeddings=table[:row_count])
        assert jobs.whiten_quantised_embeddings(spark, input_dir).collect() == []


def test_preserves_small_variances_lost_by_covariance_eigendecomposition(spark):
    rng = np.random.default_rng(0)
    scales = np.geomspace(1, 1e-9, 10)
    scores, _ = np.linalg.qr(
        np.column_stack([np.ones(400), rng.normal(size=(400, 10))])
    )
    rotation, _ = np.linalg.qr(rng.normal(size=(10, 10)))
    vectors = scores[:, 1:] * 20 * scales @ rotation
    covariance_eigenvalues = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    assert covariance_eigenvalues != pytest.approx(scales**2, rel=1e-2, abs=0)

    df = make_vector_df(spark, vectors.tolist())
    model = jobs.fit_whitening(df)
    assert model.variances == pytest.approx(scales**2, rel=1e-5, abs=0)
    assert jobs.identity_error(jobs.whiten(df, model), 10) < 1e-5


def test_preserves_precision_with_large_constant_offset(spark):
    values = [2**52 + delta for delta in (0, 1, 1)]
    model = jobs.fit_whitening(
        make_vector_df(spark, [[float(value)] for value in values])
    )
    assert model.variances == pytest.approx([Fraction(2, 9)], rel=1e-14)


def test_handles_tied_variances_invalid_rows_and_column_name_collisions(spark):
    valid = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]] * 2
    invalid = [None, [], [1.0, None], [1.0, 2.0, 3.0], [1e300, 0.0]]
    df = with_clashing_columns(make_vector_df(spark, valid + invalid))
    df = df.withColumn("whitened", df.vec_id)
    model = jobs.fit_whitening(df)
    whitened = jobs.whiten(df, model)
    assert whitened.columns == df.columns and model.count == 8
    actual = [row.whitened for row in whitened.collect()]
    assert actual[8:] == [None] * 5
    assert np.allclose(np.cov(np.transpose(actual[:8]), bias=True), np.eye(2))
    assert jobs.identity_error(whitened, 2) < 1e-12

    for rows in ([], [[3.0, 4.0]] * 3):
        df = make_vector_df(spark, rows)
        whitened = jobs.whiten(df, jobs.fit_whitening(df))
        assert [row.whitened for row in whitened.collect()] == [[]] * len(rows)
