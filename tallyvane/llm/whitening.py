"""Whiten embeddings: rotate and scale them so that their covariance is the identity.

Forming the covariance matrix squares the condition number, so small eigenvalues are lost to
rounding error. Shifted CholeskyQR (Fukaya et al., SIAM J. Sci. Comput., 2020) avoids this with
equally cheap passes. Each pass solves the centred rows against the current triangular factor R and
accumulates their Gram matrix, refining R until the solution is orthonormal. R then has the same
singular values and right singular vectors as the full centred dataset.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    floor,
    forall,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from tallyvane.functions.matrices import to_list_array, to_matrix
from tallyvane.operators.array_sums import sum_arrays
from tallyvane.sources.storage import ensure_checkpoint_dir

# Singular values below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-11
# Larger values could overflow the sum of squares.
MAX_ABS_VALUE = 1e140

# Each embedding value is quantised to floor(QUANTISATION_SCALE * value) + OFFSET.
QUANTISATION_SCALE = 64
OFFSET = 1_000_000


@dataclass(frozen=True)
class Whitening:
    """The mean, principal axes and variances of ``count`` vectors.

    The mean is ``origin + offset``, stored in two parts to preserve precision when it is large.
    ``axes`` has one unit column per component, sorted by ``variances`` in descending order.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def _is_finite(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value.cast("double")) < MAX_ABS_VALUE)


def _solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``Q @ factor = rows`` by substitution, and return Q transposed."""
    solution = np.array(rows.T, order="C")
    for column in range(len(factor)):
        solution[column] -= factor[:column, column] @ solution[:column]
        solution[column] /= factor[column, column]
    return solution


def _shifted_cholesky(gram: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the Cholesky factor of a Gram matrix, shifting its diagonal to cover rounding error."""
    n_dims = len(gram)
    shift = (
        11
        * n_dims
        * (math.sqrt(n_rows) + n_dims + 1)
        * np.finfo(float).eps
        * gram.trace()
    )
    return np.linalg.cholesky(gram + shift * np.eye(n_dims), upper=True)


def fit_whitening(
    df: DataFrame, n_components: int | None = None, vector_col: str = "embedding"
) -> Whitening:
    """Fit a whitening model with up to ``n_components`` components (default: all) on valid rows.

    Uses the population covariance (divisor n). A row is valid if its vector has the most common
    length (ties go to the longest) and only finite values below ``MAX_ABS_VALUE`` in magnitude.
    Rows are not deduplicated. Zero-variance directions cannot be whitened and are dropped, so an
    empty input or a single distinct vector yields no components. Components with equal variance
    get arbitrary orthonormal axes, and the largest-magnitude entry of each axis is positive. The
    input is scanned three or more times, so materialise it first if it is expensive to compute.
    """
    vector = col("vector")
    finite_df = df.select(col(vector_col).alias("vector")).filter(_is_finite(vector))
    most_common = (
        finite_df.filter(size(vector) > 0)
        .groupBy(size(vector).alias("width"))
        .agg(F.count("*").alias("rows"), F.min(vector).alias("origin"))
        .orderBy(desc("rows"), desc("width"))
        .first()
    )
    n_dims, count, origin = most_common or (0, 0, [])
    origin, valid_df = np.array(origin, float), finite_df.filter(size(vector) == n_dims)
    if count < 2:
        return Whitening(
            count, origin, np.zeros(n_dims), np.zeros((n_dims, 0)), np.zeros(0), 0.0
        )
    offset = sum_arrays(
        valid_df, lambda batch: (to_matrix(batch[0]) - origin).sum(axis=0), (n_dims,)
    )
    offset /= count

    def compute_gram_matrix(factor: np.ndarray) -> np.ndarray:
        def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
            solution = _solve_triangular(to_matrix(batch[0]) - origin - offset, factor)
            return solution @ solution.T

        return sum_arrays(valid_df, compute_batch_gram, (n_dims, n_dims))

    gram = compute_gram_matrix(np.eye(n_dims))
    if not gram.any():
        return Whitening(count, origin, offset, np.zeros((n_dims, 0)), np.zeros(0), 0.0)

    # Each pass orthonormalises more directions and shrinks R's singular values for the rest, so
    # every direction soon either converges or falls below the rank tolerance.
    factor, n_converged, rank = _shifted_cholesky(gram, count), 0, n_dims
    while n_converged < rank:
        gram = compute_gram_matrix(factor)
        n_converged = np.count_nonzero(np.linalg.eigvalsh(gram) > 0.5)
        if n_converged == n_dims:
            factor = np.linalg.cholesky(gram, upper=True) @ factor
        else:
            factor = _shifted_cholesky(gram, count) @ factor
        _, singular_values, directions = np.linalg.svd(factor)
        rank = np.count_nonzero(singular_values > RANK_TOLERANCE * singular_values[0])

    variances = singular_values[:rank] ** 2 / count
    axes = directions[:rank].T
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(rank)])
    top_k = slice(n_components)
    return Whitening(
        count, origin, offset, axes[:, top_k], variances[top_k], float(variances.sum())
    )


def whiten(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add ``whitened``: each vector centred, projected onto the axes and scaled to unit variance.

    The result is null if the vector is null, does not match the fitted dimension, or contains a
    null or non-finite value. All rows are kept, including duplicates, and an existing ``whitened``
    column is replaced.
    """
    scaled_axes = model.axes / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        non_null = np.asarray(vectors.is_valid())
        if not non_null.any():
            return pa.nulls(len(vectors), pa.list_(pa.float64()))
        centred = to_matrix(vectors.drop_null()) - model.origin - model.offset
        return to_list_array(centred @ scaled_axes).take(
            pa.array(non_null.cumsum() - 1, mask=~non_null)
        )

    vector = col(vector_col)
    is_valid = (
        (size(vector) == len(model.origin)) & (size(vector) > 0) & _is_finite(vector)
    )
    return df.withColumn("whitened", project(when(is_valid, vector)))


def identity_error(whitened_df: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        rows = batch[0].flatten().to_numpy().reshape(-1, n_components)
        augmented = np.column_stack([np.ones(len(rows)), rows])
        return augmented.T @ augmented

    if n_components == 0:
        return 0.0
    sums = sum_arrays(
        whitened_df.select("whitened"), compute_moments, (n_components + 1,) * 2
    )
    means = sums / max(sums[0, 0], 1)
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(n_components)).max())


def whiten_quantised_embeddings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_components: int = 16,
) -> DataFrame:
    """Quantise the embeddings and whiten them along their top principal components.

    The model is fitted on deduplicated vectors so that heavily duplicated documents do not bias the
    axes. Returns one row per valid embedding and 1-based ``component``. ``deviation`` is the squared
    distance from the mean times the square of ``n``, the number of distinct vectors. It is an
    integer, or null on 64-bit overflow. ``explained`` is the component's explained variance ratio.
    Values too large to quantise are treated as infinite. If ``output_dir`` is set, the whitened
    vectors are also written there.
    """
    ensure_checkpoint_dir(spark)
    in_range = forall(
        "embedding", lambda value: F.abs(value) < 2.0**62 / QUANTISATION_SCALE
    )
    x = transform(
        "embedding", lambda c: floor(QUANTISATION_SCALE * c.cast("double")) + OFFSET
    )
    embeddings_df = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    quantised_df = embeddings_df.filter(in_range).select("vec_id", x.alias("x"))
    distinct_df = quantised_df.select("x").distinct().checkpoint()

    model = fit_whitening(distinct_df, n_components, "x")
    error = identity_error(whiten(distinct_df, model, "x"), len(model.variances))
    whitened_df = whiten(quantised_df, model, "x")
    if output_dir:
        output_df = whitened_df.select("vec_id", "whitened")
        output_df.write.mode("overwrite").parquet(f"{output_dir}/whitened_embeddings")

    sums = (
        distinct_df.filter(size("x") == len(model.origin))
        .select(posexplode("x").alias("dimension", "value"))
        .groupBy("dimension")
        .agg(try_sum("value"))
        .collect()
    )
    n, sums = lit(model.count).cast("long"), lit([total for _, total in sorted(sums)])
    scaled_diffs = zip_with(
        "x",
        sums.cast("array<long>"),
        lambda x, total: try_subtract(try_multiply(n, x), total),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, d: try_add(acc, try_multiply(d, d)),
    )
    variance_ratios = lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    return (
        whitened_df.select("vec_id", deviation.alias("deviation"), "whitened")
        # An outer explode keeps Spark from evaluating the projection a second time as a filter.
        .select(
            "vec_id", "deviation", posexplode_outer("whitened").alias("place", "value")
        )
        .filter(col("place").isNotNull())
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            col("value").alias("whitened"),
            get(variance_ratios, "place").alias("explained"),
            lit(error).alias("identity_error"),
        )
    )
