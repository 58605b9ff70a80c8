"""Exact top-k maximum inner product search (MIPS) over large sets of queries and candidates.

Candidates are scanned in descending norm order, and two Cauchy-Schwarz bounds prune most pairs, as
in Li et al., "FEXIPRO" (SIGMOD 2017). A query terminates early once the product of the two norms
falls below its k-th best score. Until then, a pair is scored only if its partial inner product over
the leading singular vectors, plus the product of the residual norms, can reach that score.
"""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    transform,
)
from pyspark.sql.types import IntegralType

from tallyvane.llm.ragged import Ragged
from tallyvane.sources.storage import ensure_checkpoint_dir

# Partial inner products use the singular vectors that capture this fraction of the squared norm.
HEAD_ENERGY = 0.85
CANDIDATES_PER_CHUNK = 128
VALUES_PER_CHUNK = 2**20
# Bounds are widened by this fraction of the product of the norms, well above any rounding error.
BOUND_TOLERANCE = 1e-6

NEAREST_QUANTISED_EMBEDDINGS = """
WITH quantised AS (
    SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0)
                AS BIGINT) AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def _project_onto_basis(
    vectors: Ragged, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector norms, and projections whose inner products upper-bound the exact ones.

    Each projection holds the coordinates in ``basis``, the residual norm and a tolerance term.
    Components beyond the dimension of ``basis`` count towards the residual.
    """
    sq_norms = np.bincount(
        vectors.rows(), vectors.values.astype(float) ** 2, len(vectors.lengths)
    )
    norms = np.sqrt(sq_norms)
    head = vectors.columns(0, basis.shape[1]) @ basis.T
    residual = np.sqrt(np.maximum(norms**2 - (head**2).sum(axis=1), 0))
    return norms, np.column_stack([head, residual, math.sqrt(BOUND_TOLERANCE) * norms])


def _exact_scores(
    left: np.ndarray, right: np.ndarray, may_overflow: bool
) -> np.ndarray:
    """Compute row-wise inner products. Integer results saturate at the int64 limits."""
    if may_overflow and left.dtype == np.int64:
        unclipped = (left.astype(object) * right.astype(object)).sum(axis=1)
        return np.clip(unclipped, -(2**63), 2**63 - 1).astype(np.int64)
    return np.einsum("ij,ij->i", left, right)


def _score_pairs(left: Ragged, right: Ragged, may_overflow: bool) -> np.ndarray:
    """Compute the inner product of each pair of vectors over their shared dimensions."""
    shared_dims = np.minimum(left.lengths, right.lengths)
    scores = np.zeros(len(shared_dims), right.values.dtype)
    for dim in np.unique(shared_dims[shared_dims > 0]).tolist():
        pairs = np.flatnonzero(shared_dims == dim)
        for chunk in np.array_split(pairs, len(pairs) * dim // VALUES_PER_CHUNK + 1):
            operands = (
                sliding_window_view(s.values, dim)[s.starts[chunk]]
                for s in (left, right)
            )
            scores[chunk] = _exact_scores(*operands, may_overflow)
    return scores


def scan_by_norm(
    queries: pa.Table, candidates: pa.Table, basis: np.ndarray, k: int
) -> tuple[pa.Table, np.ndarray]:
    """Find each query's top ``k`` candidates that score at or above its ``floor`` threshold.

    Returns the matches (query ``row``, ``id``, ``score``) and the updated thresholds, raised to
    the k-th best score for every query with k matches.
    """
    candidates = candidates.sort_by([("length", "descending"), ("id", "ascending")])
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_vecs = Ragged.of(queries["vector"])
    candidate_vecs = Ragged.of(candidates["vector"])
    query_norms, query_proj = _project_onto_basis(query_vecs, basis)
    candidate_norms, candidate_proj = _project_onto_basis(candidate_vecs, basis)
    thresholds = queries["floor"].to_numpy().copy()
    rows = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    scores = candidate_vecs.values[:0]

    for start in range(0, len(candidates), CANDIDATES_PER_CHUNK):
        bounds = query_norms * candidate_norms[start] * (1 + BOUND_TOLERANCE)
        active = np.flatnonzero(bounds >= thresholds)
        if not len(active):
            break
        pair_bounds = (
            query_proj[active] @ candidate_proj[start : start + CANDIDATES_PER_CHUNK].T
        )
        row, col = np.nonzero(pair_bounds >= thresholds[active, None])
        row, col = active[row], start + col

        score = _score_pairs(
            query_vecs.take(row), candidate_vecs.take(col), bounds.max() >= 2.0**63
        )
        is_match = (score >= thresholds[row]) & (query_ids[row] != candidate_ids[col])
        matches = row[is_match], candidate_ids[col[is_match]], score[is_match]
        rows, ids, scores = map(np.concatenate, zip((rows, ids, scores), matches))

        # Bitwise NOT reverses the sort order of integers and, unlike negation, cannot overflow.
        order = np.lexsort((~ids, scores, ~rows))[::-1]
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        kth, top_k = order[rank == k - 1], order[rank < k]
        thresholds[rows[kth]] = scores[kth]
        rows = rows[top_k]
        ids = ids[top_k]
        scores = scores[top_k]
    return pa.table({"row": rows, "id": ids, "score": scores}), thresholds


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    lead_rows: int = 2_048,
    band_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, id and ``score``.

    Candidates are range-partitioned by descending norm into bands of about ``band_rows``, and
    queries are hashed into blocks of about ``block_rows``. The ``lead_rows`` candidates with the
    largest norms provide the SVD basis and an initial score threshold for every query. Each query
    is then sent only to the bands that can beat its threshold, and each task processes one band
    and one block. These sizes never affect the result.

    Ids must be integers. A candidate with the same id as the query is skipped, ties are broken by
    the smaller id, and a query with fewer than ``k`` candidates returns them all. Integer vectors
    are scored exactly as longs, and others as doubles. Shorter vectors are implicitly zero-padded,
    so a very high-dimensional vector costs only its own size. Rows with a null id, a null vector or
    a null or non-finite component are dropped. Neither queries nor candidates are deduplicated.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    ensure_checkpoint_dir(spark)
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    ]
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )

    doubles = F.col(vector_col).cast("array<double>")
    norm = sqrt(aggregate(doubles, lit(0.0), lambda total, x: total + x * x))
    queries, candidates = (
        df.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast(f"array<{dtype}>").alias("vector"),
            norm.alias("length"),
        ).filter(F.col("id").isNotNull() & (F.col("length") < math.inf))
        for df in (queries, candidates)
    )
    n_queries = queries.count()
    n_candidates, mean_dim = candidates.agg(count("*"), avg(size("vector"))).first()
    if not n_queries or not n_candidates:
        return spark.createDataFrame(
            [], f"query_id long, rank int, {id_col} long, score {dtype}"
        )

    # Range boundaries are sampled, so checkpoint to give every downstream read the same bands.
    banded = (
        candidates.repartitionByRange(
            math.ceil(n_candidates / band_rows), desc("length"), "id"
        )
        .withColumn("band", spark_partition_id())
        .checkpoint()
    )
    band_stats = banded.groupBy("band").agg(F.max("length")).toArrow().sort_by("band")
    bands, max_norms = (column.to_numpy() for column in band_stats.columns)
    lead_bands = bands[: math.ceil(len(bands) * lead_rows / n_candidates)]
    lead = (
        banded.filter(F.col("band") <= int(lead_bands[-1]))
        .orderBy(desc("length"), "id")
        .limit(lead_rows)
        .toArrow()
    )
    lead_vectors = (
        Ragged.of(lead["vector"]).columns(0, max(1, math.ceil(mean_dim))).astype(float)
    )
    _, singular_values, singular_vectors = np.linalg.svd(
        lead_vectors, full_matrices=False
    )
    energy = np.cumsum(singular_values**2)
    basis = singular_vectors[: np.searchsorted(energy, HEAD_ENERGY * energy[-1]) + 1]

    @arrow_udf("floor double, last_band int")
    def init_thresholds(ids: pa.Array, vectors: pa.Array, norms: pa.Array) -> pa.Array:
        query_batch = pa.table(
            {"id": ids, "vector": vectors, "floor": np.full(len(ids), -np.inf)}
        )
        _, thresholds = scan_by_norm(query_batch, lead, basis, k)
        norm_bound = norms.to_numpy() * (1 + BOUND_TOLERANCE)
        min_norms = np.divide(
            thresholds, norm_bound, out=np.zeros(len(ids)), where=norm_bound > 0
        )
        last_idx = np.maximum(
            np.searchsorted(-max_norms, -min_norms, side="right") - 1, 0
        )
        return pa.StructArray.from_arrays(
            [thresholds, bands[last_idx]], ["floor", "last_band"]
        )

    def scan_band(tile: pa.Table) -> pa.Table:
        query_batch = tile.filter(tile["query_key"].is_valid())
        matches, _ = scan_by_norm(
            query_batch, tile.filter(tile["query_key"].is_null()), basis, k
        )
        matched_queries = query_batch.select(["query_key", "id"]).take(matches["row"])
        columns = [*matched_queries.columns, matches["id"], matches["score"]]
        return pa.table(columns, names=["query_key", "query_id", "id", "score"])

    queries_with_thresholds = (
        queries.withColumn("lead", init_thresholds("id", "vector", "length"))
        .select(
            "id", "vector", "lead.*", monotonically_increasing_id().alias("query_key")
        )
        .checkpoint()
    )
    n_blocks = math.ceil(n_queries / block_rows)
    tiled_queries = queries_with_thresholds.withColumns(
        {
            "band": explode(sequence(lit(0), "last_band")),
            "block": pmod(F.hash("query_key"), lit(n_blocks)),
        }
    )
    last_band = queries_with_thresholds.agg(F.max("last_band")).first()[0]
    tiled_candidates = banded.filter(F.col("band") <= last_band).withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    rank_window = Window.partitionBy("query_key").orderBy(desc("score"), "id")
    return (
        tiled_candidates.unionByName(
            tiled_queries.drop("last_band"), allowMissingColumns=True
        )
        .groupBy("band", "block")
        .applyInArrow(
            scan_band, f"query_key long, query_id long, id long, score {dtype}"
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def nearest_quantised_embeddings(
    spark: SparkSession, input_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Compute ground truth for a quantised index: the top ``k`` matches of every 50th embedding.

    Each component x is quantised to the integer floor(256 x), so scores and ties are exact.
    """
    embeddings = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    quantised_vector = transform(
        "embedding", lambda value: floor(value.cast("double") * 256)
    )
    quantised = embeddings.filter(is_finite).select(
        "vec_id", quantised_vector.alias("embedding")
    )
    return top_inner_products(
        quantised.filter(F.col("vec_id") % query_every == 0), quantised, k
    )
