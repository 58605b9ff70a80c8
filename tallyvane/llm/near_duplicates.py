"""Near-duplicate detection using SimHash for text and cosine similarity for embeddings.

Both jobs have the same three steps. Exact duplicates are collapsed into one node, so that a text
repeated a billion times is searched once. An index then generates edges between similar nodes.
Finally, each connected component becomes a group, identified by its smallest id.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    arrow_udf,
    bit_count,
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyvane.llm.ragged import Ragged
from tallyvane.sources.storage import WorkTables, ensure_checkpoint_dir, new_work_dir

logger = logging.getLogger(__name__)

EDGES_PER_CONTRACTION = 1_000_000
SHINGLES_PER_CHUNK = 50_000
NODE_PAIRS_PER_STEP = 16_384
# Number of trie bits that Spark traverses per iteration.
TRIE_STRIDE = 4
MAX_BROADCAST_NODES = 100_000
# Each key is broadcast as a single 64-bit hash.
MAX_BROADCAST_KEYS = 2_000_000

VECTORS_PER_CHUNK = 1_024
MAX_CODEBOOK_SIZE = 2_048
RECALL_PROBES = 512
# Margins are quantised in steps of 1 / MARGIN_STEPS of squared distance.
MARGIN_STEPS = 1_024
# A sampled vector with this many sampled neighbours indicates a large near-duplicate cluster.
MIN_PIVOT_NEIGHBOURS = 8
NO_CLIQUE = -1


# Connected components


def _build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_first``, the minimum ``first`` in each node's connected component.

    ``nodes`` has a unique long ``node`` and any orderable ``first``. ``edges`` links a ``node`` to
    a smaller ``parent``. Each iteration contracts edges within partitions and then applies pointer
    jumping, as in Kiveris et al., "Connected Components in MapReduce and Beyond", so even a long
    chain converges in few iterations. Edges are partitioned by child to avoid skew on the root of
    a very large component.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        children, parents = [], []
        for batch in batches:
            children.append(batch["node"].to_numpy())
            parents.append(batch["parent"].to_numpy())
            if sum(map(len, children)) >= EDGES_PER_CONTRACTION:
                star_edges = _build_star_edges(
                    np.concatenate(children), np.concatenate(parents)
                )
                # Carry over the last child, since it may have more edges in the next batch.
                yield star_edges[:-1]
                children, parents = (
                    [column[-1:].to_numpy()] for column in star_edges.columns
                )
        if children:
            yield _build_star_edges(np.concatenate(children), np.concatenate(parents))

    work_dir = new_work_dir(nodes.sparkSession)
    for iteration in count():
        edges = (
            edges.repartition("node")
            .sortWithinPartitions("node", "parent")
            .mapInArrow(contract_edges, "node long, parent long")
            .checkpoint()
        )
        parent_nodes = edges.select(col("parent").alias("node"))
        updates = (
            edges.unionByName(parent_nodes, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("parent").alias("ancestor"), F.count("*").alias("edges"))
            .filter(col("ancestor").isNotNull() & (col("edges") > 1))
            .select(col("node").alias("parent"), "ancestor")
        )
        # Write to Parquet for accurate size statistics. Spark's size estimate for a checkpoint
        # would be squared on every iteration.
        updates.write.parquet(f"{work_dir}/{iteration}")
        updates = nodes.sparkSession.read.schema(updates.schema).parquet(
            f"{work_dir}/{iteration}"
        )
        if updates.isEmpty():
            break
        edges = edges.join(updates, "parent", "left").select(
            "node", coalesce("ancestor", "parent").alias("parent")
        )

    rooted = nodes.join(edges, "node", "left").withColumn(
        "parent", coalesce("parent", "node")
    )
    # Spark splits a skewed join key only if the other side is materialised, not freshly aggregated.
    components = (
        rooted.groupBy("parent")
        .agg(F.min("first").alias("component_first"), F.count("*").alias("members"))
        .filter(col("members") > 1)
        .checkpoint()
    )
    return (
        rooted.join(components, "parent", "left")
        .select(
            *nodes.columns,
            coalesce("component_first", "first").alias("component_first"),
        )
        .checkpoint()
    )


# Texts: SimHash fingerprints and a self-join of their binary trie


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def join_tries(left: np.ndarray, right: np.ndarray, max_distance: int) -> np.ndarray:
    """Find fingerprint pairs within a Hamming distance of ``max_distance``.

    Pass two disjoint subtrees, or the same subtree twice for a self-join. A trie node is a range
    of sorted fingerprints, and its children are the subranges whose next bit is 0 or 1. Nodes are
    traversed in pairs. A pair's distance grows when its sides take different branches, and the
    pair is pruned once it exceeds the limit. The result has two rows and one column per pair.
    """
    sides = [left] if left[0] in right else [left, right]
    keys = np.concatenate([np.sort(side.view(np.uint64)) for side in sides])
    cumulative_ones = np.zeros((64, len(keys) + 1), np.int32)
    for depth in range(64):
        cumulative_ones[depth, 1:] = np.cumsum((keys >> (63 - depth)) & 1)

    roots = np.array(
        [[0], [len(left)], [len(keys) - len(right)], [len(keys)], [0]], np.int32
    )
    stack, matches = [(0, roots)], []
    while stack:
        depth, (a_start, a_end, b_start, b_end, distances) = stack.pop()
        ones = cumulative_ones[depth]
        a_split = a_end - ones.take(a_end) + ones.take(a_start)
        b_split = b_end - ones.take(b_end) + ones.take(b_start)
        branches = [
            [a_start, a_split, b_start, b_split, distances],
            [a_split, a_end, b_split, b_end, distances],
            [a_start, a_split, b_split, b_end, distances + 1],
            [a_split, a_end, b_start, b_split, distances + 1],
        ]
        a_start, a_end, b_start, b_end, distances = pairs = np.hstack(branches)
        valid = (distances <= max_distance) & (a_start < a_end) & (b_start < b_end)
        # Drop the symmetric duplicates produced by pairing a node with itself.
        valid &= a_start <= b_start

        # Leaves cannot branch further, so compare their remaining bits directly.
        leaves = (a_end - a_start == 1) & (b_end - b_start == 1)
        leaf_keys = keys.take(
            pairs.compress(valid & leaves & (a_start != b_start), axis=1)[[0, 2]]
        )
        matches.append(
            leaf_keys[:, np.bitwise_count(leaf_keys[0] ^ leaf_keys[1]) <= max_distance]
        )

        internal_pairs = pairs.compress(valid & ~leaves, axis=1)
        for start in range(0, internal_pairs.shape[1], NODE_PAIRS_PER_STEP):
            stack.append(
                (depth + 1, internal_pairs[:, start : start + NODE_PAIRS_PER_STEP])
            )
    return np.hstack(matches).view(np.int64)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, subtree_size: int
) -> DataFrame:
    """Return edges that connect all distinct fingerprints (``node``) within ``max_distance`` bits.

    The top of the trie is traversed with Spark joins and the rest within tasks. A node with more
    than ``subtree_size`` fingerprints is split into its children at any depth, so dense clusters
    of near duplicates are partitioned too. Tasks compare only the pairs of subtrees whose
    prefixes are within ``max_distance`` bits.
    """

    def get_prefix(fingerprint: Column, depth: int) -> Column:
        mask = lit(-1 << (64 - depth)).cast("long")
        return struct(fingerprint.bitwiseAND(mask).alias("prefix"), mask.alias("mask"))

    common_mask = col("left.mask").bitwiseAND(col("right.mask"))
    differing_bits = col("left.prefix").bitwiseXOR(col("right.prefix"))
    distance = bit_count(differing_bits.bitwiseAND(common_mask))
    is_candidate = (col("left.prefix") <= col("right.prefix")) & (
        distance <= max_distance
    )

    top_nodes = transform(
        sequence(lit(0).cast("long"), lit(2**TRIE_STRIDE - 1)),
        lambda branch: get_prefix(shiftleft(branch, 64 - TRIE_STRIDE), TRIE_STRIDE),
    )
    pairs = (
        fingerprints.sparkSession.range(1, numPartitions=1)
        .select(explode(top_nodes).alias("left"))
        .withColumn("right", explode(top_nodes))
        .filter(is_candidate)
    )
    nodes = fingerprints.select(
        "node", get_prefix(col("node"), TRIE_STRIDE).alias("subtree")
    )

    for depth in range(2 * TRIE_STRIDE, 65, TRIE_STRIDE):
        child = get_prefix(col("node"), depth)
        oversized = (
            nodes.groupBy("subtree")
            .agg(F.count("*").alias("size"), collect_set(child).alias("children"))
            .filter(col("size") > subtree_size)
            .drop("size")
            .checkpoint()
        )
        n_oversized = oversized.count()
        if n_oversized == 0:
            break
        if n_oversized <= MAX_BROADCAST_NODES:
            oversized = broadcast(oversized)

        for side in ("left", "right"):
            pairs = (
                pairs.join(oversized.withColumnRenamed("subtree", side), side, "left")
                .withColumn(side, explode(coalesce("children", array(side))))
                .drop("children")
            )
        pairs = pairs.filter(is_candidate).checkpoint()
        subtree = when(col("children").isNull(), col("subtree")).otherwise(child)
        nodes = nodes.join(oversized, "subtree", "left").select(
            "node", subtree.alias("subtree")
        )

    def join_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left_nodes"], batch["right_nodes"]):
                edges = join_tries(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )
                yield _build_star_edges(*edges)

    subtrees = nodes.groupBy("subtree").agg(collect_list("node").alias("nodes"))
    return (
        pairs.join(subtrees.toDF("left", "left_nodes"), "left")
        .join(subtrees.toDF("right", "right_nodes"), "right")
        .select("left_nodes", "right_nodes")
        .mapInArrow(join_subtrees, "node long, parent long")
    )


def group_similar_texts(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    subtree_size: int = 32_768,
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_distance`` bits.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text with fewer than
    ``shingle_words`` words is one shingle. Null, empty and blank texts have the fingerprint 0
    and are matched like any other. Long texts are not truncated.

    Returns one row per input row: its id, ``text_hash``, ``fingerprint``, ``component_id`` (the
    group's smallest id) and ``kept`` (whether it is the document with that id). Null ids sort
    last, and different texts with the same id are separate documents. Rows with the same id and
    text get identical results. Other input columns are ignored. Empty input gives an empty result.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    ensure_checkpoint_dir(documents.sparkSession)

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    document_key = struct(
        col(id_col).isNull().alias("anonymous"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )
    fingerprinted = documents.select(
        document_key.alias("document"),
        simhash_udf(col(text_col).cast("binary")).alias("node"),
    ).checkpoint()
    nodes = (
        fingerprinted.groupBy("node").agg(F.min("document").alias("first")).checkpoint()
    )

    edges = link_fingerprints(nodes, max_distance, subtree_size)
    groups = with_connected_components(nodes, edges)
    return fingerprinted.join(groups, "node").select(
        col("document.id").alias(id_col),
        "document.text_hash",
        col("node").alias("fingerprint"),
        col("component_first.id").alias("component_id"),
        (col("document") == col("component_first")).alias("kept"),
    )


def drop_similar_texts(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``group_similar_texts``.

    Only rows that are dropped, or that share an id and text with another row, need deduplication.
    If there are at most ``MAX_BROADCAST_KEYS`` such (id, text) keys, no other row is shuffled.
    """
    groups = group_similar_texts(
        documents, shingle_words, max_distance, id_col, text_col
    )
    key = struct(col(id_col), xxhash64(text_col).alias("text_hash"))
    rows = documents.select(key.alias("key"), struct("*").alias("row"))
    keep_flags = groups.select(struct(id_col, "text_hash").alias("key"), "kept")

    def dedupe(rows: DataFrame, keep_flags: DataFrame) -> DataFrame:
        retained_keys = keep_flags.filter(col("kept")).select("key").distinct()
        return rows.dropDuplicates(["key"]).join(retained_keys, "key").select("row.*")

    # Hash collisions can flag extra keys. Those rows are shuffled, but the result is unchanged.
    duplicate_keys = WorkTables(documents.sparkSession).store(
        keep_flags.groupBy(xxhash64("key").alias("key_hash"))
        .agg(((F.count("*") > 1) | ~bool_and("kept")).alias("is_contested"))
        .filter(col("is_contested"))
        .select("key_hash"),
        "contested",
    )
    if duplicate_keys.count() > MAX_BROADCAST_KEYS:
        return dedupe(rows, keep_flags)
    join_args = broadcast(duplicate_keys), xxhash64("key") == col("key_hash")
    deduped = dedupe(
        rows.join(*join_args, "left_semi"), keep_flags.join(*join_args, "left_semi")
    )
    return rows.join(*join_args, "left_anti").select("row.*").union(deduped)


def simhash_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    return group_similar_texts(documents, shingle_words=3, max_distance=2).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "kept",
    )


# Embeddings: an inverted multi-index (Babenko and Lempitsky, CVPR 2012)


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index over unit vectors. Each cell pairs one centroid per vector half.

    A vector is indexed in its nearest cell and queries every cell whose squared distance is at
    most ``margin`` larger. ``pivots`` are the centres of large near-duplicate clusters. ``recall``
    is measured on probe vectors against a brute-force search, or ``None`` if that finds no matches.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    pivots: np.ndarray
    margin: float = 0.0
    recall: float | None = None

    @property
    def width(self) -> int:
        """Number of leading dimensions indexed. Ignoring the rest does not separate neighbours."""
        return self.pivots.shape[1]

    def detours(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, per vector half, the squared distance to each centroid minus the minimum."""
        halves = np.array_split(vectors, 2, axis=1)
        distances = [
            (centroids**2).sum(axis=1) - 2 * half @ centroids.T
            for half, centroids in zip(halves, self.codebooks)
        ]
        return [
            distance - distance.min(axis=1, keepdims=True) for distance in distances
        ]

    def visited_cells(self, vectors: np.ndarray) -> pa.ListArray:
        """Return the cells each vector queries, nearest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next nearest cell is the first unvisited one
        in some row of the grid. All vectors advance together until they exceed the margin.
        """
        first, second = self.detours(vectors)
        first_codes = first.argsort(kind="stable")
        second_codes = second.argsort(kind="stable")
        row_cost = np.sort(first)
        column_cost = np.pad(np.sort(second), [(0, 0), (0, 1)], constant_values=np.inf)

        next_column = np.zeros(first.shape, np.int64)
        active = np.arange(len(vectors))
        query_rows = []
        cells = []
        while len(active):
            rows = slice(0, len(cells) + 1)
            columns = next_column[active, rows]
            frontier = row_cost[active, rows] + column_cost[active[:, None], columns]
            within_margin = frontier.min(axis=1) <= self.margin
            active = active[within_margin]
            row = frontier.argmin(axis=1)[within_margin]
            second_code = second_codes[active, next_column[active, row]]
            query_rows.append(active)
            cells.append(first_codes[active, row] * second.shape[1] + second_code)
            next_column[active, row] += 1

        query_rows = np.concatenate(query_rows)
        cells = np.concatenate(cells)
        offsets = np.append(0, np.bincount(query_rows).cumsum()).astype(np.int32)
        sorted_cells = cells[query_rows.argsort(kind="stable")].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, sorted_cells)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length, pre-scaling to avoid overflow. Zero rows are unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _fit_codebook(
    points: np.ndarray, size: int, min_sq_distance: float, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``size`` centroids with k-means.

    Squared distances between seeds exceed ``min_sq_distance``, so near duplicates share a centroid.
    """
    seeds = [points[0]]
    sq_distances = np.full(len(points), np.inf)
    while len(seeds) < size:
        sq_distances = np.minimum(sq_distances, ((points - seeds[-1]) ** 2).sum(axis=1))
        weights = np.where(sq_distances > min_sq_distance, sq_distances, 0)
        if not weights.any():
            break
        seeds.append(points[rng.choice(len(points), p=weights / weights.sum())])

    centroids = np.array(seeds)
    chunks = np.array_split(points, math.ceil(len(points) / VECTORS_PER_CHUNK))
    for _ in range(10):
        sq_norms = (centroids**2).sum(axis=1)
        nearest = np.concatenate(
            [(sq_norms - 2 * x @ centroids.T).argmin(axis=1) for x in chunks]
        )
        # Include each centroid in its own mean, so an empty cluster keeps its centroid.
        np.add.at(centroids, nearest, points)
        centroids /= np.bincount(nearest, minlength=len(centroids))[:, None] + 1
    return centroids


def fit_multi_index(
    vectors: DataFrame,
    threshold: float,
    target_recall: float,
    sample_rows: int,
    cell_rows: int,
    seed: int,
) -> MultiIndex | None:
    """Fit codebooks on at most ``sample_rows`` vectors, then calibrate the margin on all vectors.

    ``vectors`` holds ``node``, ``label`` and a non-zero ``vector``. The margin must achieve
    ``target_recall`` on two sets: the true neighbours of probe vectors, found by brute force over
    the full table, and synthetic neighbours exactly at the threshold, which represent matches too
    rare for the probes to find. Returns ``None`` for an empty table.
    """
    total, max_count = (
        vectors.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not total:
        return None
    hashed = vectors.select("node", xxhash64("label").alias("label"), "vector")
    rand = xxhash64(lit(seed), "label", "vector") / 2.0**64 + 0.5
    sample = (
        hashed.filter(rand <= sample_rows / total)
        .orderBy(rand)
        .limit(sample_rows)
        .toArrow()
    )
    sample_vectors = Ragged.of(sample["vector"]).unit_length()
    points = sample_vectors.columns(0, sample_vectors.usual_length())
    probes = points[:RECALL_PROBES]
    full_probes = Ragged.of(sample["vector"][:RECALL_PROBES]).unit_length()
    probe_nodes = sample["node"].to_numpy()[:RECALL_PROBES]
    probe_labels = sample["label"].to_numpy()[:RECALL_PROBES]

    rng = np.random.default_rng(seed)
    size = min(MAX_CODEBOOK_SIZE, math.ceil(math.sqrt(max_count / cell_rows)))
    halves = np.array_split(points, 2, axis=1)
    codebooks = tuple(
        _fit_codebook(half, size, 2 - 2 * threshold, rng) for half in halves
    )

    pivots = np.empty((0, points.shape[1]))
    unassigned = np.ones(len(points), bool)
    for probe in probes:
        is_neighbour = unassigned & (points @ probe >= threshold)
        if is_neighbour.sum() >= MIN_PIVOT_NEIGHBOURS:
            pivots = np.vstack([pivots, points[is_neighbour].mean(axis=0)])
            unassigned &= ~is_neighbour
    index = MultiIndex(codebooks, _l2_normalise(pivots))
    probe_costs = index.detours(probes)

    def get_margin_steps(
        targets: np.ndarray, probe: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        target_codes = [
            costs.argmin(axis=1)[target] for costs in index.detours(targets)
        ]
        margins = sum(
            costs[probe, codes] for costs, codes in zip(probe_costs, target_codes)
        )
        return np.ceil(margins * MARGIN_STEPS).astype(np.int64)

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(VECTORS_PER_CHUNK):
                targets = Ragged.of(chunk["vector"]).unit_length()
                is_match = full_probes.products(targets) >= threshold
                is_match &= probe_labels[:, None] == chunk["label"].to_numpy()
                is_match &= probe_nodes[:, None] != chunk["node"].to_numpy()
                probe, target = np.nonzero(is_match)
                steps = get_margin_steps(targets.columns(0, index.width), probe, target)
                yield pa.record_batch({"probe": probe, "steps": steps})

    margin_histogram = (
        hashed.mapInArrow(find_exact_neighbours, "probe long, steps long")
        .groupBy("probe", "steps")
        .count()
        .toArrow()
    )
    probe, steps, counts = (column.to_numpy() for column in margin_histogram.columns)

    noise = rng.standard_normal(probes.shape)
    orthogonal = _l2_normalise(
        noise - (noise * probes).sum(axis=1, keepdims=True) * probes
    )
    synthetic = threshold * probes + math.sqrt(1 - threshold**2) * orthogonal
    indices = np.arange(len(probes))
    min_steps = math.ceil(
        np.quantile(get_margin_steps(synthetic, indices, indices), target_recall)
    )
    recall = None
    if len(counts):
        # Weight probes equally, so one very large cluster cannot mask poor recall on the others.
        cdf = np.bincount(
            steps, counts / np.bincount(probe, counts)[probe], min_steps + 1
        ).cumsum()
        min_steps = max(min_steps, int(np.searchsorted(cdf / cdf[-1], target_recall)))
        recall = float(cdf[min_steps] / cdf[-1])
        logger.info(
            "Multi-index recall is %.4f on %d brute-force links", recall, counts.sum()
        )
    return replace(index, margin=min_steps / MARGIN_STEPS, recall=recall)


def assign_vector_cells(
    vectors: DataFrame, index: MultiIndex, threshold: float
) -> DataFrame:
    """Add the ``cells`` that each vector queries, nearest first, and its ``clique``.

    Vectors within half the threshold angle of the same pivot all match each other, by the triangle
    inequality. They form a clique identified by that pivot's index.
    """
    clique_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    @arrow_udf("cells array<int>, clique long")
    def assign_cells(batch: pa.Array) -> pa.Array:
        assignments = []
        for start in range(0, len(batch), VECTORS_PER_CHUNK):
            unit_vectors = Ragged.of(
                batch[start : start + VECTORS_PER_CHUNK]
            ).unit_length()
            points = unit_vectors.columns(0, index.width)
            in_clique = points @ index.pivots.T >= clique_cosine
            cliques = np.where(in_clique, np.arange(len(index.pivots)), NO_CLIQUE)
            fields = [
                index.visited_cells(points),
                cliques.max(axis=1, initial=NO_CLIQUE),
            ]
            assignments.append(pa.StructArray.from_arrays(fields, ["cells", "clique"]))
        return pa.concat_arrays(assignments)

    return vectors.withColumn("place", assign_cells("vector")).select(
        *vectors.columns, "place.*"
    )


def _group_rows_by_cell(rows: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = cells.argsort(kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(rows[order], starts[1:])))


def verify_block(block: pa.Table, threshold: float) -> pa.Table:
    """Verify a block's candidate pairs by cosine similarity and return node degrees and edges.

    For each cell, rows that query it (``visits``) are compared with its indexed rows
    (``resident``).
    """
    points = Ragged.of(block["vector"]).unit_length()
    nodes, copies, cliques = (
        block[name].to_numpy() for name in ("node", "copies", "clique")
    )
    cells = Ragged.of(block["cells"])
    query_cells = Ragged.of(block["visits"])
    nearest_cell = cells.values[cells.starts]
    indexed = np.flatnonzero(block["resident"].to_numpy())
    queries_by_cell = _group_rows_by_cell(query_cells.rows(), query_cells.values)
    query_keys = np.sort(cells.rows() * MAX_CODEBOOK_SIZE**2 + cells.values)

    n_links = np.zeros(len(block), np.int64)
    edges = [_build_star_edges(nodes[:0], nodes[:0])]
    for cell, targets in _group_rows_by_cell(indexed, nearest_cell[indexed]).items():
        queries = queries_by_cell.get(cell, indexed[:0])
        src, dst = np.nonzero(
            points.take(queries).products(points.take(targets)) >= threshold
        )
        src, dst = queries[src], targets[dst]

        # Vectors that query each other's cells match twice. Keep the edge from the smaller node.
        reverse_key = dst * MAX_CODEBOOK_SIZE**2 + nearest_cell[src]
        found_key = query_keys.take(query_keys.searchsorted(reverse_key), mode="clip")
        keep_mask = (found_key != reverse_key) | (nodes[src] < nodes[dst])
        keep_mask &= (cliques[src] != cliques[dst]) | (cliques[dst] == NO_CLIQUE)
        if keep_mask.any():
            src, dst = src[keep_mask], dst[keep_mask]
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
            edges.append(_build_star_edges(nodes[src], nodes[dst]))

    degrees = pa.table({"node": nodes, "n_links": n_links}).filter(n_links > 0)
    return pa.concat_tables(
        [degrees, pa.Table.from_batches(edges)], promote_options="default"
    )


def link_vectors(
    vectors: DataFrame,
    index: MultiIndex,
    threshold: float,
    tile_rows: int,
    block_values: int,
) -> DataFrame:
    """Compare each vector with those indexed in the cells it queries, and summarise the matches.

    ``vectors`` is the materialised result of ``assign_vector_cells``. Pairs are never written out.
    Each output row adds ``n_links`` to a ``node``, with every neighbour weighted by its ``copies``,
    or links the node to a ``parent``, or does both.

    Cells that share a first code form a strip of the grid. A vector queries few strips, so a task
    processes a whole strip, or a block of its cells with about ``block_values`` values, and
    receives each vector once for all of them. A skewed cell is excluded from its block and split
    into tiles of about ``tile_rows`` by ``tile_rows``. Matches within a clique are counted from
    its size, so a clique is never tiled against itself.
    """
    tables = WorkTables(vectors.sparkSession)
    block_rows = max(1, block_values // index.width)
    nearest_cell = col("cells")[0]
    cell = col("cell")
    n_queries = F.sum("visitors")

    def get_strip(cell: Column) -> Column:
        return floor(cell / len(index.codebooks[1]))

    # Plan blocks and tiles from cell counts alone, so the vectors are shuffled only once.
    cell_counts = tables.store(
        vectors.withColumn("cell", explode("cells"))
        .groupBy("label", "cell", "clique")
        .agg(
            F.count("*").alias("visitors"),
            count_if(cell == nearest_cell).alias("residents"),
        ),
        "parties",
    )
    is_skewed = (n_queries / tile_rows * F.sum("residents") > tile_rows) | (
        n_queries > block_rows
    )
    cell_loads = cell_counts.groupBy("label", "cell").agg(
        n_queries.alias("visitors"), is_skewed.alias("is_crowded")
    )
    unskewed_queries = F.sum(when(col("is_crowded"), 0).otherwise(col("visitors")))
    strips = tables.store(
        cell_loads.groupBy("label", get_strip(cell).alias("strip")).agg(
            greatest(ceil(unskewed_queries / block_rows), lit(1)).alias("blocks"),
            collect_list(when(col("is_crowded"), cell)).alias("crowded"),
        ),
        "strips",
    )

    def get_block(cell: Column) -> Column:
        return cell % col("blocks")

    strip_cells = F.filter("cells", lambda cell: get_strip(cell) == col("strip"))
    block_cells = F.filter("calm", lambda cell: get_block(cell) == col("block"))
    block_cols = [
        "label",
        "node",
        "copies",
        "clique",
        "cells",
        "vector",
        "resident",
        "visits",
    ]
    entries = (
        vectors.withColumn(
            "strip", explode(array_distinct(transform("cells", get_strip)))
        )
        .join(strips, ["label", "strip"])
        .withColumn("calm", array_except(strip_cells, "crowded"))
        .withColumn("block", explode(array_distinct(transform("calm", get_block))))
        .withColumns(
            {
                "visits": block_cells,
                "resident": array_contains(block_cells, nearest_cell),
            }
        )
        .select(array("strip", "block").alias("part"), *block_cols)
    )

    skewed_cells = strips.select("label", explode("crowded").alias("cell"))
    skewed_cells = cell_counts.join(skewed_cells, ["label", "cell"])
    queries, targets = (
        skewed_cells.filter(col(side) > 0).select(
            "label",
            "cell",
            col("clique").alias(f"{side}_clique"),
            ceil(col(side) / tile_rows).alias(f"{side}_tiles"),
        )
        for side in ("visitors", "residents")
    )
    to_verify = col("visitors_clique") != col("residents_clique")
    to_verify |= col("visitors_clique") == NO_CLIQUE
    tile_plan = tables.store(
        queries.join(targets, ["label", "cell"]).filter(to_verify), "meetings"
    )
    tile_key = [
        "cell",
        "visitors_clique",
        "visitors_tile",
        "residents_clique",
        "residents_tile",
    ]
    if not tile_plan.isEmpty():
        for side, other, cells in (
            ("visitors", "residents", col("cells")),
            ("residents", "visitors", array(nearest_cell)),
        ):
            tile_cols = {
                f"{side}_tile": pmod(xxhash64("node"), col(f"{side}_tiles")),
                f"{other}_tile": explode(sequence(lit(0), col(f"{other}_tiles") - 1)),
                "resident": lit(side == "residents"),
                "visits": F.slice(array(cell), 1, int(side == "visitors")),
            }
            entries = entries.unionByName(
                vectors.withColumns(
                    {"cell": explode(cells), f"{side}_clique": col("clique")}
                )
                .join(tile_plan, ["label", "cell", f"{side}_clique"])
                .withColumns(tile_cols)
                .select(array(*tile_key).alias("part"), *block_cols)
            )
    verified_links = entries.groupBy("label", "part").applyInArrow(
        lambda block: verify_block(block, threshold),
        "node long, n_links long, parent long",
    )

    members = vectors.filter(col("clique") != NO_CLIQUE)
    cliques = tables.store(
        members.groupBy("label", "clique").agg(
            F.sum("copies").alias("size"), F.min("node").alias("smallest")
        ),
        "cliques",
    )
    clique_links = members.join(cliques, ["label", "clique"]).select(
        "node",
        (col("size") - col("copies")).alias("n_links"),
        nullif("smallest", "node").alias("parent"),
    )
    return verified_links.unionByName(clique_links)


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    target_recall: float = 0.995,
    sample_rows: int = 32_768,
    cell_rows: int = 64,
    tile_rows: int = 1_024,
    block_values: int = 2**22,
    seed: int = 0,
) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least ``threshold``.

    Every vector is indexed and every match is verified in double precision, so there are no false
    positives, and recall is about ``target_recall`` or higher. The index is fitted on
    ``sample_rows`` vectors, with about ``cell_rows`` rows per cell and label. ``label_col=None``
    compares all vectors.

    Returns one row per input row: its id, ``n_links`` (the number of other rows matched directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that
    id). A row matches nothing if its label is null, or its vector is null, empty, zero, or contains
    a null or non-finite value. Short vectors are treated as zero-padded, and a very long vector
    adds only its own size to the cost. Duplicate rows match each other. A row with a null id is
    matched normally, but ``component_id`` is null only if the group has no non-null id. Other
    input columns are ignored. Empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError("threshold and target_recall must be above 0 and at most 1")
    ensure_checkpoint_dir(vectors.sparkSession)

    vector = col(vector_col)
    label = col(label_col) if label_col else lit(0)
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    rows = vectors.select(
        col(id_col).alias("id"),
        label.alias("label"),
        when(is_valid, vector).alias("vector"),
    )
    deduped = (
        rows.filter(col("vector").isNotNull())
        .groupBy("label", "vector")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    tables = WorkTables(vectors.sparkSession)
    distinct = tables.store(deduped, "vectors")

    index = fit_multi_index(
        distinct, threshold, target_recall, sample_rows, cell_rows, seed
    )
    if index is None:
        links = vectors.sparkSession.createDataFrame(
            [], "node long, n_links long, parent long"
        )
    else:
        distinct = tables.store(
            assign_vector_cells(distinct, index, threshold), "vectors"
        )
        links = link_vectors(distinct, index, threshold, tile_rows, block_values)
        links = tables.store(links, "links")
    edges = links.filter(col("parent").isNotNull()).select("node", "parent")
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    # Join rows back to their nodes on a 128-bit hash to avoid shuffling the vectors.
    key = struct(*[xxhash64(lit(salt), "label", "vector") for salt in (1, 2)]).alias(
        "key"
    )
    nodes = distinct.select("node", "first", "copies", key).join(
        degrees, "node", "left"
    )
    linked_nodes = nodes.filter(col("n_links").isNotNull() | (col("copies") > 1))
    groups = with_connected_components(tables.store(linked_nodes, "linked"), edges)

    component_id = coalesce("component_first", "id")
    matched = rows.select("id", key).join(groups, "key", "left")
    return matched.select(
        col("id").alias(id_col),
        (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group, matching within each label."""
    embeddings = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    return group_similar_vectors(embeddings, threshold=0.98)
