"""Source mixing and shuffled sharding for training data.

Both jobs use only built-in Spark functions, so no text is serialised to Python.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyvane.operators.running import with_running_sum
from tallyvane.sources.storage import ensure_checkpoint_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Below this block count, rounding to whole blocks would move a source too far from its target.
MIN_BLOCKS_PER_SOURCE = 1_000
MAX_BROADCAST_CELLS = 4_000_000
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
POSITION_BITS = 33

Weights = Mapping[str | None, float] | Sequence[float]


# Mixing sources


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, budget_share: float, max_repeats: int
) -> tuple[DataFrame, float]:
    """Allocate the word budget by weight, capping each source at ``max_repeats`` times its size.

    Uses water-filling: uncapped sources split the remaining budget in proportion to their weights,
    and the allocation per unit of weight rises until no more sources hit their cap. Each iteration
    collects two integer aggregates per distinct weight to the driver, regardless of the number of
    sources. Returns the targets and their total.
    """
    source_name = col("source.name")
    if isinstance(weights, Mapping):
        cases = [
            when(source_name.eqNullSafe(key), float(w)) for key, w in weights.items()
        ]
        weight = coalesce(*cases, lit(0.0))
    else:
        sizes = with_running_sum(sizes, "place", lit(1), [source_name.asc_nulls_last()])
        weight = lit([float(w) for w in weights])[(col("place") - 1) % len(weights)]
    sources = sizes.select("source", "source_size", weight.alias("weight")).checkpoint()

    words_per_weight = 0.0
    cap = when(col("weight") > 0, col("source_size") * max_repeats).otherwise(0)
    while True:
        allocation = words_per_weight * col("weight")
        groups = (
            sources.groupBy((cap <= allocation).alias("is_full"), "weight")
            .agg(F.count("*").alias("sources"), F.sum("source_size").alias("words"))
            .collect()
        )
        budget = budget_share * sum(group.words for group in groups)
        capped_words = max_repeats * sum(
            g.words for g in groups if g.is_full and g.weight > 0
        )
        uncapped_weight = math.fsum(
            g.weight * g.sources for g in groups if not g.is_full
        )
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            target = least(cap, allocation).alias("target")
            total = budget if uncapped_weight else capped_words
            return sources.select("source", "source_size", target), total
        words_per_weight = (budget - capped_words) / uncapped_weight


def apportion_blocks(targets: DataFrame, n_blocks: int, n_shards: int) -> DataFrame:
    """Apportion ``n_blocks`` among the sources, shard by shard, using the Sainte-Laguë method.

    Block k of a ``source`` has the quotient ``target / (2k - 1)``. The highest quotients are
    selected, with ties broken by source order. Adding blocks never reduces a source's allocation,
    so each shard takes the next highest quotients and rounding error does not accumulate across
    shards. Returns each source's ``quotas``: its cumulative block count up to each shard.

    With m sources, the method's common divisor lies within m / 2 of the number of blocks. This
    bound decides all but about 2m quotients per shard, so only those are generated. They are
    ranked in range partitions, so no single task processes all sources.
    """
    targets = targets.filter(col("target") > 0)
    n_sources, total = targets.agg(F.count("*"), F.sum("target")).first()
    share = col("target") / lit(total).cast("double")
    shards = col("shard") + 1
    cum_blocks = shards * (n_blocks // n_shards) + least(
        shards, lit(n_blocks % n_shards)
    )
    shard_ids = sequence(lit(0).cast("long"), lit(n_shards - 1))
    bounds = (
        targets.withColumn("shard", explode(shard_ids))
        .withColumn("sure", floor(greatest(cum_blocks - n_sources / 2, lit(0)) * share))
        .withColumn("most", floor((cum_blocks + n_sources / 2) * share) + 1)
    )
    unallocated = bounds.groupBy("shard").agg(
        (cum_blocks - F.sum("sure")).alias("contested")
    )

    candidates = bounds.withColumn("block", explode(sequence(col("sure") + 1, "most")))
    quotient_order = [(col("target") / (2 * col("block") - 1)).desc(), "source"]
    return (
        with_running_sum(candidates, "place", lit(1), quotient_order, ["shard"])
        .join(broadcast(unallocated), "shard")
        .groupBy("shard", "source")
        .agg(
            (F.max("sure") + count_if(col("place") <= col("contested"))).alias("quota")
        )
        .groupBy("source")
        .agg(array_sort(collect_list("quota")).alias("quotas"))
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    n_shards: int = 16,
    block_words: int = 64,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    range_rows: int = 1_024,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Compute how many words to sample from each document, and assign them to shards.

    ``weights`` maps sources to weights, defaulting to 0. If it is a sequence, it is cycled over
    the sources in code point order, nulls last. The budget is ``budget_share`` of the total word
    count. Each source is capped at ``max_repeats`` times its size, and any excess is redistributed
    to the others. ``apportion_blocks`` converts these targets into whole blocks of ``block_words``
    per shard. If a source's target is under ``MIN_BLOCKS_PER_SOURCE`` blocks, its block size is
    rescaled to match the target.

    Each source's documents are ordered by a seeded hash, and that sequence is split into blocks.
    The source's quota is filled from the start of the sequence, wrapping around at the end. Every
    document is therefore equally likely to be sampled, and at most one per source is partial.

    Returns one row per input row: ``document`` (a struct, to avoid name collisions), ``size``,
    ``source_size``, ``target``, ``taken``, and ``copies``, which lists the ``words`` of each
    repeat and the ``shard`` containing its midpoint. ``document`` holds all input columns, or only
    ``columns`` if given. If ``columns`` omits the text, it is read once and never shuffled.

    Null is treated as a regular source. Texts without words have size 0 and no copies, and a long
    text may span many blocks. Duplicate rows and null ids are treated as regular documents. The
    result does not depend on partitioning, and empty input produces empty output.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget_share) < 0 or min(max_repeats, n_shards) < 1:
        raise ValueError(
            "A mix needs weights and a budget of 0 or more, a repeat and a shard"
        )
    if block_words < 1:
        raise ValueError("block_words must be positive")
    ensure_checkpoint_dir(documents.sparkSession)

    # Compute each source's running word count in hash ranges, so large sources do not cause skew.
    n_ranges = documents.count() // range_rows + 1
    hashed = documents.select(
        struct(*(columns or ["*"])).alias("document"),
        col(id_col).alias("id"),
        # Wrap the source in a struct to make the join key null-safe.
        struct(col(source_col).alias("name")).alias("source"),
        regexp_count(coalesce(text_col, lit("")), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        xxhash64(lit(seed), id_col, text_col).alias("draw"),
    ).withColumn("range", floor((col("draw") / 2.0**64 + 0.5) * n_ranges))
    if columns and text_col not in columns:
        hashed = hashed.checkpoint()
    ranges = (
        hashed.groupBy("source", "range").agg(F.sum("size").alias("words")).checkpoint()
    )

    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets, total = _compute_source_targets(sizes, weights, budget_share, max_repeats)
    quotas = apportion_blocks(targets, round(total / block_words), n_shards)
    n_blocks = zeroifnull(array_max("quotas"))
    is_small = col("target") < MIN_BLOCKS_PER_SOURCE * block_words
    allocation = when(is_small, F.round("target").cast("long")).otherwise(
        n_blocks * block_words
    )
    sources = targets.join(quotas, "source", "left").withColumns(
        {
            "selected": least(allocation, col("source_size") * max_repeats),
            "block_size": try_divide(allocation, n_blocks),
        }
    )
    ranges = with_running_sum(ranges, "range_end", col("words"), ["range"], ["source"])
    ranges = ranges.withColumn("range_start", col("range_end") - col("words"))

    running_window = (
        Window.partitionBy("source", "range")
        .orderBy("draw", "id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start_offset = col("range_start") + F.sum("size").over(running_window) - col("size")

    def build_copy(repeat: Column) -> Column:
        offset = col("start") + repeat * col("source_size")
        n_words = least("size", col("selected") - offset)
        midpoint = offset + n_words / 2
        quota_shard = size(
            F.filter("quotas", lambda q: q * col("block_size") <= midpoint)
        )
        # A source with no allocated blocks contributes only a few words, so any shard will do.
        fallback_shard = pmod("draw", lit(n_shards)).cast("int")
        shard = when(col("block_size").isNull(), fallback_shard).otherwise(quota_shard)
        return struct(n_words.alias("words"), shard.alias("shard"))

    candidate_copies = transform(sequence(lit(0), lit(max_repeats - 1)), build_copy)
    sampled_words = aggregate(
        "copies.words", lit(0).cast("long"), lambda total, x: total + x
    )
    return (
        hashed.join(ranges.join(sources, "source"), ["source", "range"], "left")
        .withColumn("start", start_offset)
        .withColumn(
            "copies",
            F.filter(candidate_copies, lambda candidate: candidate["words"] > 0),
        )
        .select(
            "document",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "copies",
        )
    )


def materialise_mix(plan: DataFrame) -> DataFrame:
    """Explode the result of ``plan_mix`` into one row per copy, with its ``repeat`` and ``shard``.

    Input columns with either name are replaced. Texts are never truncated: a source's partial copy
    is kept in full if at least half of it was selected, and dropped otherwise.
    """
    document = col("document").dropFields("repeat", "shard").alias("document")
    return (
        plan.select(document, "size", posexplode("copies").alias("repeat", "copy"))
        .filter(2 * col("copy.words") >= col("size"))
        .select("document.*", "repeat", "copy.shard")
    )


def mix_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    weights: Weights = (5, 2, 1),
) -> DataFrame:
    """Reweight the sources with the corpus size as budget, and report words sampled per document.

    If ``output_dir`` is set, the mixed documents are written there, partitioned by shard.
    """
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    columns = None if output_dir else ["doc_id"]
    plan = plan_mix(
        documents, weights, budget_share=1.0, max_repeats=3, columns=columns
    )
    if output_dir:
        mixed = materialise_mix(plan)
        mixed.write.mode("overwrite").partitionBy("shard").parquet(
            f"{output_dir}/mixed_documents"
        )
    return plan.select("document.doc_id", "size", "source_size", "target", "taken")


# Shuffling into shards (Gustedt, "Efficient Sampling of Random Permutations", 2008)


def sample_hypergeometric(
    good: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of ``good`` items out of ``total`` appear in a sample of size ``draws``.

    The probabilities of consecutive outcomes have a simple ratio, so one pass computes every
    unnormalised log-probability. The Gumbel-max trick, with noise hashed from ``key``, then gives
    an exact sample from the hypergeometric distribution. Outcomes more than ten standard deviations
    from the mean are skipped, because double-precision noise could never select them.
    """
    rate = good / greatest(total, lit(1))
    fraction = draws / greatest(total, lit(1))
    mean = rate * draws
    max_deviation = 10 * sqrt(mean * (1 - rate) * (1 - fraction)) + 20
    lower_bound = greatest(lit(0), draws + good - total, floor(mean - max_deviation))
    upper_bound = least(good, draws, ceil(mean + max_deviation))

    def update_argmax(state: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, outcome), 12) + 0.5) / 2.0**52
        score = state["log_chance"] - log(-log(uniform))
        best = greatest(
            state["best"], struct(score.alias("noisy"), outcome.alias("outcome"))
        )
        remaining_bad = total - good - draws + outcome + 1
        ratio = (good - outcome) / (outcome + 1) * (draws - outcome) / remaining_bad
        next_log_prob = state["log_chance"] + log(ratio)
        return struct(next_log_prob.alias("log_chance"), best.alias("best"))

    initial_best = struct(lit(-math.inf).alias("noisy"), lower_bound.alias("outcome"))
    init = struct(lit(0.0).alias("log_chance"), initial_best.alias("best"))
    return aggregate(sequence(lower_bound, upper_bound), init, update_argmax)["best"][
        "outcome"
    ]


def draw_communication_matrix(
    sizes: DataFrame, n_shards: int, seed: int, bundle_bits: int = 10
) -> DataFrame:
    """Sample the per-shard row ``counts`` for each ``partition``, given its size in ``rows``.

    The matrix follows the distribution induced by a uniform shuffle into equal-sized shards. The
    set of partitions is bisected recursively. At each split, one multivariate hypergeometric sample
    divides every shard's slots between the two halves, so sampling runs in parallel.

    Each row holds a bundle of at most ``2 ** bundle_bits`` partitions. If there are several
    bundles, a bundle-level matrix is sampled first, treating each bundle as one partition.
    """
    zero = lit(0).cast("long")
    agg_exprs = (zeroifnull(expr) for expr in (F.sum("rows"), F.max("partition")))
    n_partitions, n_rows, max_partition_id = sizes.agg(F.count("*"), *agg_exprs).first()
    n_bundles = (max_partition_id >> bundle_bits) + 1
    members = array_sort(collect_list(struct("partition", "rows")))
    bundles = sizes.groupBy(shiftright("partition", bundle_bits).alias("bundle")).agg(
        members.alias("members"), F.sum("rows").alias("rows")
    )
    if n_bundles > 1:
        coarse = bundles.select(col("bundle").alias("partition"), "rows")
        coarse = draw_communication_matrix(
            coarse, n_shards, seed, bundle_bits
        ).checkpoint()
        groups = bundles.join(coarse.withColumnRenamed("partition", "bundle"), "bundle")
    else:
        shard_sizes = transform(
            sequence(lit(0), lit(n_shards - 1)),
            lambda shard: (shard < n_rows % n_shards).cast("long") + n_rows // n_shards,
        )
        groups = bundles.withColumn("counts", shard_sizes)

    def sample_shard_count(state: Column, n_slots: Column) -> Column:
        key = xxhash64("key", size(state["counts"]))
        count = sample_hypergeometric(n_slots, state["places"], state["rows"], key)
        return struct(
            (state["places"] - n_slots).alias("places"),
            (state["rows"] - count).alias("rows"),
            array_append(state["counts"], count).alias("counts"),
        )

    half = ceil(size("members") / 2).cast("int")
    init = struct(
        aggregate("counts", zero, lambda total, x: total + x).alias("places"),
        aggregate("left.rows", zero, lambda total, x: total + x).alias("rows"),
        array().cast("array<long>").alias("counts"),
    )
    left_counts = aggregate("counts", init, sample_shard_count)["counts"]
    right_counts = zip_with("counts", "drawn", lambda n_slots, n_used: n_slots - n_used)
    halves = array(
        struct(col("left").alias("members"), col("drawn").alias("counts")),
        struct(
            F.slice("members", half + 1, half).alias("members"),
            right_counts.alias("counts"),
        ),
    )
    parallelism = sizes.sparkSession.sparkContext.defaultParallelism
    for level in range(min(max(n_partitions - 1, 0).bit_length(), bundle_bits)):
        if level % 4 == 3:
            groups = groups.repartition(
                min(n_bundles * 2**level, parallelism), "members"
            )
        groups = (
            groups.withColumn("left", F.slice("members", 1, half))
            .withColumn("key", xxhash64(lit(seed), "members"))
            .withColumn("drawn", left_counts)
            .select(inline(halves))
            .filter(size("members") > 0)
        )
    return groups.select(explode("members.partition").alias("partition"), "counts")


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, segment_rows: int = 256
) -> DataFrame:
    """Shuffle a DataFrame uniformly into shards whose row counts differ by at most one.

    Each input partition is permuted and split into runs sized by its row of the communication
    matrix. The runs are exchanged, and each shard is permuted again in random segments of about
    ``segment_rows`` rows, so that no task holds a whole shard.

    Adds ``shard`` and ``slot`` (a contiguous, zero-based index within the shard), replacing input
    columns with those names. Assignment ignores row values, so nulls and long texts need no special
    handling and duplicate rows are placed separately. With fewer rows than shards, the last shards
    are empty. The result is deterministic for a given seed and input partitions.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    ensure_checkpoint_dir(df.sparkSession)

    # Checkpoint to pin the partitions, so the row counts stay valid if an executor is lost.
    permuted = (
        df.drop("shard", "slot")
        .select(struct("*").alias("row"))
        .withColumn("draw", xxhash64(lit(seed), monotonically_increasing_id()))
        .sortWithinPartitions("draw")
        .select("row", monotonically_increasing_id().alias("address"))
        .checkpoint()
        .withColumn("partition", shiftright("address", POSITION_BITS))
    )
    sizes = permuted.groupBy("partition").agg(F.count("*").alias("rows")).checkpoint()
    n_partitions, n_rows = sizes.agg(F.count("*"), zeroifnull(F.sum("rows"))).first()
    matrix = draw_communication_matrix(sizes, n_shards, seed)

    run_starts = aggregate(
        "counts",
        array(lit(0).cast("long")),
        lambda starts, count: array_append(starts, element_at(starts, -1) + count),
    )
    runs = matrix.select("partition", run_starts.alias("run_starts")).checkpoint()
    if n_partitions * n_shards <= MAX_BROADCAST_CELLS:
        runs = broadcast(runs)

    position = col("address") % 2**POSITION_BITS
    n_segments = n_rows // (n_shards * segment_rows) + 1
    assigned = (
        permuted.join(runs, "partition")
        .select(
            "row",
            (size(F.filter("run_starts", lambda start: start <= position)) - 1).alias(
                "shard"
            ),
            xxhash64(lit(seed), lit("arrival"), "address").alias("draw"),
        )
        .withColumn("segment", floor((col("draw") / 2.0**64 + 0.5) * n_segments))
    )
    segments = assigned.groupBy("shard", "segment").count()
    segments = with_running_sum(
        segments, "stop", col("count"), ["segment"], ["shard"]
    ).select("shard", "segment", (col("stop") - col("count")).alias("first_slot"))
    slot_offset = (
        row_number().over(Window.partitionBy("shard", "segment").orderBy("draw")) - 1
    )
    return (
        assigned.withColumn("place", slot_offset)
        .join(segments, ["shard", "segment"], "left")
        .select("row.*", "shard", (col("first_slot") + col("place")).alias("slot"))
    )


def shard_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_shards: int = 16,
) -> DataFrame:
    """Shuffle all documents into shards of equal row count, and return the shard manifest.

    ``size`` is the text's byte length plus a newline, and ``text_crc32`` is its checksum (a null
    text is treated as empty). ``law`` names the balancing criterion. ``grown_shard``, a document's
    shard after adding one more shard, is null because changing the shard count gives an unrelated
    shuffle. If ``output_dir`` is set, the shards are written there.
    """
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    sharded = shuffle_into_shards(documents, n_shards)
    if output_dir:
        sorted_df = sharded.sortWithinPartitions("shard", "slot")
        sorted_df.write.mode("overwrite").partitionBy("shard").parquet(
            f"{output_dir}/shards"
        )
        sharded = spark.read.schema(sharded.schema).parquet(f"{output_dir}/shards")

    text = coalesce("text", lit(""))
    return sharded.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
