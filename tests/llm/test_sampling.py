import heapq
import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyvane.llm import sampling as jobs
from tests.llm.support import with_clashing_columns
from tests.support import SMALL_DIR

SOURCED_SCHEMA = "doc_id long, text string, source string"


def reference_redistributed_targets(sizes: dict) -> dict:
    """Compute targets from weights 5, 2, 1 in name order, iteratively redistributing any excess over 3 repeats."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        words_per_weight = (
            sum(sizes.values()) - sum(capped.values())
        ) / uncapped_weight
        targets = {
            name: words_per_weight * weights[name]
            for name in names
            if name not in capped
        }
        newly_capped = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_quotas_match_sequential_block_allocation(spark):
    targets = {
        "a": 5_300.0,
        "b": 2_400.0,
        "c": 2_400.0,
        "d": 7.0,
        "e": 90_000.0,
        "f": 0.5,
    }
    targets_df = spark.createDataFrame(targets.items(), "source string, target double")
    for n_blocks, ends in ((3, [1, 2, 3, 3]), (10_001, [2_501, 5_001, 7_501, 10_001])):
        heap, allocations = (
            sorted((-target, name, 1) for name, target in targets.items()),
            [],
        )
        for _ in range(n_blocks):
            _, name, block = heap[0]
            allocations.append(name)
            heapq.heapreplace(heap, (-targets[name] / (2 * block + 1), name, block + 1))
        expected = {
            name: [allocations[:end].count(name) for end in ends] for name in targets
        }
        assert (
            dict(jobs.apportion_blocks(targets_df, n_blocks, 4).collect()) == expected
        )


def test_mix_meets_targets_and_writes_whole_documents(spark, tmp_path):
    documents = pd.read_parquet(f"{SMALL_DIR}/documents.parquet")
    actual = documents.merge(
        jobs.mix_sources(spark, SMALL_DIR, str(tmp_path)).toPandas()
    )
    assert actual["size"].tolist() == [
        len(text.encode().split()) for text in documents.text
    ]
    by_source = actual.groupby("source")
    targets = reference_redistributed_targets(by_source["size"].sum().to_dict())
    assert actual.source_size.equals(by_source["size"].transform("sum"))
    assert actual.target.tolist() == pytest.approx(actual.source.map(targets).tolist())
    assert by_source.taken.sum().to_dict() == pytest.approx(targets, rel=0.002)
    assert (actual.taken <= 3 * actual["size"]).all()
    assert (actual.taken % actual["size"] > 0).groupby(actual.source).sum().max() == 1

    stored = pd.read_parquet(tmp_path / "mixed_documents").merge(
        actual[["doc_id", "text", "size"]]
    )
    copies = actual.doc_id.map(stored.doc_id.value_counts()).fillna(0)
    assert ((copies - actual.taken / actual["size"]).abs() <= 0.5).all()
    shard_words = stored.groupby("shard", observed=True)["size"].sum()
    assert len(shard_words) == 16 and shard_words.max() < 2 * shard_words.min()


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, like_a_cluster):
    rows = [(i, "word " * (1 + i % 9), "hot") for i in range(600)]
    rows += [(700, "a\tb\u00a0c\n", None), (None, "x y", None)]
    rows += [(701, "long " * 20_000, "\uffff")]
    rows += [(702, None, "empty"), (703, " ", "empty"), (704, "", "hot")] + [
        (705, "z z", "😀")
    ] * 3
    documents = with_clashing_columns(spark.createDataFrame(rows, SOURCED_SCHEMA))

    def collect_allocations(plan):
        allocations = plan.select(
            "document.doc_id", "document.source", "target", "taken"
        )
        return Counter(allocations.collect())

    plan = jobs.plan_mix(documents, (5, 2, 1))
    actual = collect_allocations(plan)
    totals = Counter()
    assert actual == collect_allocations(
        jobs.plan_mix(documents.repartition(3), (5, 2, 1), range_rows=20)
    )
    assert actual.total() == len(rows)
    targets = reference_redistributed_targets(
        {"hot": 2_991, None: 4, "\uffff": 20_000, "empty": 0, "😀": 6}
    )
    for row in actual.elements():
        assert row.target == pytest.approx(targets[row.source])
        totals[row.source] += row.taken
    assert dict(totals) == pytest.approx(targets, abs=1)
    copies = Counter(
        row.doc_id
        for row in jobs.materialise_mix(plan).select("doc_id", "repeat").collect()
    )
    assert (copies[None], copies[702], copies[704], copies[705]) == (3, 0, 0, 9)


def test_thousands_of_sources_meet_their_targets_and_quotas(spark, like_a_cluster):
    sizes = {f"host-{n}": 1 + 40_000 // (n + 1) for n in range(2_000)}
    rows = [(n, "word " * size, name) for n, (name, size) in enumerate(sizes.items())]
    plan = jobs.plan_mix(
        spark.createDataFrame(rows, SOURCED_SCHEMA), (5, 2, 1), columns=["source"]
    )
    actual = plan.select("document.source", "target", "taken").collect()
    targets = reference_redistributed_targets(sizes)
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert {row.source: row.taken for row in actual} == pytest.approx(targets, abs=0.51)

    quotients = [
        (-t / (2 * k + 1), name) for name, t in targets.items() for k in range(40)
    ]
    allocations = [name for _, name in heapq.nsmallest(5_000, quotients)]
    cumulative_counts = Counter(allocations[:2_500]), Counter(allocations)
    targets_df = spark.createDataFrame(
        [(n, float(t)) for n, t in targets.items()], ["source", "target"]
    )
    quotas = dict(jobs.apportion_blocks(targets_df, 5_000, 2).collect())
    assert quotas == {
        name: [counts[name] for counts in cumulative_counts] for name in targets
    }


def test_oversized_budget_caps_weighted_sources_at_max_repeats(spark):
    rows = [(n, "two words", "abc"[n % 3]) for n in range(30)]
    plan = jobs.plan_mix(
        spark.createDataFrame(rows, SOURCED_SCHEMA), {"a": 0.7, "b": 0.1}, 50.0
    )
    actual = set(plan.select("document.source", "target", "taken").collect())
    assert actual == {("a", 60, 6), ("b", 60, 6), ("c", 0, 0)}


def test_tiny_source_preserves_block_alignment_of_other_sources(spark):
    rows = [(i, "word " * (900 + i), "ab"[i % 2]) for i in range(200)] + [
        (200, "x y", "tiny")
    ]
    documents = spark.createDataFrame(rows, SOURCED_SCHEMA)
    plan = jobs.plan_mix(documents, (5, 2, 1), block_words=50, columns=["source"])
    assert "text" not in plan.schema.simpleString()
    totals = (
        plan.groupBy("document.source").agg(F.sum("taken"), F.max("target")).collect()
    )
    actual = {source: (taken, target) for source, taken, target in totals}
    assert actual.pop("tiny") == (6, 6)
    assert all(
        taken % 50 == 0 and 0 < abs(taken - target) < 50
        for taken, target in actual.values()
    )
    assert {row.shard for row in jobs.materialise_mix(plan).collect()} == set(range(16))


def test_named_weights_and_seed_determine_sampled_documents(spark):
    rows = [(i, "two words", "abc"[i % 3]) for i in range(300)]
    documents = spark.createDataFrame(rows, SOURCED_SCHEMA)
    mixes = [
        jobs.materialise_mix(
            jobs.plan_mix(documents, {"a": 3, "b": 1}, 0.2, seed=seed)
        ).toPandas()
        for seed in (0, 1)
    ]
    assert [Counter(mix.source) for mix in mixes] == [{"a": 45, "b": 15}] * 2
    assert set(mixes[0].doc_id) != set(mixes[1].doc_id)


def test_mixing_and_sharding_handle_empty_input(spark):
    empty_df = spark.createDataFrame([], SOURCED_SCHEMA)
    assert jobs.materialise_mix(jobs.plan_mix(empty_df, (5, 2, 1))).isEmpty()
    assert jobs.shuffle_into_shards(empty_df, 4).isEmpty()


def test_hypergeometric_samples_match_expected_distribution(spark):
    def sample(successes, population, draws, n_samples):
        params = [lit(value).cast("long") for value in (successes, population, draws)]
        samples_df = spark.range(n_samples).select(
            jobs.sample_hypergeometric(*params, col("id"))
        )
        return np.array(samples_df.collect()).ravel()

    pmf = [math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(8)]
    assert np.bincount(sample(7, 12, 8, 20_000)) / 20_000 == pytest.approx(
        pmf, abs=0.012
    )
    assert set(sample(0, 0, 0, 3)) == {0} and set(sample(4, 9, 9, 3)) == {4}
    large_population_samples = sample(10**10, 4 * 10**10, 10**4, 400)
    assert large_population_samples.mean() == pytest.approx(2_500, abs=8)
    assert large_population_samples.std() == pytest.approx(
        math.sqrt(10**4 * 3 / 16), rel=0.15
    )


@pytest.mark.parametrize("bundle_bits", [10, 4])
def test_communication_matrix_has_exact_marginals_and_expected_variance(
    spark, bundle_bits
):
    sizes = [(3 * i, 9_000 if i == 0 else 100) for i in range(150)]
    sizes_df = spark.createDataFrame(sizes, "partition long, rows long")
    rows = sorted(jobs.draw_communication_matrix(sizes_df, 7, 0, bundle_bits).collect())
    matrix = np.array([row.counts for row in rows])
    assert [(row.partition, sum(row.counts)) for row in rows] == sizes
    assert matrix.sum(axis=0).tolist() == [3_415] * 2 + [3_414] * 5
    assert matrix[1:].var() == pytest.approx(100 * 6 / 49, rel=0.15)


def test_shuffle_is_exact_uniform_and_reproducible(spark, like_a_cluster):
    df = with_clashing_columns(spark.range(5_003, numPartitions=6).toDF("number"))

    def shuffle(seed):
        shuffled = jobs.shuffle_into_shards(df, 5, seed, segment_rows=50)
        return (
            shuffled.select("number", "shard", "slot").toPandas().sort_values("number")
        )

    actual = shuffle(0)
    slots = actual.groupby("shard").slot.apply(sorted).tolist()
    assert slots == [list(range(1_001))] * 3 + [list(range(1_000))] * 2
    assert actual.number.tolist() == list(range(5_003))
    assert np.abs(actual.corr().number[["shard", "slot"]]).max() < 0.05
    assert (actual.shard.diff() == 0).mean() == pytest.approx(0.2, abs=0.03)
    assert np.array_equal(shuffle(0), actual) and not np.array_equal(shuffle(1), actual)


def test_shuffle_statistics_match_uniform_random_permutation(spark):
    """Compare shard assignment and row adjacency statistics against NumPy permutations."""
    df = spark.range(240, numPartitions=4)
    rng = np.random.default_rng(0)

    def compute_stats(order: np.ndarray) -> list[float]:
        partitions = order // 60
        shards = np.arange(240) // 80
        count_variance = np.bincount(partitions * 3 + shards, minlength=12).var()
        return [
            count_variance,
            (np.diff(partitions) == 0).mean(),
            (np.diff(order) > 0).mean(),
        ]

    baseline = np.array([compute_stats(rng.permutation(240)) for _ in range(2_000)])
    actual = []
    for seed in range(6):
        shuffled = jobs.shuffle_into_shards(df, 3, seed, segment_rows=16)
        actual.append(
            compute_stats(
                shuffled.toPandas().sort_values(["shard", "slot"]).id.to_numpy()
            )
        )
    standard_errors = baseline.std(axis=0) / math.sqrt(len(actual))
    assert (
        np.abs(np.mean(actual, axis=0) - baseline.mean(axis=0)) < 3 * standard_errors
    ).all()


def test_manifest_matches_written_shards(spark, tmp_path):
    texts = [None, "", "żółć", "same", "same", "long " * 200_000]
    rows = [(None if text == "same" else i, text, None) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SOURCED_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    manifest = jobs.shard_documents(spark, str(tmp_path), str(tmp_path)).collect()

    stored = {
        row.shard: row.text
        for row in spark.read.parquet(f"{tmp_path}/shards").collect()
    }
    assert sorted(stored) == list(range(6)) and Counter(stored.values()) == Counter(
        texts
    )
    for row in manifest:
        content = (stored[row.shard] or "").encode()
        assert row[1:] == (
            len(content) + 1,
            zlib.crc32(content),
            "rows",
            row.shard,
            0,
            None,
        )
