"""Train MLlib's multilayer perceptron without materialising a feature vector per example.

MLlib caches every example as a vector of doubles. However, most of a view's features depend only on
its post, and the first layer is linear. Each block of examples therefore stores a post once, and
each pass computes the first layer and its gradient once per post. The remaining features have low
cardinality and are dictionary-encoded.

The architecture, scaling, initial weights and loss match MLlib's, and the optimiser is likewise
full-batch L-BFGS. The result is an MLlib model.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyvane.functions.matrices import to_list_array, to_matrix
from tallyvane.operators.array_sums import sum_arrays
from tallyvane.sources.storage import WorkTables

ROWS_PER_BLOCK = 2**16
# Matrices with this many rows fit in the CPU cache.
ROWS_PER_CHUNK = 2**13

# Number of L-BFGS correction pairs to keep, and maximum number of trials per line search.
LBFGS_HISTORY_SIZE = 10
MAX_BACKTRACKING_STEPS = 20

Layers = list[tuple[np.ndarray, np.ndarray]]


class NetworkInputs(NamedTuple):
    """The source of each feature: the examples themselves, or a lookup table joined on ``key``.

    ``own`` (per-example) and ``shared`` (per-key) map feature indices to non-null double columns.
    ``table`` has one row for every join key in the examples. Keys must not be null.
    """

    own: Mapping[int, str]
    key: str
    table: DataFrame
    shared: Mapping[int, str]


def _materialise_blocks(
    examples_df: DataFrame, inputs: NetworkInputs, label_col: str
) -> DataFrame:
    """Pack examples and their lookup rows into blocks by key, salting hot keys across blocks."""
    spark, key = examples_df.sparkSession, inputs.key
    work_tables = WorkTables(spark)
    own_cols = list(inputs.own.values())
    shared_cols = list(inputs.shared.values())
    key_counts_df = work_tables.store(examples_df.groupBy(key).count(), "sizes")
    n_blocks = math.ceil(key_counts_df.agg(F.sum("count")).first()[0] / ROWS_PER_BLOCK)
    hot_keys_df = key_counts_df.filter(col("count") > ROWS_PER_BLOCK)
    hot_keys_df = broadcast(
        hot_keys_df.select(key, ceil(col("count") / ROWS_PER_BLOCK).alias("lanes"))
    )
    n_salts = coalesce("lanes", lit(1))
    block_id = pmod(xxhash64(key) % n_blocks + col("lane"), lit(n_blocks)).alias(
        "block"
    )

    def pack_block(rows: pa.Table, lookup: pa.Table) -> pa.Table:
        def downcast(indices: pa.Array) -> np.ndarray:
            return indices.to_numpy().astype(
                np.min_scalar_type(pc.max(indices).as_py())
            )

        if not len(rows):
            return pa.table({"block": pa.array([], pa.binary())})
        encoded = [rows[name].combine_chunks().dictionary_encode() for name in own_cols]
        columns = [
            (column.dictionary.to_numpy(), downcast(column.indices))
            for column in encoded
        ]
        shared_features = np.array([lookup[name].to_numpy() for name in shared_cols])
        key_indices = downcast(pc.index_in(rows[key], lookup[key]))
        labels = downcast(rows[label_col])
        return pa.table(
            {"block": [pickle.dumps((labels, columns, key_indices, shared_features))]}
        )

    n_partitions = max(spark.sparkContext.defaultParallelism, math.ceil(n_blocks / 16))
    salted_df = (
        examples_df.join(hot_keys_df, key, "left")
        .withColumn("lane", pmod(xxhash64(*own_cols, spark_partition_id()), n_salts))
        .select(block_id, key, label_col, *own_cols)
        .repartition(n_partitions, "block")
    )
    replicated_lookup_df = (
        inputs.table.join(hot_keys_df, key, "left")
        .withColumn("lane", explode(sequence(lit(0), n_salts - 1)))
        .select(block_id, key, *shared_cols)
        .repartition(n_partitions, "block")
    )
    cogrouped = salted_df.groupBy("block").cogroup(
        replicated_lookup_df.groupBy("block")
    )
    return work_tables.store(
        cogrouped.applyInArrow(pack_block, "block binary"), "blocks"
    )


def _unpack_layers(weights: np.ndarray, sizes: Sequence[int]) -> Layers:
    """Return each layer's (outputs x inputs) matrix and biases as views of MLlib's flat weights."""
    layers, start = [], 0
    for n_in, n_out in pairwise(sizes):
        rows = weights[start : (start := start + (n_in + 1) * n_out)].reshape(-1, n_out)
        layers.append((rows[:-1].T, rows[-1][:, None]))
    return layers


def _fold_scaling_into_layers(
    layers: Layers, means: np.ndarray, scales: np.ndarray
) -> Layers:
    """Fold centring and scaling into the first layer so that the network accepts raw inputs."""
    matrix = layers[0][0] * scales
    return [(matrix, layers[0][1] - matrix @ means[:, None]), *layers[1:]]


def _deterministic_matmul(matrix: np.ndarray, rows: Sequence[np.ndarray]) -> np.ndarray:
    """Multiply matrices in a fixed summation order, so identical examples get identical scores."""
    return sum(weights[:, None] * row for weights, row in zip(matrix.T, rows))


def _forward(
    preactivations: np.ndarray, layers: Layers, matmul: Callable = np.matmul
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run the forward pass and return the hidden activations and logits.

    ``preactivations`` is the first layer's linear output, with one column per example.
    """
    hidden = []
    for matrix, biases in layers[1:]:
        hidden.append((1 + np.tanh(preactivations / 2)) / 2)
        preactivations = matmul(matrix, hidden[-1]) + biases
    return hidden, preactivations[1] - preactivations[0]


def _iter_chunks(
    columns: Sequence[tuple], n_rows: int
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, n_rows, ROWS_PER_CHUNK):
        rows = slice(start, start + ROWS_PER_CHUNK)
        yield rows, np.array([values.take(codes[rows]) for values, codes in columns])


def _compute_moments(
    block: tuple, slots: tuple[list[int], list[int]], centre: np.ndarray
) -> np.ndarray:
    """Return the count, sum and sum of squares of each feature's deviations from ``centre``."""
    _, columns, key_indices, shared_features = block
    columns = [*columns, *((values, key_indices) for values in shared_features)]
    moments = np.zeros((3, len(centre)))
    key_counts = np.bincount(key_indices, minlength=shared_features.shape[1])
    for slot, (values, codes) in zip([*slots[0], *slots[1]], columns):
        counts = key_counts if codes is key_indices else np.bincount(codes)
        moments[:, slot] = [
            counts @ (values - centre[slot]) ** power for power in range(3)
        ]
    return moments


def _compute_loss_and_gradient(
    block: tuple,
    slots: tuple[list[int], list[int]],
    layers: Layers,
    sizes: Sequence[int],
) -> np.ndarray:
    """Return a block's total log loss, followed by its gradient in flat weight order."""
    (labels, columns, key_indices, shared_features), (own_slots, shared_slots) = (
        block,
        slots,
    )
    result = np.zeros(1 + sum((n_in + 1) * n_out for n_in, n_out in pairwise(sizes)))
    gradients, (first_weights, first_biases) = (
        _unpack_layers(result[1:], sizes),
        layers[0],
    )
    key_sums, deltas = first_weights[
        :, shared_slots
    ] @ shared_features + first_biases, np.empty((sizes[1], len(labels)))
    for rows, values in _iter_chunks(columns, len(labels)):
        hidden, logits = _forward(
            first_weights[:, own_slots] @ values
            + key_sums.take(key_indices[rows], axis=1),
            layers,
        )
        result[0] += (
            np.log1p(np.exp(-abs(logits))) + logits.clip(0) - labels[rows] * logits
        ).sum()
        delta = np.outer([-1, 1], (1 + np.tanh(logits / 2)) / 2 - labels[rows])
        for outputs, (weights, _), layer_grads in zip(
            hidden[::-1], layers[::-1], gradients[::-1]
        ):
            layer_grads[0][:] += delta @ outputs.T
            layer_grads[1][:] += delta.sum(axis=1, keepdims=True)
            delta = weights.T @ delta * outputs * (1 - outputs)
        gradients[0][0][:, own_slots] += delta @ values.T
        deltas[:, rows] = delta
    deltas = np.array(
        [np.bincount(key_indices, delta, shared_features.shape[1]) for delta in deltas]
    )
    gradients[0][0][:, shared_slots] = deltas @ shared_features.T
    gradients[0][1][:] = deltas.sum(axis=1, keepdims=True)
    return result


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a line search based on the Wolfe conditions."""
    (loss, gradient), history = objective(point), []
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] ** 2).sum()
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        if not (slope := gradient @ direction) < 0:
            break

        step_size = 1.0 if history else 1 / np.linalg.norm(direction)
        accepted = None
        for _ in range(MAX_BACKTRACKING_STEPS):
            trial = objective(point + step_size * direction)
            if trial[0] <= loss + 1e-4 * step_size * slope:
                accepted = step_size * direction, *trial
                if trial[1] @ direction >= 0.9 * slope:
                    break
                step_size *= 1.5
            elif accepted:
                break
            else:
                step_size /= 2
        if not accepted:
            break
        step = accepted[0]
        grad_diff = accepted[2] - gradient
        if step @ grad_diff > 0:
            history = [*history, (step, grad_diff)][-LBFGS_HISTORY_SIZE:]
        point, (loss, gradient) = point + step, accepted[1:]
    return point


def fit_network(
    pipeline: Pipeline, examples_df: DataFrame, inputs: NetworkInputs, label_col: str
) -> PipelineModel:
    """Fit a centring ``StandardScaler`` and a perceptron on examples with a 0/1 label.

    Requires at least one example, one per-example feature and one shared feature.
    """
    scaler, perceptron = pipeline.getStages()
    sizes = perceptron.getLayers()
    slots = (list(inputs.own), list(inputs.shared))
    blocks_df = _materialise_blocks(examples_df, inputs, label_col).persist()

    def sum_blocks(
        block_fn: Callable[[tuple], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                block_fn(pickle.loads(pickled.as_buffer())) for pickled in batch[0]
            )

        return sum_arrays(blocks_df, sum_batch, shape)

    # The second pass corrects rounding error from the first, so constant features get zero variance.
    means = np.zeros(sizes[0])
    for _ in range(2):
        counts, sums, sum_squares = sum_blocks(
            partial(_compute_moments, slots=slots, centre=means), (3, sizes[0])
        )
        means = means + sums / counts
    stddevs = np.sqrt((sum_squares - sums**2 / counts).clip(0) / (counts - 1).clip(1))
    stddevs[stddevs <= 1e-12 * abs(means)] = 0
    scales = np.divide(1, stddevs, out=np.zeros(sizes[0]), where=stddevs > 0)

    def build_mllib_model(params: Mapping) -> PipelineModel:
        """Fit with zero iterations on two synthetic rows that reproduce the scaler statistics."""
        rows = [
            (n, Vectors.dense(means + (n - 0.5) * math.sqrt(2) * stddevs))
            for n in (0, 1)
        ]
        rows = examples_df.sparkSession.createDataFrame(
            rows, ["label", scaler.getInputCol()]
        )
        return Pipeline(stages=[scaler, perceptron.copy(params).setMaxIter(0)]).fit(
            rows.coalesce(1)
        )

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        layers = _fold_scaling_into_layers(
            _unpack_layers(weights, sizes), means, scales
        )
        block_fn = partial(
            _compute_loss_and_gradient, slots=slots, layers=layers, sizes=sizes
        )
        result = sum_blocks(block_fn, (1 + len(weights),)) / counts[0]
        weight_grad, bias_grad = _unpack_layers(result[1:], sizes)[0]
        weight_grad[:] = (weight_grad - bias_grad * means) * scales
        return result[0], result[1:]

    initial_weights = build_mllib_model({}).stages[1].weights.toArray()
    weights = _minimise_lbfgs(
        evaluate_objective, initial_weights, perceptron.getMaxIter()
    )
    blocks_df.unpersist()
    return build_mllib_model({perceptron.initialWeights: Vectors.dense(weights)})


def score_with_network(
    model: PipelineModel, examples_df: DataFrame, inputs: NetworkInputs, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the predicted probability of label 1.

    The shared features' contribution to the first layer is computed only once per key.
    """
    scaler, perceptron = model.stages
    stddevs = scaler.std.toArray()
    weights = perceptron.weights.toArray()
    scales = np.divide(1, stddevs, out=np.zeros(len(stddevs)), where=stddevs > 0)
    layers = _fold_scaling_into_layers(
        _unpack_layers(weights, perceptron.getLayers()), scaler.mean.toArray(), scales
    )
    own_weights, shared_weights = (
        layers[0][0][:, list(slots)] for slots in (inputs.own, inputs.shared)
    )

    @arrow_udf("array<double>")
    def compute_key_sums(*columns: pa.Array) -> pa.Array:
        return to_list_array(
            (
                _deterministic_matmul(shared_weights, [c.to_numpy() for c in columns])
                + layers[0][1]
            ).T
        )

    @arrow_udf("double")
    def predict_probability(sums: pa.Array, *columns: pa.Array) -> pa.Array:
        sums = to_matrix(sums).T + _deterministic_matmul(
            own_weights, [c.to_numpy() for c in columns]
        )
        _, logits = _forward(sums, layers, _deterministic_matmul)
        return pa.array((1 + np.tanh(logits / 2)) / 2)

    key_sums_df = inputs.table.select(
        inputs.key, compute_key_sums(*inputs.shared.values()).alias("_sums")
    )
    key_sums_df = WorkTables(examples_df.sparkSession).store(key_sums_df, "sums")
    joined_df = examples_df.join(key_sums_df, inputs.key)
    return joined_df.select(
        *examples_df.columns,
        predict_probability("_sums", *inputs.own.values()).alias(output_col),
    )
