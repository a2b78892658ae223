"""A fully connected network trained with parameter averaging.

In each epoch, every partition trains a local copy of the weights with Adam, and the copies are averaged. MLlib's
perceptron lacks dropout and makes a full pass over the data per step, whereas this needs only a few passes in total.
Model size depends on the layer widths and does not grow with the data.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.matrices import logistic, vector_entries
from reeltone.functions.sentiment import sigmoid
from reeltone.functions.vectors import unpack_vector
from reeltone.operators.stages import Stage, with_probability
from reeltone.runtime import create_dataframe

# Adam's decay rates and guard against division by zero (Kingma and Ba, 2015).
MOMENTUM_DECAY = 0.9
SCALE_DECAY = 0.999
EPSILON = 1e-8
# Number of model replicas summed per task in the tree reduce.
MERGE_FAN_IN = 32
# Rows per scoring batch. Each needs dense activations for every layer, far larger than its sparse features.
SCORING_BATCH_SIZE = 256


@dataclass(frozen=True)
class Training:
    epochs: int = 4
    batch_size: int = 128
    step: float = 0.001
    dropout: float = 0.5
    seed: int = 1


def _unpack_layers(weights: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """Split a flat weight array into one matrix view per layer, with the biases in the last row."""
    sizes = [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(widths)]
    return [
        chunk.reshape(-1, width)
        for chunk, width in zip(np.split(weights, np.cumsum(sizes)[:-1]), widths[1:])
    ]


def _initial_weights(widths: Sequence[int], seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    layers = [
        np.append(
            rng.normal(0, math.sqrt(2 / (fan_in + fan_out)), fan_in * fan_out),
            np.zeros(fan_out),
        )
        for fan_in, fan_out in pairwise(widths)
    ]
    return np.concatenate(layers).astype(np.float32)


def _to_dense_matrix(indices: pa.Array, values: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(indices), width), np.float32)
    rows, columns, entries = vector_entries(indices, values)
    matrix[rows, columns] = entries
    return matrix


def _forward(
    inputs: np.ndarray, layers: list[np.ndarray], keep=lambda shape: 1
) -> tuple[list, list, np.ndarray]:
    """Return the layer inputs, hidden activation derivatives and log-odds. `keep` samples the scaled dropout mask."""
    activations, derivatives = [inputs], []
    for layer in layers[:-1]:
        pre_activation = activations[-1] @ layer[:-1] + layer[-1]
        derivatives.append(
            (pre_activation > 0).astype(pre_activation.dtype)
            * keep(pre_activation.shape)
        )
        activations.append(pre_activation * derivatives[-1])
    return activations, derivatives, activations[-1] @ layers[-1][:-1] + layers[-1][-1]


def _log_odds(
    weights: np.ndarray, widths: Sequence[int], indices: pa.Array, values: pa.Array
) -> np.ndarray:
    # Use double precision so that a row's position in the batch has a negligible effect on its score.
    layers = _unpack_layers(weights.astype(np.float64), widths)
    scores = np.empty(len(values))
    for start in range(0, len(values), SCORING_BATCH_SIZE):
        rows = slice(start, start + SCORING_BATCH_SIZE)
        scores[rows] = _forward(
            _to_dense_matrix(indices[rows], values[rows], widths[0]), layers
        )[2].ravel()
    return scores


def _gradient(
    weights: np.ndarray,
    widths: Sequence[int],
    inputs: np.ndarray,
    labels: np.ndarray,
    keep,
) -> np.ndarray:
    """Compute the gradient of the mean log loss for one batch."""
    layers = _unpack_layers(weights, widths)
    gradient = np.empty_like(weights)
    activations, derivatives, scores = _forward(inputs, layers, keep)
    error = (logistic(scores) - labels[:, None]) / len(labels)
    for depth, layer_gradient in reversed(
        list(enumerate(_unpack_layers(gradient, widths)))
    ):
        layer_gradient[:-1], layer_gradient[-1] = activations[
            depth
        ].T @ error, error.sum(axis=0)
        if depth:
            error = error @ layers[depth][:-1].T * derivatives[depth - 1]
    return gradient


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    *,
    start: Broadcast,
    widths: Sequence[int],
    training: Training,
    epoch: int
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng([training.seed, epoch, TaskContext.get().partitionId()])
    weights = start.value.copy()
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    n_rows = n_steps = 0

    def sample_dropout_mask(shape: tuple[int, int]) -> np.ndarray:
        return (rng.random(shape, np.float32) >= training.dropout) / np.float32(
            1 - training.dropout
        )

    for batch in batches:
        n_rows += len(batch)
        for rows in np.array_split(
            rng.permutation(len(batch)), math.ceil(len(batch) / training.batch_size)
        ):
            minibatch = batch.take(rows)
            inputs = _to_dense_matrix(
                minibatch["indices"], minibatch["values"], widths[0]
            )
            gradient = _gradient(
                weights,
                widths,
                inputs,
                minibatch["label"].to_numpy(),
                sample_dropout_mask,
            )
            n_steps += 1
            first_moment += (1 - MOMENTUM_DECAY) * (gradient - first_moment)
            second_moment += (1 - SCALE_DECAY) * (gradient * gradient - second_moment)
            step_size = (
                training.step
                * math.sqrt(1 - SCALE_DECAY**n_steps)
                / (1 - MOMENTUM_DECAY**n_steps)
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + EPSILON)
    yield pa.record_batch({"n_rows": [n_rows], "weights": [weights.tobytes()]})


class DenseNetworkModel(Stage):
    """A fitted network that adds `probability`. Its one-row table stores all layers in `weights` as float32 bytes."""

    def __init__(self, table: DataFrame, widths: Sequence[int]):
        super().__init__()
        self.table = table
        self.widths = list(widths)
        self.weights = table.sparkSession.sparkContext.broadcast(
            np.frombuffer(table.first().weights, np.float32)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights, widths = self.weights, self.widths

        def log_odds(indices: pa.Array, values: pa.Array) -> pa.Array:
            return pa.array(_log_odds(weights.value, widths, indices, values))

        scored = dataset.withColumn(
            "log_odds",
            F.arrow_udf(log_odds, "double")(*unpack_vector(F.col("features"))),
        )
        return with_probability(scored, sigmoid(F.col("log_odds"))).drop("log_odds")

    def settings(self) -> dict:
        return {"widths": self.widths}


class DenseNetwork(Estimator):
    """ReLU layers with dropout and one logistic output, fitted to `features` and a 0/1 `label`."""

    def __init__(
        self,
        n_inputs: int,
        hidden: Sequence[int] = (512, 512),
        training: Training = Training(),
    ):
        super().__init__()
        self.widths = (n_inputs, *hidden, 1)
        self.training = training

    def _fit(self, dataset: DataFrame) -> DenseNetworkModel:
        train_df = dataset.select(
            *unpack_vector(F.col("features")), F.col("label").cast("float")
        )
        weights = _initial_weights(self.widths, self.training.seed)
        for epoch in range(self.training.epochs):
            weights = self._run_epoch(train_df, weights, epoch)
        table = create_dataframe(
            dataset.sparkSession, [(weights.tobytes(),)], "weights BINARY"
        )
        return DenseNetworkModel(table, self.widths)

    def _run_epoch(
        self, train_df: DataFrame, weights: np.ndarray, epoch: int
    ) -> np.ndarray:
        bc_weights = train_df.sparkSession.sparkContext.broadcast(weights)
        train = partial(
            _train_partition,
            start=bc_weights,
            widths=self.widths,
            training=self.training,
            epoch=epoch,
        )
        replicas = train_df.mapInArrow(train, "n_rows BIGINT, weights BINARY").rdd
        depth = max(math.ceil(math.log(replicas.getNumPartitions(), MERGE_FAN_IN)), 1)
        weighted = replicas.map(
            lambda row: (
                row.n_rows,
                row.n_rows * np.frombuffer(row.weights, np.float32),
            )
        )
        n_rows, weighted_sum = weighted.treeReduce(
            lambda a, b: (a[0] + b[0], a[1] + b[1]), depth
        )
        bc_weights.unpersist()
        return weighted_sum / n_rows
