"""L2-regularised logistic regression on sparse vectors, using few passes over the data.

Each pass collects one model-sized gradient to the driver. Collinear indicator features, such as an airport, its city
and its state, make plain L-BFGS take hundreds of passes, and more as the row count grows. So Spark first computes the
Gram matrix of the most frequent features, which is used to precondition L-BFGS (Nocedal and Wright 2006, 7.2).
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristwork.operators.models.logistic import LogisticFit
from gristwork.runtime import materialize, compute_partition_count

BLOCK_ROWS = 1 << 14
# Each task emits a model-sized partial sum, so tasks are large to amortise that cost.
ROWS_PER_TASK = 1 << 22
# Maximum number of features in the Gram matrix. The L2 penalty conditions rarer features well enough.
COUPLED_PLACES = 2048
# Spark reduces partial sums in chunks of this many values, unless the combined output of all tasks fits in one chunk.
STRIPE = 1 << 16
LBFGS_HISTORY_SIZE = 10

_Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
_BLOCK_DTYPES = {
    "labels": np.int8,
    "lengths": np.int32,
    "places": np.int32,
    "scaled": np.int32,
    "scales": np.float64,
}
_SUMS_SCHEMA = "start bigint, sums binary"


def fit_sparse_logistic(
    points: DataFrame, n_rows: int, n_features: int, max_iter: int, tolerance: float
) -> LogisticFit:
    """Minimise the total log loss plus half the squared L2 norm of the weights. The intercept is not penalised.

    ``points`` has ``n_rows`` rows with an ``id``, ``indices`` below ``n_features``, their ``values``, and a ``label`` of
    0 or 1; both labels must be present. The fit converges when the next step's expected relative improvement is at most
    ``tolerance`` and no weight would change by more than ``sqrt(tolerance)``.
    """
    blocks = _SparseBlockTable.deal(points, n_rows, n_features)
    penalty_mask = np.append(np.ones(n_features), 0)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = blocks.total(_SparseBlock.add_slopes, weights, n_features + 2)
        return (
            sums[-1] + penalty_mask @ weights**2 / 2,
            sums[:-1] + penalty_mask * weights,
        )

    squared_sums, (n_positive,) = np.split(
        blocks.total(_SparseBlock.add_squares, None, n_features + 2), [n_features + 1]
    )
    variance = n_positive / n_rows * (1 - n_positive / n_rows)
    top_features = np.argsort(-squared_sums, kind="stable")[:COUPLED_PLACES]
    gram_features = np.union1d(
        top_features[variance * squared_sums[top_features] > 1], [n_features]
    )
    gram_index = np.full(n_features + 1, -1)
    gram_index[gram_features] = np.arange(len(gram_features))
    cross_products = blocks.total(
        _SparseBlock.add_products, gram_index, len(gram_features) ** 2
    ).reshape(len(gram_features), -1)
    hessian_diag = variance * squared_sums + penalty_mask
    inverse_hessian = np.linalg.inv(
        variance * (cross_products + cross_products.T)
        + np.diag(hessian_diag[gram_features])
    )

    def precondition(gradient: np.ndarray) -> np.ndarray:
        step = gradient / hessian_diag
        step[gram_features] = np.einsum(
            "ij,j->i", inverse_hessian, gradient[gram_features]
        )
        return step

    initial_weights = np.append(
        np.zeros(n_features), math.log(n_positive / (n_rows - n_positive))
    )
    weights, loss, iterations = _minimise_lbfgs(
        objective, initial_weights, precondition, max_iter, tolerance
    )
    return LogisticFit.of(weights[None, :-1], weights[-1:], loss, iterations)


class _SparseBlock(NamedTuple):
    """A block of sparse rows in a CSR-like layout, with row ``lengths`` and feature indices in ``places``.

    Entries have the value 1, except at the positions in ``scaled``, whose values are stored in ``scales``.
    """

    labels: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    scaled: np.ndarray
    scales: np.ndarray

    def add_slopes(self, weights: np.ndarray, sums: np.ndarray) -> None:
        """Accumulate the log-loss gradient into ``sums``, with the loss in the last element."""
        terms = self._times_values(weights.take(self.places))
        margins = np.add.reduceat(terms, np.cumsum(self.lengths) - self.lengths)
        softplus = np.logaddexp(0, margins)
        np.add.at(
            sums,
            self.places,
            self._times_values(
                np.repeat(np.exp(margins - softplus) - self.labels, self.lengths)
            ),
        )
        sums[-1] += np.sum(softplus - margins * self.labels)

    def add_squares(self, _: None, sums: np.ndarray) -> None:
        """Accumulate each feature's sum of squares into ``sums``, with the positive label count in the last element."""
        np.add.at(sums, self.places, self._times_values(np.ones(len(self.places))) ** 2)
        sums[-1] += np.count_nonzero(self.labels)

    def add_products(self, gram_index: np.ndarray, sums: np.ndarray) -> None:
        """Accumulate the product of each entry with every later entry in its row into the flattened matrix ``sums``.

        ``gram_index`` maps features to matrix indices; features with a negative index are skipped.
        """
        mask = gram_index[self.places] >= 0
        dim = math.isqrt(len(sums))
        indices = gram_index[self.places[mask]]
        values = self._times_values(np.ones(len(mask)))[mask]
        row_ids = np.append(
            np.repeat(np.arange(len(self.lengths)), self.lengths)[mask], -1
        )
        left, offset = np.arange(len(indices)), 1
        while len(left := left[row_ids[left] == row_ids[offset:][left]]):
            np.add.at(
                sums,
                indices[left] * dim + indices[offset:][left],
                values[left] * values[offset:][left],
            )
            offset += 1

    def _times_values(self, entries: np.ndarray) -> np.ndarray:
        entries[self.scaled] *= self.scales
        return entries


@dataclass(frozen=True)
class _SparseBlockTable:
    """A materialised DataFrame with one row per ``_SparseBlock``, split into ``tasks`` partitions."""

    table: DataFrame
    tasks: int

    @classmethod
    def deal(cls, points: DataFrame, n_rows: int, n_features: int) -> _SparseBlockTable:
        """Hash-partition the points into blocks by id, appending an intercept feature at index ``n_features``."""
        n_blocks = math.ceil(n_rows / BLOCK_ROWS)
        n_tasks = min(
            n_blocks,
            compute_partition_count(points.sparkSession, n_rows, ROWS_PER_TASK),
        )

        def serialize_block(group: pa.Table) -> pa.Table:
            group = group.sort_by("id")
            indices = group["places"].combine_chunks()
            values = group["values"].combine_chunks().flatten().fill_null(0)
            non_unit_positions = np.flatnonzero(values.to_numpy() != 1)
            arrays = (
                group["label"],
                indices.value_lengths(),
                indices.flatten(),
                non_unit_positions,
                values.take(non_unit_positions),
            )
            serialized = {
                name: [np.asarray(array, dtype).tobytes()]
                for (name, dtype), array in zip(_BLOCK_DTYPES.items(), arrays)
            }
            return pa.table({"block": group["block"][:1], **serialized})

        feature_exprs = (
            f"indices || array({n_features}) AS places",
            "values || array(1D) AS values",
        )
        bucketed_df = points.selectExpr(
            "id",
            "label",
            *feature_exprs,
            f"int(pmod(xxhash64(id), {n_blocks})) AS block",
        )
        by_block = bucketed_df.repartition(
            min(n_blocks, compute_partition_count(points.sparkSession, n_rows)), "block"
        ).groupBy("block")
        blocks_df = by_block.applyInArrow(
            serialize_block,
            ", ".join(["block int", *(f"{name} binary" for name in _BLOCK_DTYPES)]),
        )
        return cls(
            materialize(
                blocks_df.repartitionById(n_tasks, "block").sortWithinPartitions(
                    "block"
                )
            ),
            n_tasks,
        )

    def total(
        self, accumulate: Callable[..., None], params: np.ndarray | None, size: int
    ) -> np.ndarray:
        """Broadcast ``params``, run ``accumulate`` on every block, and return the summed vector of length ``size``."""
        broadcast_params = self.table.sparkSession.sparkContext.broadcast(params)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size)
            for row in (
                batch[i : i + 1].to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            ):
                accumulate(
                    _SparseBlock(
                        *(
                            np.frombuffer(row[name], dtype)
                            for name, dtype in _BLOCK_DTYPES.items()
                        )
                    ),
                    broadcast_params.value,
                    sums,
                )
            for start in range(0, size, STRIPE):
                yield pa.record_batch(
                    {"start": [start], "sums": [sums[start : start + STRIPE].tobytes()]}
                )

        def merge_chunks(group: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "start": group["start"][:1],
                    "sums": [_sum_deterministically(group).tobytes()],
                }
            )

        sums_df = self.table.mapInArrow(aggregate_partition, _SUMS_SCHEMA)
        if self.tasks > 1 and self.tasks * size > STRIPE:
            sums_df = sums_df.groupBy("start").applyInArrow(merge_chunks, _SUMS_SCHEMA)
        table = sums_df.toArrow()
        broadcast_params.destroy()
        return np.concatenate(
            [
                _sum_deterministically(
                    table.filter(table["start"].to_numpy() == offset)
                )
                for offset in range(0, size, STRIPE)
            ]
        )


def _sum_deterministically(chunks: pa.Table) -> np.ndarray:
    """Sum the chunks in sorted order, so that floating-point rounding does not depend on arrival order."""
    return sum(map(np.frombuffer, sorted(chunks["sums"].to_pylist())))


def _minimise_lbfgs(
    objective: _Objective,
    weights: np.ndarray,
    precondition: Callable,
    max_iter: int,
    tolerance: float,
) -> tuple[np.ndarray, float, int]:
    """Minimise a strictly convex function using L-BFGS with backtracking line search.

    Return the weights, the objective value and the number of iterations.
    """
    (loss, gradient), history = objective(weights), deque(maxlen=LBFGS_HISTORY_SIZE)
    for iteration in range(max_iter):
        step = _compute_search_direction(gradient, history, precondition)
        while True:
            if -(gradient @ step) <= tolerance * loss and np.abs(
                step
            ).max() <= math.sqrt(tolerance):
                return weights, float(loss), iteration
            new_loss, new_gradient = objective(weights + step)
            if not math.isfinite(new_loss):
                raise ValueError("Logistic regression needs finite values")
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if (gradient_delta := new_gradient - gradient) @ step > 0:
            history.append((step, gradient_delta))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
    return weights, float(loss), max_iter


def _compute_search_direction(
    gradient: np.ndarray, history: deque, precondition: Callable
) -> np.ndarray:
    """Compute the quasi-Newton direction from past steps and gradient deltas using the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    direction = precondition(direction)
    if history:
        step, gradient_delta = history[-1]
        direction *= (
            step @ gradient_delta / (gradient_delta @ precondition(gradient_delta))
        )
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
