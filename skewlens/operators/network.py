"""A dense regression network trained and scored on Spark.

No deep-learning library is needed: the forward pass, its gradient and Adam
are a few NumPy lines.  Training is model averaging (McMahan et al., 2017):

1. the training and validation rows are written once, hash-partitioned so
   that each partition holds enough rows for meaningful mini-batch steps, and
   packed into compressed single-precision blocks that every epoch reads;
2. each round broadcasts the weights and Adam moments; ``mapInArrow`` runs
   one or more epochs of shuffled mini-batches over each partition's training rows;
3. partition states are averaged by training-row count in Spark, in chunks,
   so the driver only receives one averaged copy of the model, and of the
   weights after each epoch, which are then scored on the validation rows.

On one partition this is ordinary mini-batch Adam.  Scoring is a vectorised
Arrow UDF over batches of rows; a row's prediction depends only on its own
features and the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlens.functions.arrays import array_matrix, array_sum, merged_parts
from pyspark.sql import types as T

HIDDEN = (105, 80, 80, 80)
CHUNK = 4096
#: Added to first moments: those of weights without a gradient would else shrink to denormal numbers, which are slow to compute with.
NO_MOMENT = 1e-30


@dataclass
class NetworkSpec:
    n_inputs: int
    hidden: tuple = HIDDEN
    output_relu: bool = True
    learning_rate: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-7
    init_std: float = 0.05
    batch_size: int = 1000
    seed: int = 7

    @property
    def sizes(self) -> list[int]:
        return [self.n_inputs, *self.hidden, 1]

    @property
    def shapes(self) -> list[tuple]:
        out = []
        for a, b in zip(self.sizes[:-1], self.sizes[1:]):
            out += [(a, b), (b,)]
        return out

    @property
    def n_params(self) -> int:
        return sum(int(np.prod(s)) for s in self.shapes)

    def layer_table(self) -> list[tuple[int, int, int, int]]:
        """(layer, units in, units out, weights including biases) per dense layer."""
        return [(i + 1, a, b, a * b + b) for i, (a, b) in enumerate(zip(self.sizes[:-1], self.sizes[1:]))]


def unflatten(spec: NetworkSpec, flat: np.ndarray) -> list[np.ndarray]:
    out, pos = [], 0
    for s in spec.shapes:
        n = int(np.prod(s))
        out.append(flat[pos:pos + n].reshape(s))
        pos += n
    return out


def init_params(spec: NetworkSpec, output_bias: float = 0.0) -> np.ndarray:
    """Weights from N(0, init_std²), zero biases; the output bias starts at ``output_bias``
    so a ReLU output is active from the first step."""
    rng = np.random.default_rng(spec.seed)
    parts = []
    for s in spec.shapes:
        if len(s) == 2:
            parts.append(rng.normal(0.0, spec.init_std, size=s).ravel())
        else:
            parts.append(np.zeros(s))
    flat = np.concatenate(parts).astype(np.float64)
    flat[-1] = output_bias
    return flat


class Workspace:
    """Room for one batch's layer values, their gradients and those of the parameters.

    Used again for every batch: an array of this size that is new each time costs as much as the arithmetic that fills it.
    """

    def __init__(self, spec: NetworkSpec, rows: int, dtype):
        self.values, self.errors = ([np.empty((rows, n), dtype) for n in spec.sizes[1:]] for _ in range(2))
        self.ones, self.zeros = np.ones(rows, dtype), np.zeros(rows * max(spec.sizes[1:]), dtype)
        self.grad = np.empty(spec.n_params, dtype)
        self.grads = unflatten(spec, self.grad)


def forward(spec: NetworkSpec, params: list[np.ndarray], x: np.ndarray, room: Workspace | None = None):
    """The network's output for each row of ``x``, and the values of every layer, kept in one array each."""
    room = room or Workspace(spec, len(x), np.result_type(x, params[0]))
    acts = [x]
    n_layers = len(params) // 2
    for i in range(n_layers):
        h = np.matmul(acts[-1], params[2 * i], out=room.values[i][:len(x)])
        h += params[2 * i + 1]
        if i < n_layers - 1 or spec.output_relu:
            np.maximum(h.ravel(), room.zeros[:h.size], out=h.ravel())  # several times as fast as with a single zero
        acts.append(h)
    return acts[-1][:, 0], acts


def mae_gradient(spec: NetworkSpec, params: list[np.ndarray], x: np.ndarray, y: np.ndarray, room: Workspace | None = None):
    """Mean absolute error of a batch and its gradient with respect to every parameter, which lies in ``room`` if given."""
    room = room or Workspace(spec, len(x), np.result_type(x, params[0]))
    pred, acts = forward(spec, params, x, room)
    err = pred - y
    n_layers = len(params) // 2
    g = room.errors[-1][:len(x)]
    g[:, 0] = np.sign(err) / len(y)
    for i in reversed(range(n_layers)):
        if i < n_layers - 1 or spec.output_relu:
            g *= acts[i + 1] > 0
        np.matmul(acts[i].T, g, out=room.grads[2 * i])
        np.matmul(room.ones[:len(x)], g, out=room.grads[2 * i + 1])
        if i > 0:
            back = np.multiply if g.shape[1] == 1 else np.matmul
            g = back(g, params[2 * i].T, out=room.errors[i - 1][:len(x)])
    return float(np.abs(err).mean()), room.grad


def predict(spec: NetworkSpec, flat: np.ndarray, x: np.ndarray) -> np.ndarray:
    return forward(spec, unflatten(spec, flat), x)[0]


@dataclass
class TrainState:
    params: np.ndarray
    m: np.ndarray
    v: np.ndarray
    step: float = 0.0


def adam_steps(spec: NetworkSpec, state: TrainState, x: np.ndarray, y: np.ndarray, rng) -> tuple[float, int]:
    """One pass of shuffled mini-batches over (x, y), in place on copies of the state's arrays; returns the summed batch losses × rows and rows seen."""
    n = len(y)
    if n == 0:
        return 0.0, 0
    state.params, state.m, state.v = state.params.copy(), state.m.copy(), state.v.copy()
    params, change, scale = unflatten(spec, state.params), np.empty_like(state.params), np.empty_like(state.params)
    room = Workspace(spec, min(n, spec.batch_size), np.result_type(x, state.params))
    order = rng.permutation(n)
    loss_sum = 0.0
    for start in range(0, n, spec.batch_size):
        idx = order[start:start + spec.batch_size]
        loss, grad = mae_gradient(spec, params, x[idx], y[idx], room)
        loss_sum += loss * len(idx)
        state.step += 1
        state.m *= spec.beta1
        state.m += np.multiply(grad, 1 - spec.beta1, out=change)
        state.m += NO_MOMENT
        state.v *= spec.beta2
        np.multiply(grad, grad, out=change)
        state.v += np.multiply(change, 1 - spec.beta2, out=change)
        np.sqrt(np.divide(state.v, 1 - spec.beta2 ** state.step, out=scale), out=scale)
        scale += spec.epsilon
        np.multiply(state.m, spec.learning_rate / (1 - spec.beta1 ** state.step), out=change)
        state.params -= np.divide(change, scale, out=change)
    return loss_sum, n


def _arrow_matrix(col: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    if len(arr) == 0:
        return np.zeros((0, width))
    return arr.flatten().to_numpy(zero_copy_only=False).reshape(len(arr), width)


STATES_SCHEMA = T.StructType([T.StructField("chunk", T.IntegerType()), T.StructField("n_train", T.LongType()),
                              T.StructField("values", T.ArrayType(T.DoubleType()))])


PACKED_SCHEMA = T.StructType([T.StructField("train", T.BooleanType()), T.StructField("n", T.IntegerType()),
                              T.StructField("x", T.BinaryType()), T.StructField("y", T.BinaryType())])
PACKED_ARROW = pa.schema([("train", pa.bool_()), ("n", pa.int32()), ("x", pa.binary()), ("y", pa.binary())])


def packed_rows(rows: DataFrame, n_inputs: int, features: str = "scaled", label: str = "label", split: str = "split") -> DataFrame:
    """Blocks of training rows and of other rows, in the partitions of ``rows``; vectors are mostly zeros and compress well."""
    def pack(batches):
        for rb in batches:
            is_train = pc.fill_null(pc.equal(rb.column(2), "train"), False).to_numpy(zero_copy_only=False)
            x = _arrow_matrix(rb.column(0), n_inputs).astype(np.float32)
            y = rb.column(1).to_numpy(zero_copy_only=False).astype(np.float32)
            for train in (True, False):
                chosen = is_train == train
                if n := int(chosen.sum()):
                    yield pa.RecordBatch.from_pydict({"train": [train], "n": [n], "x": [pa.compress(x[chosen].tobytes(), codec="lz4", asbytes=True)],
                                                      "y": [y[chosen].tobytes()]}, schema=PACKED_ARROW)
    return rows.select(features, label, split).mapInArrow(pack, PACKED_SCHEMA)


def _unpacked(blocks: list[dict], n_inputs: int) -> tuple[np.ndarray, np.ndarray]:
    x, y, at = np.empty((sum(b["n"] for b in blocks), n_inputs), np.float32), [np.zeros(0, np.float32)], 0
    for b in blocks:
        x[at:at + b["n"]] = np.frombuffer(pa.decompress(b["x"], b["n"] * n_inputs * 4, codec="lz4"), np.float32).reshape(b["n"], n_inputs)
        y.append(np.frombuffer(b["y"], np.float32))
        at += b["n"]
    return x, np.concatenate(y)


def validation_losses(spark: SparkSession, spec: NetworkSpec, packed: DataFrame, weights: Sequence[np.ndarray]) -> list[float]:
    """Mean absolute error of each of several weights over the validation rows of :func:`packed_rows`, in one pass over these."""
    single_threaded_workers(spark)
    bc = spark.sparkContext.broadcast([w.astype(np.float32) for w in weights])

    def score(batches):
        for rb in batches:
            for block in rb.to_pylist():
                x, y = _unpacked([block], spec.n_inputs)
                for i, params in enumerate(bc.value):
                    miss = float(np.abs(predict(spec, params, x) - y).sum(dtype=np.float64))
                    yield pa.RecordBatch.from_pydict({"weights": [i], "n": [block["n"]], "miss": [miss]})

    sums = packed.where("NOT train").mapInArrow(score, "weights long, n long, miss double").groupBy("weights").agg(F.sum("miss") / F.sum("n"))
    found = dict(map(tuple, sums.collect()))
    return [found.get(i, float("nan")) for i in range(len(weights))]


def validation_loss(spark: SparkSession, spec: NetworkSpec, packed: DataFrame, params: np.ndarray) -> float:
    """Mean absolute error over the validation rows of :func:`packed_rows`."""
    return validation_losses(spark, spec, packed, [params])[0]


def _epochs_function(spec: NetworkSpec, state_bc, epochs: range):
    """The task side of :func:`run_epochs`: the weights after each epoch, the last moments and step and the summed losses, times the rows seen."""
    def run(batches):
        from pyspark import TaskContext

        x, y = _unpacked([block for rb in batches for block in rb.to_pylist()], spec.n_inputs)
        part = TaskContext.get().partitionId() if TaskContext.get() else 0
        state, weights, losses = TrainState(*state_bc.value), [], []
        for epoch in epochs:
            losses.append(adam_steps(spec, state, x, y, np.random.default_rng([spec.seed, epoch, part]))[0])
            weights.append(state.params)
        flat = np.concatenate([*weights, state.m, state.v, [state.step]]).astype(np.float64) * len(y)
        flat = np.concatenate([flat, losses])
        starts = np.arange(0, len(flat), CHUNK)
        yield pa.RecordBatch.from_arrays([
            pa.array(range(len(starts)), pa.int32()), pa.array([len(y)] * len(starts), pa.int64()),
            pa.ListArray.from_arrays(pa.array([*starts, len(flat)], pa.int32()), pa.array(flat))], names=STATES_SCHEMA.fieldNames())
    return run


@dataclass
class EpochResult:
    state: TrainState
    loss: float
    val_loss: float | None


def single_threaded_workers(spark: SparkSession) -> None:
    """Ask Python workers for one BLAS thread each; Spark's tasks already use every core.

    Equivalent to ``spark.executorEnv.OPENBLAS_NUM_THREADS=1``; a value the
    user set is kept.
    """
    env = spark.sparkContext.environment
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        env.setdefault(var, "1")


def run_epochs(spark: SparkSession, spec: NetworkSpec, packed: DataFrame, state: TrainState, epochs: range) -> tuple[TrainState, list[np.ndarray], list[float]]:
    """One Spark job for several epochs over :func:`packed_rows`: each partition takes them on its own, then states are averaged by training rows.

    Returns the state after the last epoch, and the averaged weights and the training loss of each epoch.
    """
    single_threaded_workers(spark)
    bc = spark.sparkContext.broadcast((*(a.astype(np.float32) for a in (state.params, state.m, state.v)), state.step))
    try:
        parts = packed.where("train").mapInArrow(_epochs_function(spec, bc, epochs), STATES_SCHEMA)
        sums = sorted(merged_parts(parts, "chunk", {"n_train": F.sum, "values": array_sum}).collect(), key=lambda r: r["chunk"])
    finally:
        bc.unpersist()
    if not sums or not sums[0]["n_train"]:
        return state, [state.params] * len(epochs), [float("nan")] * len(epochs)
    flat = np.concatenate([np.asarray(r["values"], dtype=np.float64) for r in sums]) / sums[0]["n_train"]
    *weights, m, v, rest = np.split(flat, np.arange(1, len(epochs) + 3) * spec.n_params)
    return TrainState(weights[-1], m, v, float(rest[0])), weights, rest[1:].tolist()


def run_epoch(spark: SparkSession, spec: NetworkSpec, rows: DataFrame, state: TrainState, epoch: int,
              features: str = "scaled", label: str = "label", split: str = "split") -> EpochResult:
    """One epoch of :func:`run_epochs`, with the validation loss of the weights it starts from.

    ``rows`` are best packed once by :func:`packed_rows`; others are packed on the way.
    """
    packed = rows if rows.columns == PACKED_SCHEMA.fieldNames() else packed_rows(rows, spec.n_inputs, features, label, split)
    val_loss = validation_loss(spark, spec, packed, state.params)
    new_state, _, losses = run_epochs(spark, spec, packed, state, range(epoch, epoch + 1))
    return EpochResult(new_state, losses[0], None if np.isnan(val_loss) else val_loss)


def predict_column(spark: SparkSession, spec: NetworkSpec, params: np.ndarray, features: str | Column,
                   vectors: Callable[[np.ndarray], np.ndarray] | None = None) -> Column:
    """A vectorised Arrow UDF column with the network's output for each row's feature vector.

    If ``features`` holds something shorter, ``vectors`` turns a batch of it into feature vectors.
    """
    single_threaded_workers(spark)
    bc = spark.sparkContext.broadcast(params)

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        valid = rows.is_valid().to_numpy(zero_copy_only=False)
        out = np.zeros(len(rows))
        if valid.any():
            x = array_matrix(rows, int(valid.sum())).astype(np.float64)
            out[valid] = predict(spec, bc.value, vectors(x) if vectors else x)
        return pa.array(out, mask=~valid)

    return score(F.col(features) if isinstance(features, str) else features)
