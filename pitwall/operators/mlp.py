"""A small multilayer perceptron in NumPy, fitted data-parallel on Spark.

Fitting uses federated averaging (McMahan et al., 2017): each round the
current weights go to every task, each task runs mini-batch Adam over its own
rows and returns its weights scaled by its row count. Groups of tasks' weights
are added up on the executors, and the driver averages the groups' sums. Only
weights travel; rows never leave their task. The same pass also reports the loss of the incoming weights on the
validation rows, which drives early stopping. Without such rows it is the loss on the training rows.

Scoring is an Arrow-batched pandas UDF: one matrix product per layer and
batch, with the weights sent once per task as a broadcast.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.session import ship_library


def init_params(sizes: list[int], seed: int) -> list[np.ndarray]:
    """He-initialised weights and zero biases, as a flat list [W0, b0, W1, b1, ...]."""
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        params.append(rng.normal(0.0, np.sqrt(2.0 / fan_in), (fan_in, fan_out)))
        params.append(np.zeros(fan_out))
    return params


def forward(params: list[np.ndarray], x: np.ndarray, keep=None):
    """Forward pass with ReLU hidden layers and a linear output; returns output and cache."""
    acts = [x]
    h = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        z = h @ params[2 * i] + params[2 * i + 1]
        if i < n_layers - 1:
            z = np.maximum(z, 0.0)
            if keep is not None:
                z = z * keep[i]
        acts.append(z)
        h = z
    return h, acts


def backward(params: list[np.ndarray], acts: list[np.ndarray], grad_out: np.ndarray, keep=None):
    """Gradients of a loss with output gradient ``grad_out`` for every parameter."""
    grads = [None] * len(params)
    n_layers = len(params) // 2
    g = grad_out
    for i in reversed(range(n_layers)):
        grads[2 * i] = acts[i].T @ g
        grads[2 * i + 1] = g.sum(axis=0)
        if i > 0:
            g = g @ params[2 * i].T
            mask = acts[i] > 0
            if keep is not None:
                mask = mask * keep[i - 1]
            g = g * mask
    return grads


def input_gradient(params: list[np.ndarray], acts: list[np.ndarray], grad_out: np.ndarray, keep=None) -> np.ndarray:
    """Gradient of the same loss for the network's input."""
    g = grad_out
    for i in reversed(range(1, len(params) // 2)):
        g = (g @ params[2 * i].T) * (acts[i] > 0)
        if keep is not None:
            g = g * keep[i - 1]
    return g @ params[0].T


def predict(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    return forward(params, x)[0]


class Perceptron:
    """The network of this module, as ``fit`` and ``apply`` take it. Others have the same two functions and precision."""

    precision = np.float64
    forward = staticmethod(forward)
    backward = staticmethod(backward)


def pack(params: list[np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, *params)
    return buf.getvalue()


def unpack(blob: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(blob)) as z:
        return [z[f"arr_{i}"] for i in range(len(z.files))]


def _clip_norm(grads, max_norm):
    if max_norm is None:
        return grads
    total = np.sqrt(sum(float((g * g).sum()) for g in grads))
    if total > max_norm:
        grads = [g * (max_norm / (total + 1e-12)) for g in grads]
    return grads


def local_adam(params, x, y, epochs: int, batch: int, lr: float, seed: int,
               dropout: float = 0.0, clip_norm: float | None = None, state=None, network=Perceptron):
    """Mini-batch Adam on some of a task's rows, starting from ``params``.

    ``state`` carries the optimizer moments from the task's previous batch;
    returns the new parameters, the state and the squared errors of all
    mini-batches, each as it was before its step.
    """
    rng = np.random.default_rng(seed)
    # one step for all parameters at once: they are parts of one array
    flat = np.concatenate([p.ravel() for p in params])
    ends = np.cumsum([p.size for p in params])
    params = [part.reshape(p.shape) for part, p in zip(np.split(flat, ends[:-1]), params)]
    if state is None:
        state = (np.zeros_like(flat), np.zeros_like(flat), 0)
    m, v, t = state
    b1, b2, eps = 0.9, 0.999, 1e-8
    n = len(x)
    n_hidden = len(params) // 2 - 1
    error = 0.0
    for _ in range(epochs):
        order = rng.permutation(n)
        for start in range(0, n, batch):
            idx = order[start:start + batch]
            xb, yb = x[idx], y[idx]
            keep = None
            if dropout > 0:
                keep = [(rng.random((len(idx), params[2 * i].shape[1])) >= dropout) / (1 - dropout)
                        for i in range(n_hidden)]
            out, acts = network.forward(params, xb, keep)
            off = out - yb
            error += float((off * off).sum())
            grad_out = 2.0 * off / (len(idx) * yb.shape[1])
            grads = _clip_norm(network.backward(params, acts, grad_out, keep), clip_norm)
            t += 1
            g = np.concatenate([g.ravel() for g in grads])
            m = b1 * m + (1 - b1) * g
            v = b2 * v + (1 - b2) * g * g
            flat -= lr * (m / (1 - b1 ** t)) / (np.sqrt(v / (1 - b2 ** t)) + eps)
    return params, (m, v, t), error


# Rows that a network judges at once: its values for them stay in the processor's cache.
ROWS_AT_ONCE = 512


def squared_error(network, params: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> float:
    """Sum of the squared errors of all rows."""
    return sum(float(((network.forward(params, x[i:i + ROWS_AT_ONCE])[0] - y[i:i + ROWS_AT_ONCE]) ** 2).sum())
               for i in range(0, len(x), ROWS_AT_ONCE))


ROUND_SCHEMA = T.StructType([
    T.StructField("n_train", T.LongType()), T.StructField("sse_train", T.DoubleType()),
    T.StructField("n_val", T.LongType()), T.StructField("sse_val", T.DoubleType()),
    T.StructField("rows", T.LongType()), T.StructField("weights", T.BinaryType()),
    T.StructField("task", T.IntegerType()),
])

# Rounds without a better loss after which the learning rate is halved.
PLATEAU = 5


def summed_round(parts: pd.DataFrame) -> pd.DataFrame:
    """One row for the results of several tasks: their counts, errors and weights added up."""
    parts = parts.sort_values("task")
    total = None
    for blob in parts["weights"].dropna():
        weights = unpack(blob)
        total = weights if total is None else [t + w for t, w in zip(total, weights)]
    counts = parts[["n_train", "sse_train", "n_val", "sse_val", "rows"]].sum()
    return pd.DataFrame([{**counts, "weights": None if total is None else pack(total), "task": parts["task"].iloc[0]}])


def _frame_xy(pdf: pd.DataFrame):
    """Matrices from a batch of packed rows (``xb``, ``yb``: float64 bytes per row)."""
    if not len(pdf):
        return np.zeros((0, 0)), np.zeros((0, 0))
    x = np.frombuffer(b"".join(pdf["xb"].to_numpy()), dtype=np.float64).reshape(len(pdf), -1)
    y = np.frombuffer(b"".join(pdf["yb"].to_numpy()), dtype=np.float64).reshape(len(pdf), -1)
    return x, y


@F.pandas_udf(T.BinaryType())
def _packed(values: pd.Series) -> pd.Series:
    return values.map(lambda a: np.asarray(a, dtype=np.float64).tobytes())


def packed_rows(data: DataFrame) -> DataFrame:
    """Training rows with ``x`` and ``y`` packed as float64 bytes, so each round reads them
    back as one contiguous buffer per Arrow batch instead of one array object per row."""
    return data.select(_packed("x").alias("xb"), _packed("y").alias("yb"), "split")


def fit(data: DataFrame, sizes: list[int], rounds: int = 50, patience: int = 10,
        local_epochs: int = 1, batch: int = 256, lr: float = 1e-3, seed: int = 42,
        dropout: float = 0.0, clip_norm: float | None = None, init=None, network=Perceptron):
    """Fit on rows with ``x``, ``y`` (arrays of doubles) and ``split`` ('train'/'validation').

    Returns ``(best_params, history)``: the weights with the lowest
    validation loss (training loss when there is no validation row) and one
    ``(round, train_mse, val_mse)`` per round. With validation rows ``train_mse``
    is that of the mini-batches on their way through the round.
    """
    spark = data.sparkSession
    ship_library(spark)
    data = packed_rows(data).checkpoint(eager=True)
    # n tasks' weights are added up in about sqrt(n) groups of sqrt(n), so neither a group nor the driver gets many
    groups = math.isqrt(int(spark.conf.get("spark.sql.shuffle.partitions", "8"))) + 1
    params = init if init is not None else init_params(sizes, seed)
    best, best_loss, stale, history = params, np.inf, 0, []
    validated = not data.where(~F.col("split").eqNullSafe("train")).isEmpty()
    for rnd in range(1, rounds + 1):
        blob = spark.sparkContext.broadcast(pack(params))

        def one_round(batches, rnd=rnd, blob=blob, lr=lr):
            from pyspark import TaskContext

            weights = [p.astype(network.precision) for p in unpack(blob.value)]
            pid = TaskContext.get().partitionId()
            local = weights
            opt = None
            n_t = n_v = rows_t = 0
            sse_t = sse_v = 0.0
            # one pass over the task's Arrow batches: memory holds one batch at a time
            for j, pdf in enumerate(batches):
                train = pdf[pdf["split"] == "train"]
                val = pdf[pdf["split"] != "train"]
                xt, yt = (a.astype(network.precision, copy=False) for a in _frame_xy(train))
                xv, yv = (a.astype(network.precision, copy=False) for a in _frame_xy(val))
                if len(xt):
                    n_t += yt.size
                    rows_t += len(xt)
                    local, opt, error = local_adam(local, xt, yt, local_epochs, batch, lr,
                                                   seed * 1_000_003 + rnd * 1009 + pid * 101 + j,
                                                   dropout, clip_norm, opt, network)
                    sse_t += error / local_epochs if validated else squared_error(network, weights, xt, yt)
                if len(xv):
                    sse_v += squared_error(network, weights, xv, yv)
                    n_v += yv.size
            out = pack([p.astype(float) * rows_t for p in local]) if rows_t else None
            yield pd.DataFrame({"n_train": [n_t], "sse_train": [sse_t], "n_val": [n_v],
                                "sse_val": [sse_v], "rows": [rows_t], "weights": [out], "task": [pid]})

        parts = (data.mapInPandas(one_round, ROUND_SCHEMA).groupBy(F.col("task") % groups)
                 .applyInPandas(summed_round, ROUND_SCHEMA).orderBy("task").collect())
        blob.unpersist()
        n_t = sum(r.n_train for r in parts)
        n_v = sum(r.n_val for r in parts)
        train_mse = sum(r.sse_train for r in parts) / max(n_t, 1)
        val_mse = sum(r.sse_val for r in parts) / n_v if n_v else None
        history.append((rnd - 1, train_mse, val_mse))
        loss = val_mse if val_mse is not None else train_mse
        if loss < best_loss - 1e-12:
            best, best_loss, stale = params, loss, 0
        else:
            stale += 1
            if stale % PLATEAU == 0:
                lr /= 2
        weighted = [unpack(r.weights) for r in parts if r.weights is not None]
        total_rows = sum(r.rows for r in parts)
        if weighted:
            params = [sum(w[k] for w in weighted) / total_rows for k in range(len(params))]
        if stale >= patience:
            break
    return best, history


def predict_udf(params: list[np.ndarray], sc, network=Perceptron) -> callable:
    """Pandas UDF mapping an array<double> input column to an array<double> output."""
    from pyspark.sql import SparkSession

    ship_library(SparkSession.getActiveSession())
    blob = sc.broadcast(pack(params))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def score(x: pd.Series) -> pd.Series:
        weights = unpack(blob.value)
        if len(x) == 0:
            return pd.Series([], dtype=object)
        mat = np.stack(x.to_numpy()).astype(np.float64)
        out = network.forward(weights, mat)[0]
        return pd.Series(list(out))

    return score


def apply(params: list[np.ndarray], x: Column, spark, network=Perceptron) -> Column:
    return predict_udf(params, spark.sparkContext, network)(x)
