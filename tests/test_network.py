"""The dense regression network: gradients, learning a planted signal on Spark, save and reload."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skewlens.operators import network as nn


def test_layer_table_counts_weights():
    spec = nn.NetworkSpec(n_inputs=61)
    table = spec.layer_table()
    assert [t[1:3] for t in table] == [(61, 105), (105, 80), (80, 80), (80, 80), (80, 1)]
    assert sum(t[3] for t in table) == 105 * 61 + 21626 == spec.n_params


def test_gradient_matches_finite_differences():
    spec = nn.NetworkSpec(n_inputs=4, hidden=(5, 3), output_relu=False, init_std=0.5, seed=3)
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(7, 4)), rng.normal(size=7)
    flat = nn.init_params(spec, 0.3)
    loss, grad = nn.mae_gradient(spec, nn.unflatten(spec, flat), x, y)
    eps = 1e-6
    for i in rng.choice(len(flat), size=20, replace=False):
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        numeric = (nn.mae_gradient(spec, nn.unflatten(spec, up), x, y)[0]
                   - nn.mae_gradient(spec, nn.unflatten(spec, down), x, y)[0]) / (2 * eps)
        assert abs(numeric - grad[i]) < 1e-5


def _planted(spark, n, partitions):
    rng = np.random.default_rng(5)
    x = rng.uniform(size=(n, 2))
    y = 1 + 2 * x[:, 0] + np.abs(x[:, 1] - 0.5)
    split = np.where(rng.uniform(size=n) < 0.3, "test", np.where(rng.uniform(size=n) < 0.1, "validation", "train"))
    rows = [(x[i].tolist(), float(y[i]), str(split[i])) for i in range(n)]
    return spark.createDataFrame(rows, "scaled array<double>, label double, split string").repartition(partitions)


@pytest.mark.parametrize("partitions", [1, 3])
def test_planted_signal_beats_median(spark, partitions):
    df = _planted(spark, 3000, partitions).cache()
    spec = nn.NetworkSpec(n_inputs=2, hidden=(16, 16), batch_size=100, learning_rate=0.01, seed=1)
    train_y = np.array([r.label for r in df.where("split = 'train'").select("label").collect()])
    median = float(np.median(train_y))
    p0 = nn.init_params(spec, median)
    state = nn.TrainState(p0, np.zeros_like(p0), np.zeros_like(p0), 0.0)
    train_df = df.where("split != 'test'")
    for epoch in range(15):
        state = nn.run_epoch(spark, spec, train_df, state, epoch).state
    test = df.where("split = 'test'").withColumn("prediction", nn.predict_column(spark, spec, state.params, "scaled"))
    got = test.agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
                   F.avg(F.abs(F.lit(median) - F.col("label"))).alias("base")).first()
    assert got.mae < 0.5 * got.base
    again = df.where("split = 'test'").repartition(5).withColumn(
        "prediction", nn.predict_column(spark, spec, state.params, "scaled"))
    a = sorted(r.prediction for r in test.select("prediction").collect())
    b = sorted(r.prediction for r in again.select("prediction").collect())
    assert np.allclose(a, b, rtol=0, atol=1e-12)
    assert min(a) >= 0.0


def test_packed_rows_train_alike(spark):
    """Rows packed once serve every epoch: each row is in one block, and an epoch over them equals one over the rows."""
    df = _planted(spark, 500, 2).where("split != 'test'").cache()
    spec = nn.NetworkSpec(n_inputs=2, hidden=(4,), batch_size=50, seed=1)
    p0 = nn.init_params(spec, 2.0)
    state = nn.TrainState(p0, np.zeros_like(p0), np.zeros_like(p0), 0.0)
    packed = nn.packed_rows(df, 2).cache()
    blocks = packed.groupBy("train").agg(F.sum("n").alias("n")).collect()
    assert {b.train: b.n for b in blocks} == {r.t: r["count"] for r in df.groupBy((F.col("split") == "train").alias("t")).count().collect()}
    one, other = nn.run_epoch(spark, spec, df, state, 0), nn.run_epoch(spark, spec, packed, state, 0)
    assert np.allclose(one.state.params, other.state.params, rtol=0, atol=1e-9) and one.loss == pytest.approx(other.loss)
    assert nn.validation_loss(spark, spec, packed, p0) == pytest.approx(other.val_loss, rel=1e-6)


def test_batches_share_one_workspace(monkeypatch):
    """An epoch makes room for one batch only, its shorter last batch included, and takes the steps that Adam's formulas state."""
    made, workspace = [], nn.Workspace
    monkeypatch.setattr(nn, "Workspace", lambda *args: made.append(args) or workspace(*args))
    spec = nn.NetworkSpec(n_inputs=3, hidden=(5, 4), batch_size=10, init_std=0.5, seed=4)
    rng = np.random.default_rng(1)
    x, y, start = rng.normal(size=(34, 3)), rng.normal(size=34) + 2, nn.init_params(spec, 2.0)
    state = nn.TrainState(start, np.zeros_like(start), np.zeros_like(start), 0.0)
    before = start.copy()
    loss_sum, n = nn.adam_steps(spec, state, x, y, np.random.default_rng(9))
    assert n == 34 and len(made) == 1 and np.array_equal(start, before)

    order, want, m, v, losses = np.random.default_rng(9).permutation(34), before, 0.0, 0.0, 0.0
    for step, idx in enumerate((order[:10], order[10:20], order[20:30], order[30:]), 1):
        loss, grad = nn.mae_gradient(spec, nn.unflatten(spec, want), x[idx], y[idx])
        losses += loss * len(idx)
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        want = want - 0.001 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    assert np.allclose(state.params, want, rtol=0, atol=1e-12) and loss_sum == pytest.approx(losses)


def test_prediction_from_shorter_inputs(spark):
    """Inputs that are made into vectors within the task give the same predictions as stored vectors; NULL stays NULL."""
    df = spark.createDataFrame([([0.1, 0.2], [0.1, 0.2, 0.3]), ([0.5, 0.1], [0.5, 0.1, 0.6]), (None, None)], "short array<double>, full array<double>")
    spec = nn.NetworkSpec(n_inputs=3, hidden=(4,), init_std=0.5, seed=2)
    params = nn.init_params(spec, 1.0)
    made = nn.predict_column(spark, spec, params, F.col("short"), lambda x: np.column_stack([x, x.sum(axis=1)]))
    found = df.select(made.alias("made"), nn.predict_column(spark, spec, params, "full").alias("stored")).collect()
    assert sum(r.made is None and r.stored is None for r in found) == 1
    assert all(r.made == pytest.approx(r.stored, rel=1e-12) for r in found if r.made is not None)


@pytest.mark.parametrize("partitions", [1, 3])
def test_several_epochs_in_one_job(spark, partitions):
    """Each partition takes the epochs on its own; weights and losses of every epoch are averages over the training rows."""
    packed = nn.packed_rows(_planted(spark, 600, partitions).where("split != 'test'"), 2).cache()
    spec = nn.NetworkSpec(n_inputs=2, hidden=(4,), batch_size=50, seed=1)
    p0 = nn.init_params(spec, 2.0)
    start = nn.TrainState(p0, np.zeros_like(p0), np.zeros_like(p0), 0.0)
    state, weights, losses = nn.run_epochs(spark, spec, packed, start, range(4, 7))
    assert len(weights) == len(losses) == 3 and np.array_equal(weights[-1], state.params)

    blocks = [(i, b) for i, part in enumerate(packed.where("train").rdd.glom().collect()) for b in part]
    want_weights, want_losses, n_all = np.zeros((3, spec.n_params)), np.zeros(3), sum(b["n"] for _, b in blocks)
    for part in range(partitions):
        x, y = nn._unpacked([b for i, b in blocks if i == part], 2)
        alone = nn.TrainState(*(a.astype(np.float32) for a in (start.params, start.m, start.v)), 0.0)
        for i, epoch in enumerate(range(4, 7)):
            want_losses[i] += nn.adam_steps(spec, alone, x, y, np.random.default_rng([1, epoch, part]))[0] / n_all
            want_weights[i] += alone.params * (len(y) / n_all)
    assert np.allclose(weights, want_weights, rtol=0, atol=1e-6) and np.allclose(losses, want_losses, rtol=1e-6)
    assert nn.validation_losses(spark, spec, packed, weights) == pytest.approx([nn.validation_loss(spark, spec, packed, w) for w in weights])


def test_moments_without_gradient_stay_normal_numbers():
    """The first moment of a weight that no row uses dies away, but not into denormal numbers."""
    spec = nn.NetworkSpec(n_inputs=2, hidden=(3,), batch_size=1, init_std=0.5, seed=4)
    x, start = np.tile(np.array([[1, 0]], np.float32), (900, 1)), nn.init_params(spec, 2.0).astype(np.float32)
    state = nn.TrainState(start, np.full_like(start, 1e-3), np.full_like(start, 1e-3), 0.0)
    for epoch in range(2):
        nn.adam_steps(spec, state, x, np.full(900, 3, np.float32), np.random.default_rng(epoch))
    unused = nn.unflatten(spec, state.m)[0][1]
    assert (np.abs(unused) >= np.finfo(np.float32).tiny).all() and (np.abs(unused) < 1e-25).all()
