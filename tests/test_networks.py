import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import network as N
from kestrel.plans import images as I
from kestrel.plans import networks as W
from tests.oracle import duck


def _params(folder, model_id):
    p = duck(folder, f"SELECT layer, kind, i, j, value FROM network_params WHERE model_id = {model_id}")
    layers = []
    for layer in sorted(p.layer.unique()):
        w = p[(p.layer == layer) & (p.kind == "weight")]
        b = p[(p.layer == layer) & (p.kind == "bias")]
        W_ = np.zeros((int(w.i.max()) + 1, int(w.j.max()) + 1))
        W_[w.i.astype(int), w.j.astype(int)] = w.value.astype(np.float64)
        B = np.zeros(W_.shape[1])
        B[b.i.astype(int)] = b.value.astype(np.float64)
        layers.append((W_, B))
    return layers


def _images(folder, split=None):
    where = f"WHERE split = '{split}'" if split else ""
    df = duck(folder, f"SELECT image_id, split, label, pixels FROM ({I.VALID_IMAGES_SQL}) {where} ORDER BY image_id")
    x = np.array([[(v / 255 - 0.1307) / 0.3081 for v in bytes(p)] for p in df.pixels])
    return df, x


def _logp(layers, x):
    h = x
    for w, b in layers[:-1]:
        h = np.maximum(np.einsum("ni,ij->nj", h, w) + b, 0)
    z = np.einsum("ni,ij->nj", h, layers[-1][0]) + layers[-1][1]
    m = z.max(axis=1, keepdims=True)
    return z - m - np.log(np.exp(z - m).sum(axis=1, keepdims=True))


@pytest.mark.parametrize("model_id", [501, 502])
def test_mlp_predict_matches_brute_force(spark, sf0001, model_id):
    got = W.mlp_predict(spark, sf0001, model_id).toPandas().set_index("image_id")
    df, x = _images(sf0001)
    want = _logp(_params(sf0001, model_id), x)
    assert len(got) == len(df)
    g = np.array([got.loc[i, "log_probs"] for i in df.image_id])
    assert np.allclose(g, want, atol=1e-9)
    assert np.allclose(np.exp(g).sum(axis=1), 1, atol=1e-9)


def test_dense_layer(spark, sf0001):
    got = W.dense_layer(spark, sf0001).toPandas().set_index("image_id")
    df, x = _images(sf0001)
    w, b = _params(sf0001, 501)[0]
    g = np.array([got.loc[i, "z"] for i in df.image_id])
    assert g.shape[1] == 128 and np.allclose(g, x @ w + b, atol=1e-9)


def test_images_are_decoded_in_slices():
    import pyarrow as pa

    batches = [pa.record_batch([list(range(low, high))], names=["image_id"]) for low, high in ((0, 2500), (2500, 2500), (2500, 2600))]
    slices = list(N.in_slices(batches))
    assert [len(b) for b in slices] == [1024, 1024, 452, 100]
    assert [i for b in slices for i in b.column(0).to_pylist()] == list(range(2600))


def test_inference_and_epoch_loss(spark, sf0001):
    inf = W.saved_network_inference(spark, sf0001, (501, 502)).toPandas()
    df, x = _images(sf0001)
    for m in (501, 502):
        lp = _logp(_params(sf0001, m), x)
        sub = inf[inf.model_id == m].set_index("image_id").loc[df.image_id]
        assert (sub.predicted.to_numpy() == lp.argmax(axis=1)).all()
        assert np.allclose(sub.confidence, np.exp(lp.max(axis=1)))
        assert (sub.correct.to_numpy() == (lp.argmax(axis=1) == df.label.to_numpy())).all()
    el = W.epoch_loss(spark, sf0001).first()
    tr, xt = _images(sf0001, "train")
    lp = _logp(_params(sf0001, 501), xt)
    rl = -lp[np.arange(len(tr)), tr.label.to_numpy()]
    batches = [rl[i : i + 64].mean() for i in range(0, len(rl), 64)]
    assert el.n_batches == len(batches)
    assert math.isclose(el.epoch_loss, float(np.mean(batches)), rel_tol=1e-9)
    assert math.isclose(el.row_loss, float(rl.mean()), rel_tol=1e-9)


def test_model_roundtrip_bit_exact(spark, sf0001):
    back = W.model_roundtrip(spark, sf0001).toPandas()
    orig = duck(sf0001, W.MODEL_ROUNDTRIP_SQL)
    key = ["model_id", "layer", "kind", "i", "j"]
    a = back.sort_values(key).reset_index(drop=True)
    b = orig.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a.value.to_numpy(np.float32).view(np.int32) == b.value.to_numpy(np.float32).view(np.int32)).all()
    assert a.j.isna().equals(b.j.isna())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    net = N.init_network([6, 5, 4, 3], seed=3)
    x = rng.normal(size=(7, 6))
    y = rng.integers(0, 3, size=7)
    _, grads = N._nll_and_grads(net, x, y)
    eps = 1e-6
    for k, (w, b) in enumerate(net.layers):
        for idx in [(0, 0), (w.shape[0] - 1, w.shape[1] - 1)]:
            wp = [(a.copy(), c.copy()) for a, c in net.layers]
            wm = [(a.copy(), c.copy()) for a, c in net.layers]
            wp[k][0][idx] += eps
            wm[k][0][idx] -= eps
            num = (N._nll_and_grads(N.Network(wp), x, y)[0] - N._nll_and_grads(N.Network(wm), x, y)[0]) / (2 * eps)
            assert abs(num - grads[k][0][idx]) < 1e-6


def test_train_eval_learns(spark, sf001):
    r = {row.split: row for row in W.image_classifier_train_eval(spark, sf001).collect()}
    n = duck(sf001, f"SELECT split, count(*) n FROM ({I.VALID_IMAGES_SQL}) GROUP BY split")
    assert {s: int(c) for s, c in zip(n.split, n.n)} == {s: r[s].n_images for s in r}
    assert r["test"].accuracy >= 0.5


def test_mlp_fit_loss_falls(spark, sf0001):
    h = W.mlp_fit(spark, sf0001, epochs=4).orderBy("epoch").toPandas()
    assert h.epoch.tolist() == [1, 2, 3, 4]
    assert np.isfinite(h.loss).all() and (h.loss > 0).all() and h.loss.iloc[-1] < h.loss.iloc[0]


def test_images_are_dealt_in_whole_batches(spark, sf001):
    tr = I.valid_images(spark, sf001).where(F.col("split") == "train")
    sizes = [r["count"] for r in N.dealt_images(tr, 3, 64, seed=1).groupBy("_shard").count().collect()]
    assert len(sizes) == 3 and sum(math.ceil(n / 64) for n in sizes) == math.ceil(tr.count() / 64)


def test_tasks_train_on_a_bounded_number_of_images(spark, sf001):
    tr = I.valid_images(spark, sf001).where(F.col("split") == "train")
    dealt = N.dealt_images(tr, 2, 16, seed=1, images_per_task=70)
    sizes = {(r._turn, r._shard): r["count"] for r in dealt.groupBy("_turn", "_shard").count().collect()}
    assert sum(sizes.values()) == tr.count() and max(sizes.values()) <= 70 and len(sizes) >= tr.count() / 70
    assert sum(math.ceil(n / 16) for n in sizes.values()) == math.ceil(tr.count() / 16)
    _, losses = N.fit_mlp(tr, [784, 16, 10], epochs=3, rate=0.01, images_per_task=70)
    assert losses[2] < losses[1] < losses[0]


def test_training_does_not_depend_on_partitioning(spark, sf001):
    tr = I.valid_images(spark, sf001).where(F.col("split") == "train")
    net, losses = N.fit_mlp(tr, [784, 16, 10], epochs=3, rate=0.01)
    again, same = N.fit_mlp(tr.repartition(5), [784, 16, 10], epochs=3, rate=0.01)
    assert np.allclose(losses, same) and np.allclose(net.flat(), again.flat())
    assert losses[2] < losses[1] < losses[0]
    assert N.fit_mlp(tr.limit(0), [784, 16, 10], epochs=2)[1] == []


def test_custom_batch_map(spark, sf0001):
    df, _ = _images(sf0001)
    pixels = {i: np.frombuffer(bytes(p), np.uint8) for i, p in zip(df.image_id, df.pixels)}
    got = W.custom_batch_map(spark, sf0001).collect()
    assert len(got) == len(df)
    assert all(math.isclose(r.mean_pixel, pixels[r.image_id].mean()) and r.ink_pixels == (pixels[r.image_id] > 0).sum() for r in got)
    got = W.custom_batch_map(spark, sf0001, item_fn=F.length).collect()
    assert {(r.image_id, r.value) for r in got} == {(i, 784) for i in df.image_id}

    def ids(batches):
        for batch in batches:
            yield batch.select(["image_id"])

    got = W.custom_batch_map(spark, sf0001, batch_fn=ids, schema="image_id long").collect()
    assert sorted(r.image_id for r in got) == sorted(df.image_id)


def test_model_over_the_parameter_bound_is_refused(spark, sf0001):
    params = spark.read.parquet(sf0001 + "/network_params.parquet")
    small = N.load_network(params, 503, max_params=11)
    assert [w.shape for w, _ in small.layers] == [(3, 2), (2, 1)]
    with pytest.raises(ValueError, match="more than 10 parameters"):
        N.load_network(params, 503, max_params=10)
    with pytest.raises(ValueError, match="no parameters"):
        N.load_network(params, 999)
