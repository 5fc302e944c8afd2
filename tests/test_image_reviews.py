"""Jobs over valid images and saved networks: galleries of mistakes, missing scores, pixel statistics."""

import math

import numpy as np
import pytest

from kestrel.functions.text import CLASS_NAMES
from kestrel.plans import classes as C
from kestrel.plans import images as I
from kestrel.plans import networks as W
from tests.oracle import assert_same, duck


def test_mistake_gallery(spark, sf001):
    valid = duck(sf001, f"SELECT image_id, label, pixels FROM ({I.VALID_IMAGES_SQL}) WHERE split = 'test'").set_index("image_id")
    scored = W.saved_network_inference(spark, sf001, (501, 502)).where("not correct").toPandas()
    scored = scored[scored.image_id.isin(valid.index)]
    scored["label"] = valid.label.loc[scored.image_id].to_numpy()
    found = W.mistake_gallery(spark, sf001, top=3).toPandas()
    want = 0
    for (model, label), own in scored.groupby(["model_id", "label"]):
        best = own.sort_values(["confidence", "image_id"], ascending=[False, True]).head(3)
        got = found[(found.model_id == model) & (found.label == label)].sort_values("pos")
        assert got.pos.tolist() == list(range(1, len(best) + 1)) and got.image_id.tolist() == best.image_id.tolist()
        assert got.predicted.tolist() == best.predicted.tolist() and np.allclose(got.confidence, best.confidence)
        assert got.caption.tolist() == [f"Pred: {CLASS_NAMES[p]} ({p}), True: {CLASS_NAMES[label]} ({label})" for p in best.predicted]
        assert [bytes(x) for x in got.pixels] == [bytes(valid.pixels[i]) for i in best.image_id]
        want += len(best)
    assert len(found) == want > 10


def test_backfill_scores_every_image_once(spark, sf0001, scratch):
    found = W.unscored_image_backfill(spark, sf0001, out=scratch).toPandas()
    valid = duck(sf0001, f"SELECT image_id, label FROM ({I.VALID_IMAGES_SQL})").set_index("image_id")
    logged = duck(sf0001, "SELECT DISTINCT model_id, image_id FROM class_score_logs WHERE len(logits) = 10 AND list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND isfinite(x)))")
    for model in (501, 502):
        due = set(valid.index) - set(logged.image_id[logged.model_id == model])
        own = found[found.model_id == model].set_index("image_id")
        assert own.index.is_unique and set(own.index) == due
        assert (own.label == valid.label.loc[own.index]).all()
        want = W.mlp_predict(spark, sf0001, model).toPandas().set_index("image_id").log_probs.loc[own.index]
        assert np.allclose(np.stack(own.log_probs), np.stack(want))
    assert set(found.model_id) == {501, 502}
    assert W.unscored_image_backfill(spark, sf0001, out=scratch).count() == 0
    assert W.unscored_image_backfill(spark, sf0001).count() == len(found)


def test_network_comparison(spark, sf001):
    logs = duck(sf001, f"""
        SELECT model_id, image_id, split, list_position(logits, list_max(logits)) - 1 = i.label AS good FROM (
          SELECT *, row_number() OVER (PARTITION BY model_id, image_id ORDER BY scored_at DESC, score_id DESC) AS k FROM class_score_logs
          WHERE len(logits) = 10 AND list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND isfinite(x)))) l
        JOIN ({I.VALID_IMAGES_SQL}) i USING (image_id) WHERE k = 1""")
    want = {}
    for (_, split), own in logs.groupby(["image_id", "split"]):
        own = sorted(zip(own.model_id, own.good))
        for k, (a, right_a) in enumerate(own):
            for b, right_b in own[k + 1 :]:
                want.setdefault((a, b, split), []).append((bool(right_a), bool(right_b)))
    found = C.network_comparison(spark, sf001).collect()
    assert {(r.model_a, r.model_b, r.split) for r in found} == want.keys() and found
    for r in found:
        own = want[r.model_a, r.model_b, r.split]
        counts = [own.count(x) for x in ((True, True), (True, False), (False, True), (False, False))]
        assert [r.n, r.both_right, r.only_a, r.only_b, r.both_wrong] == [len(own), *counts]
        assert r.p_value == pytest.approx(C.sign_test(*counts[1:3]))


def test_sign_test():
    for n in range(0, 40):
        for a in range(n + 1):
            want = sum(math.comb(n, k) for k in range(n + 1) if abs(2 * k - n) >= abs(2 * a - n)) / 2**n
            assert C.sign_test(a, n - a) == pytest.approx(want, rel=1e-10)
    assert C.sign_test(0, 5000) == 0 and C.sign_test(500_000, 500_000) == 1


def test_pixel_statistics(spark, sf0001, scratch):
    assert_same(I.image_normalization_fit(spark, sf0001), sf0001, I.IMAGE_NORMALIZATION_FIT_SQL, tol=1e-12)
    spark.read.parquet(sf0001 + "/image_records.parquet").where("split = 'test'").write.parquet(scratch + "/image_records.parquet")
    assert tuple(I.image_normalization_fit(spark, scratch).first()) == (0, None, None)
