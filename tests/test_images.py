import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.plans import images as I
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "job, sql",
    [
        (I.image_dataset_load, I.VALID_IMAGES_SQL),
        (I.image_decode, I.IMAGE_DECODE_SQL),
        (I.image_normalize, I.IMAGE_NORMALIZE_SQL),
        (I.pixel_table, I.PIXEL_TABLE_SQL),
        (I.shuffled_batches, I.SHUFFLED_BATCHES_SQL),
        (I.array_reshape, I.ARRAY_RESHAPE_SQL),
        (I.row_lookup, I.ROW_LOOKUP_SQL),
        (I.head_rows, I.HEAD_ROWS_SQL),
    ],
)
def test_matches_sql(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sf0001, sql)


def test_odd_images(spark, odd):
    assert_same(I.image_dataset_load(spark, odd), odd, I.VALID_IMAGES_SQL)


def test_normalize_literals(spark):
    from kestrel.operators import network as N

    x = N.decode_normalize([bytes([0, 255] * 392)])
    assert abs(x[0, 0] - (-0.424213)) < 1e-6 and abs(x[0, 1] - 2.821487) < 1e-6


def test_batches_cover_every_image_once(spark, sf001):
    b = I.shuffled_batches(spark, sf001, epochs=2).toPandas()
    n = duck(sf001, f"SELECT count(*) n FROM ({I.VALID_IMAGES_SQL}) WHERE split = 'train'").n[0]
    for e, g in b.groupby("epoch"):
        assert len(g) == n and g.image_id.is_unique
        r = g.batch_id * 64 + g.position
        assert sorted(r) == list(range(n))
    e1 = b[b.epoch == 1].sort_values("image_id").batch_id.to_numpy()
    e2 = b[b.epoch == 2].sort_values("image_id").batch_id.to_numpy()
    assert not np.array_equal(e1, e2)


def test_row_lookup_more_positions(spark, sf001):
    pos = [0, 1, 5, 63, 64, 200, -1, 10**9]
    got = I.row_lookup(spark, sf001, split="train", indices=tuple(pos)).orderBy("idx").toPandas()
    want = duck(sf001, f"SELECT image_id FROM ({I.VALID_IMAGES_SQL}) WHERE split = 'train' ORDER BY image_id")
    exp = [(p, want.image_id[p]) for p in sorted(pos) if 0 <= p < len(want)]
    assert list(zip(got.idx, got.image_id)) == exp
