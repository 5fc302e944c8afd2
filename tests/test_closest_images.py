"""The closest training image of every test image."""

import numpy as np
import pandas as pd
import pytest

from kestrel.operators.closest import _in_slices, closest_images, grouped_cells
from kestrel.plans import images as I
from tests.oracle import duck


def closest(images, references):
    """Per image the (distance, id, label) of its closest reference by comparing all."""
    references = references.sort_values("image_id")
    pixels = np.stack([np.frombuffer(bytes(p), np.uint8).astype(np.int64) for p in references.pixels])
    found = {}
    for image, own in zip(images.image_id, images.pixels):
        distances = ((pixels - np.frombuffer(bytes(own), np.uint8)) ** 2).sum(axis=1)
        k = distances.argmin()
        found[image] = (distances[k], references.image_id.iloc[k], references.label.iloc[k])
    return found


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_leak_check(spark, request, scratch, table):
    folder = request.getfixturevalue(table)
    valid = duck(folder, I.VALID_IMAGES_SQL)
    test = valid[valid.split == "test"]
    want = closest(test, valid[valid.split == "train"])
    found = I.image_leak_check(spark, folder, out=scratch).toPandas()
    assert len(found) == len(test) > 5
    assert {r.image_id: (r.distance, r.nearest_id, r.nearest_label) for r in found.itertuples()} == want
    assert found.set_index("image_id").label.to_dict() == test.set_index("image_id").label.to_dict()
    baseline = spark.read.parquet(scratch + "/image_leak_check/*/baseline").first()
    assert baseline.n == len(test) and baseline.accuracy == pytest.approx((found.label == found.nearest_label).mean())
    assert spark.read.parquet(scratch + "/image_leak_check/*/leaks").count() == (found.distance == 0).sum()


def test_no_training_images(spark, sf0001, scratch):
    spark.read.parquet(sf0001 + "/image_records.parquet").where("split = 'test'").write.parquet(scratch + "/image_records.parquet")
    found = I.image_leak_check(spark, scratch).collect()
    assert found and all(r.nearest_id is None and r.nearest_label is None and r.distance is None for r in found)


def test_distances_are_worked_out_in_slices():
    batches = [pd.DataFrame({"image_id": range(low, high)}) for low, high in ((0, 2500), (2500, 2500), (2500, 2600))]
    slices = list(_in_slices(iter(batches)))
    assert [len(s) for s in slices] == [1024, 1024, 452, 100]
    assert pd.concat(slices).image_id.tolist() == list(range(2600))


def test_copies_and_small_tasks(spark):
    rng = np.random.default_rng(5)
    shapes = rng.integers(0, 256, (6, 16))
    drawn = np.clip(shapes[rng.integers(0, 6, 300)] + rng.integers(-2, 3, (300, 16)) * (rng.random((300, 1)) < 0.6), 0, 255).astype(np.uint8)
    rows = pd.DataFrame({"image_id": rng.permutation(300), "label": rng.integers(0, 10, 300), "pixels": [p.tobytes() for p in drawn]})
    schema = "image_id long, label int, pixels binary"
    images, references = (spark.createDataFrame(part, schema) for part in (rows[:80], rows[80:]))
    found = closest_images(images, references, part_rows=30).collect()
    want = closest(rows[:80], rows[80:])
    assert len(found) == 80 and {r.image_id: (r.distance, r.nearest_id, r.nearest_label) for r in found} == want
    assert sum(r.distance == 0 for r in found) > 10


def test_neighbouring_cells_share_a_group():
    rng = np.random.default_rng(3)
    shape = rng.permutation(np.repeat(np.arange(5), 8))
    centres = shape[:, None] * 50.0 + rng.integers(0, 3, (40, 16))
    groups = grouped_cells(centres, np.full(40, 10), 80)
    assert len(set(zip(shape, groups))) == len(set(groups)) == 5
    sizes = rng.integers(0, 60, 40)
    sizes[7] = 500  # larger than a group may be
    groups = grouped_cells(centres, sizes, 100)
    held = np.bincount(groups, sizes)
    assert sorted(held)[-1] == 500 and sorted(held)[-2] <= 100 and len(held) < 30
