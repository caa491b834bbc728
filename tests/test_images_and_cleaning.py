"""Image decoding, quarantine reasons and cleaning counters on small rows built here."""

import os

import pytest

from smudge.plans import images
from smudge.sources.images import decode_images, image_quarantine

GOOD = ":".join(str(i % 256) for i in range(784))


def test_decode_and_quarantine_reasons(spark):
    # Made-up pixel strings: valid, a repeat, NULL, short, a space inside, out of range.
    rows = [
        (1, GOOD, 7), (1, GOOD, 7), (2, None, 9), (3, ":".join(["1"] * 783), 7),
        (4, GOOD.replace(":", " ", 1), 9), (5, ":".join(["256"] + ["0"] * 783), 7), (6, GOOD, None),
    ]
    raw = spark.createDataFrame(rows, "image_id long, image string, category_id int")
    ok = {r.image_id: r for r in decode_images(raw).collect()}
    assert sorted(ok) == [1, 6]
    assert ok[1].pixels == [i % 256 for i in range(784)] and ok[6].category_id is None
    bad = {r.image_id: (r.reason, r.n_tokens) for r in image_quarantine(raw).collect()}
    assert bad == {2: ("null", None), 3: ("count", 783), 4: ("count", 783), 5: ("token", 784)}


def test_split_is_exact_and_repeatable(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    a = images.split_images(spark, data_dir).collect()
    b = images.split_images(spark, data_dir).collect()
    n_test = sum(r.split == "test" for r in a)
    assert n_test == -(-len(a) * 2 // 10)
    assert sorted((r.image_id, r.split) for r in a) == sorted((r.image_id, r.split) for r in b)
