"""Hard negatives against brute force over small made-up vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.llm import hard_negatives as mining

DDL = "vec_id long, label int, embedding array<double>, score string"


def _brute(rows, positives=5, negatives=10):
    good = [(i, l, [int(np.floor(256 * x)) for x in v]) for i, l, v, _ in rows
            if i is not None and l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, label, v in good:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, l) for i, l, w in good)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            near = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:negatives]
            out += [(anchor, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("block", [2048, 7])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    monkeypatch.setattr(mining, "HELD_BLOCKS", 1 if block == 7 else 16)
    rng = random.Random(6)
    rows = [(i, rng.randrange(3), [rng.choice([-0.4, 0.1, 0.3, 0.35]) for _ in range(6)], "clash") for i in range(150)]
    rows += [(150, None, [1.0] * 6, ""), (160, 1, None, ""), (170, 1, [1.0, None], ""), (180, 1, [float("nan")], ""), (190, 1, [float("inf")], ""),
             (None, 1, [1.0] * 6, ""), (200, 7, [0.5] * 6, ""), (210, 2, [0.5, 0.5], ""), (220, 2, [], ""), (230, 2, [-0.3] * 6, ""),
             (240, 1, [900.0, -70_000.5, 3.0], "")]
    rng.shuffle(rows)
    got = mining.hard_negatives(spark.createDataFrame(rows, DDL), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == _brute(rows)


def test_products_are_exact_up_to_62_bits():
    rng = np.random.default_rng(2)
    for most, width in ((3, 1), (300, 64), (2 ** 27, 64), (2 ** 29, 3), (2, 5000)):
        a, b = rng.integers(-most, most + 1, (9, width)), rng.integers(-most, most + 1, (11, width))
        want = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
        assert mining.exact_products(a.astype(float), b.astype(float)).tolist() == want
    with pytest.raises(ValueError):
        mining.exact_products(np.full((1, 8), 2.0 ** 31), np.full((1, 8), 2.0 ** 31))


def test_no_vectors_and_no_anchors(spark):
    vectors = spark.createDataFrame([(1, 1, [0.5], ""), (2, 1, [0.5], "")], DDL)
    assert mining.hard_negatives(vectors, F.lit(False)).count() == 0
    assert mining.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
