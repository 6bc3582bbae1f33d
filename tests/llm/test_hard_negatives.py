"""Hard negatives against a plain search, on made-up vectors that include odd ones."""

import numpy as np
import pytest

from plie.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def _expected(rows, anchors, positives, negatives, low=30, high=90):
    out = set()
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            found = [(n, j) for n, j, other in scored if other != label and low * -p <= 100 * -n <= high * -p][:negatives]
            out |= {(anchor, i, r, j, -p, -n) for r, (n, j) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("scale", [1, 40_000_000])
def test_negatives_equal_a_plain_search(spark, scale):
    g = np.random.default_rng(3)
    matrix = (np.floor(g.normal(size=(300, 6)) * 8 + 2) * scale).astype(int)
    # Equal rows: ties in every slot.
    matrix[50:120] = matrix[50]
    rows = [(i, int(g.integers(0, 4)), v.tolist()) for i, v in enumerate(matrix)] + [(400, 1, [3, 4]), (401, 1, [3, 3]), (402, 2, [2, 2]), (403, 9, [0] * 6)]
    odd = [(500, None, [1] * 6), (501, 1, None), (502, 1, []), (503, 1, [1, None, 1, 1, 1, 1]), (None, 1, [1] * 6)]
    vectors = spark.createDataFrame([(*r, "own") for r in rows + odd + rows[:40]], SCHEMA).repartition(3)
    anchors = {*range(0, 300, 12), 400, 403, 500, 501}
    got = mine_hard_negatives(vectors, vectors.where(vectors.vec_id.isin(*anchors)), positives=3, negatives=4).collect()
    assert {tuple(r) for r in got} == _expected(rows, anchors, 3, 4) and len(got) > 100
    assert len(got) == len(set(got))


def test_blocks_of_any_size_agree(spark, monkeypatch):
    from plie.llm import hard_negatives as module
    g = np.random.default_rng(5)
    rows = [(i, i % 3, g.integers(-9, 10, 5).tolist()) for i in range(200)]
    vectors = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    monkeypatch.setattr(module, "BLOCK_NUMBERS", 70)
    monkeypatch.setattr(module, "SCORES", 50)
    got = {tuple(r) for r in mine_hard_negatives(vectors, vectors.where("vec_id < 30")).collect()}
    assert got == _expected(rows, set(range(30)), 5, 10)


def test_no_rows_no_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, empty).count() == 0
