import numpy as np

from audienceflow.llm import hard_negatives


def test_curve_passes_every_cell_once_and_only_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = hard_negatives.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def brute_force(ids, labels, vectors, every):
    out = []
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            below = [i for i in order if labels[i] != labels[a]
                     and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out += [(ids[a], ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(below[:10], 1)]
    return out


def test_matches_brute_force_with_copies_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 32)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (3000, 6)) + 20 * rng.integers(-1, 2, (3000, 1))
    vectors[500:1500] = vectors[500]
    labels, ids = rng.integers(0, 3, 3000), rng.permutation(3000)
    rows = [(int(i), int(y), v.tolist()) for i, y, v in zip(ids, labels, vectors)]
    odd = [(None, 1, [1] * 6), (4000, None, [1] * 6), (4050, 1, None), (4100, 1, [1, 2]), (4150, 1, [None] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>").selectExpr(
        "*", "'x' AS windows", "'y' AS place")
    got = hard_negatives.hard_negatives(table, table.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(ids, labels, vectors, 50))
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives.hard_negatives(table, table.limit(0)).count() == 0
