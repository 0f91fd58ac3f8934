import numpy as np

from audienceflow.llm import vector_search


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-20, 20, (3000, 6))
    vectors[100:1500] = vectors[100]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (None, [1] * 6), (5000, None), (5001, [1, 2])],
                                  "vec_id long, vector array<long>")
    expected = []
    for q in range(0, 3000, 150):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:5]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    got = vector_search.top_k(table, table.where("vec_id % 150 = 0 and vec_id < 5000"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert vector_search.top_k(table.limit(0), table).count() == 0
