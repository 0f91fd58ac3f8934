import numpy as np
import pytest

from audienceflow.llm import whitening


@pytest.mark.parametrize("spread", [40, 1 << 40])
def test_cross_products_are_exact(spread):
    rows = np.random.default_rng(1).integers(-spread, spread, (333, 5))
    exact = rows.astype(object).T @ rows.astype(object)
    assert (whitening.cross_products(rows) == exact).all()


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(400, 20)) * np.arange(1, 21) * 9).astype(int) + 1_000_000
    x[:, 3] = 7                      # a dimension without variance
    x[200:300] = x[0]                # copies count once in the fit
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(None, x[5].tolist()), (900, None), (901, [1, 2]),
                                                         (902, [None] * 20), (903, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("*", "'x' AS whitened")
    got = whitening.whiten(table).toPandas()
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert len(got) == 401 * 16 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    expected = ((n * x - sums) ** 2).sum(axis=1)
    first = got[got["component"] == 1].dropna(subset=["vec_id"]).set_index("vec_id")
    assert [int(first["deviation"][i]) for i in range(400)] == expected.tolist()
    wide = got.dropna(subset=["vec_id"]).pivot(index="vec_id", columns="component", values="whitened")
    copies = wide.loc[np.unique(x, axis=0, return_index=True)[1]].to_numpy()
    assert np.abs(copies.T @ copies / n - np.eye(16)).max() < 1e-9
    variances = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    explained = got.groupby("component")["explained"].first().to_numpy()
    np.testing.assert_allclose(explained, variances[:16] / variances.sum(), rtol=1e-9)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (3, [5, 8])], "vec_id long, vector array<long>")
    got = whitening.whiten(table).toPandas()
    assert len(got) == 6 and got[got["component"] == 2]["whitened"].isna().all()
    assert np.allclose(got[got["component"] == 1]["whitened"].abs(), 1)
    assert whitening.whiten(table.limit(0)).count() == 0
