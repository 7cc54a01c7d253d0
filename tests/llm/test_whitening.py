"""Whitening against a plain version with numpy."""

from __future__ import annotations

import numpy as np
import pytest

from tablewatch.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_whitened_vectors_match_a_plain_version(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(2500, 12)) @ rng.normal(size=(12, 12)) + 5).astype("f4")
    vectors[100:900] = vectors[100]  # many copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, None), (-2, [], None), (-3, [1.0] * 11 + [None], None), (-4, [1.0] * 11 + [float("nan")], None),
           (-5, [float("-inf")] * 12, None), (-6, [1.0] * 13, None)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), steps=1024, offset=100_000).toPandas()
    found = found.sort_values(["vec_id", "component"])
    assert len(found) == 8 * len(rows) and set(found["n"]) == {2500}

    x = np.floor(vectors.astype("f8") * 1024).astype("i8") + 100_000
    apart = x * len(x) - x.sum(0)
    assert found["deviation"].tolist() == np.repeat((apart ** 2).sum(1), 8).tolist()
    covariance = np.cov(x.T, bias=True)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:8], axes[:, ::-1][:, :8]
    expected = apart / len(x) @ axes / np.sqrt(variances)
    got = found["whitened"].to_numpy().reshape(-1, 8)
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-8)
    assert found["explained"].to_numpy()[:8] == pytest.approx(variances / np.trace(covariance))
    assert found["identity_error"].max() < 1e-8


def test_vectors_on_a_line_have_one_component(spark):
    rows = [(i, [float(i), 2.0 * i, 0.0], None) for i in range(4)]
    found = whiten(spark.createDataFrame(rows, SCHEMA), steps=1).toPandas()
    assert len(found) == 12 and found["whitened"].notna().sum() == 4
    assert found.groupby("component")["explained"].first().tolist() == pytest.approx([1, 0, 0])


def test_one_vector_huge_entries_and_no_vectors(spark):
    one = whiten(spark.createDataFrame([(7, [1.5, 2.5], None)], SCHEMA)).toPandas()
    assert one["whitened"].isna().all() and one["deviation"].tolist() == [0, 0]
    huge = whiten(spark.createDataFrame([(1, [3e38, 0.0], None), (2, [-3e38, 1.0], None)], SCHEMA), steps=1).toPandas()
    assert len(huge) == 4 and huge["deviation"].isna().all()
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
