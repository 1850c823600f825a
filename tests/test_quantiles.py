import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.operators import quantiles
from ebbwatch.operators.quantiles import compute_fine_buckets, summarise_values

PROBABILITIES = [0.0, 0.01, 0.25, 0.5, 0.75, 1.0]

_rng = np.random.default_rng(0)
SERIES = {
    "both signs": _rng.normal(size=5000),
    "all magnitudes": _rng.choice([-1, 1], 3000)
    * 10.0 ** _rng.uniform(-320, 150, 3000),
    "large offset": 1e12 + _rng.random(5000),
    "adjacent doubles": 1 + np.arange(3001) % 200 * np.finfo(float).eps,
    "one hot value": np.where(
        _rng.random(6000) < 0.4, 100.25, _rng.uniform(100, 101, 6000)
    ),
    "signed zeros": np.array([0.0, -0.0, 0.0, 1.0]),
    "single": np.array([0.1]),
}


@pytest.fixture(scope="module")
def values(spark):
    names = np.repeat(list(SERIES), [len(series) for series in SERIES.values()])
    table = pa.table({"series": names, "value": np.concatenate(list(SERIES.values()))})
    return spark.createDataFrame(table).repartition(4)


@pytest.mark.parametrize("budget", [1, 2**15])
def test_quantiles_are_exact_regardless_of_bucket_budget(values, budget, monkeypatch):
    monkeypatch.setattr(quantiles, "_BUCKET_BUDGET", budget)
    summaries = summarise_values(values, ["series"], PROBABILITIES)
    for name, series in SERIES.items():
        summary = summaries[name,]
        bounds = [
            np.quantile(series, PROBABILITIES, method=method)
            for method in ("lower", "higher")
        ]
        assert (
            summary.around(PROBABILITIES).high.tolist()
            == np.column_stack(bounds).ravel().tolist()
        )
        assert [summary.quantile(p) for p in PROBABILITIES] == pytest.approx(
            np.quantile(series, PROBABILITIES), 1e-14
        )
        assert (summary.n, summary.extremes) == (
            len(series),
            (series.min(), series.max()),
        )
        assert summary.mean == pytest.approx(series.mean())
    assert summaries["both signs",].std == pytest.approx(
        SERIES["both signs"].std(ddof=1)
    )


@pytest.mark.parametrize("n_bins", [10, 200])
def test_fine_buckets_have_bounded_size_or_one_distinct_value(values, n_bins):
    for (name,), buckets in compute_fine_buckets(values, ["series"], n_bins).items():
        distinct = np.unique(SERIES[name])
        assert buckets.n.sum() == len(SERIES[name])
        assert (
            (2 * n_bins * buckets.n <= len(SERIES[name]))
            | (buckets.low == buckets.high)
        ).all()
        assert len(distinct) > n_bins or buckets.low.tolist() == distinct.tolist()


@pytest.mark.parametrize("value", [float("nan"), float("inf")])
def test_rejects_non_finite_values(spark, value):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", value)], "series string, value double"
    )
    with pytest.raises(ValueError, match="finite"):
        summarise_values(df, ["series"], [0.5])
