"""Signal envelopes and normal plots against direct formulas."""

import cmath
import math
from statistics import NormalDist

import numpy as np
import pytest

from tablekit.operators.normality import normal_plot, normality
from tablekit.operators.signals import envelope, hann_smooth
from tablekit.plans.credit import AMOUNTS, amount_normality
from tablekit.plans.sensors import sensor_signal_envelope
from tablekit.sources.tables import read_table


def direct_envelope(x):
    n = len(x)
    spectrum = [sum(v * cmath.exp(-2j * math.pi * k * t / n) for t, v in enumerate(x)) for k in range(n)]
    weight = [1 if k in (0, n / 2) else 2 if k < n / 2 else 0 for k in range(n)]
    return [abs(sum(w * s * cmath.exp(2j * math.pi * k * t / n) for k, (w, s) in enumerate(zip(weight, spectrum)))) / n
            for t in range(n)]


def direct_smooth(x):
    weights = [0.5 - 0.5 * math.cos(2 * math.pi * j / 14) for j in range(15)]
    return [sum(w * x[t + 7 - j] for j, w in enumerate(weights) if 0 <= t + 7 - j < len(x)) / sum(weights) for t in range(len(x))]


@pytest.mark.parametrize("n", [1, 2, 3, 10, 14, 15, 33])
def test_envelope_and_smoothing_equal_direct_sums(n):
    x = np.random.default_rng(n).normal(size=n)
    assert envelope(x) == pytest.approx(direct_envelope(x))
    assert hann_smooth(x, 15) == pytest.approx(direct_smooth(x))


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_series_envelopes(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    series = {}
    rows = read_table(spark, root, "sensor_readings").dropna(subset=["series_id", "measurement_number"]).toPandas()
    for s, part in rows.groupby("series_id"):
        if part.measurement_number.is_unique:
            series[s] = part.sort_values("measurement_number").linear_acceleration_z.fillna(0).to_numpy()
    got = {r.series_id: r for r in sensor_signal_envelope(spark, root).collect()}
    assert series.keys() <= got.keys()
    for s, x in list(series.items())[:5]:
        height, level, r = np.array(direct_envelope(x)), direct_smooth(x), got[s]
        assert [r.envelope_mean, r.envelope_std, r.envelope_max] == pytest.approx([height.mean(), height.std(), height.max()])
        assert [r.smooth_mean, r.smooth_min, r.smooth_max] == pytest.approx([np.mean(level), min(level), max(level)])


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_amounts_against_normal_quantiles(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    table = read_table(spark, root, "applicants").select(*AMOUNTS).toPandas()
    got = {(r.amount, r.scale): r for r in amount_normality(spark, root).collect()}
    assert len(got) == 8
    for amount in AMOUNTS:
        values = np.sort(table[amount][table[amount] > -1].to_numpy(float))
        n = len(values)
        last = 0.5 ** (1 / n)
        shares = [1 - last, *((i - 0.3175) / (n + 0.365) for i in range(2, n)), last]
        q = [NormalDist().inv_cdf(p) for p in shares]
        for scale, v in (("raw", values), ("log", np.log1p(values))):
            r = got[amount, scale]
            slope, intercept = np.polyfit(q, v, 1)
            assert r.n == n
            assert [r.mean, r.sigma, r.slope, r.intercept, r.r] == pytest.approx(
                [v.mean(), v.std(), slope, intercept, np.corrcoef(q, v)[0, 1]], rel=1e-6)


def test_normality_of_few_or_equal_values(spark):
    rows = [("one", 5.0, 1), ("same", 2.0, 1), ("same", 2.0, 2), ("same", 2.0, 2), ("two", 1.0, None), ("two", 3.0, 1)]
    plot = normal_plot(spark.createDataFrame(rows, "name string, value double, id int"), "name", "value", "id")
    got = {r.name: tuple(r)[1:] for r in normality(plot, ["name"], "value").collect()}
    assert got["one"] == (1, 5.0, 0.0, None, None, None)
    assert got["same"] == (3, 2.0, 0.0, 0.0, 2.0, None)
    assert got["two"][:3] == (2, 2.0, 1.0) and got["two"][5] == pytest.approx(1)
