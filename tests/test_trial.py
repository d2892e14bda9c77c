"""Python predictor files compared on the same hold-out, with files made for the tests."""

from __future__ import annotations

import pytest

from demandcast.jobs import trial
from demandcast.operators import features, scoring
from demandcast.plans import demand
from support import sf_dir

FILES = {
    "mean": "def predict(matrix):\n    return matrix[:, 2]\n",
    "same": "def predict(matrix):\n    matrix[:, 1:] = 0\n    return matrix.sum(axis=1)\n",  # alters its input
    "copy": "def predict(matrix):\n    return matrix[:, 0]\n",
    "raises": "def predict(matrix):\n    raise RuntimeError('made to fail')\n",
    "short": "def predict(matrix):\n    return matrix[:1, 0].sum()\n",
    "empty": "",
    "unreadable": "def predict(:\n",
}


def _write(folder, names):
    folder.mkdir()
    for name in names:
        (folder / f"{name}.py").write_text(FILES[name])
    (folder / "notes.txt").write_text("not a predictor")
    return str(folder)


def test_broken_files_leave_the_others_alone(spark, tmp_path, caplog):
    zone_hour = demand.demand_zone_hours(spark, sf_dir("0.001"))
    got = {r.model: r for r in trial.run(spark, zone_hour, _write(tmp_path / "in", FILES), str(tmp_path / "out")).collect()}
    assert {m for m, r in got.items() if r.ok} == {"mean", "same", "copy"}
    assert all(r[2:] == (None, None, None, None, False) for r in got.values() if not r.ok)
    assert all(name in caplog.text for name in ("raises", "short", "empty", "unreadable"))
    test = features.positional_split(features.training_rows(zone_hour)).where("split = 'test'")
    want = scoring.regression_metrics(test, prediction="pickups").first()
    assert got["same"][2:6] == got["copy"][2:6] == pytest.approx(tuple(want))
    best = min((r.mae, m) for m, r in got.items() if r.ok)[1]
    assert [m for m, r in got.items() if r.chosen] == [best]
    predictions = spark.read.option("header", True).csv(str(tmp_path / "out" / "predictions"))
    assert predictions.count() == zone_hour.count()


def test_no_file_is_chosen_without_rows(spark, tmp_path):
    empty = demand.demand_zone_hours(spark, sf_dir("0.001")).limit(0)
    got = trial.run(spark, empty, _write(tmp_path / "in", ["copy"]), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in got] == [("copy", True, 0, None, None, None, False)]
    with pytest.raises(ValueError):
        trial.run(spark, empty, _write(tmp_path / "none", []), str(tmp_path / "out2"))
