"""Risk spreads to the one solution of its equations, and scores reach every template account."""

from __future__ import annotations

import os

import numpy as np
import pytest

from riskloom.plans import inputs, shared
from riskloom.sources.schemas import OPERATIONS, TRANSACTIONS
from riskloom.streaming import devices
from table_dirs import data_dirs


def test_spread_risk_solves_its_equations(spark):
    own = {1: 1.0, 2: 0.0, 3: 0.5, 4: 0.5, 5: 0.0}
    uses = [(1, "a"), (3, "a"), (3, "b"), (2, "b"), (4, "b"), (5, "c")]
    codes = sorted({c for _, c in uses})
    has = np.array([[(u, c) in uses for c in codes] for u in own], float)
    around = (has / np.maximum(has.sum(1, keepdims=True), 1)) @ (has / has.sum(0)).T
    expected = np.linalg.solve(np.eye(len(own)) - around / 2, np.array(list(own.values())) / 2)
    found = shared.spread_risk(spark.createDataFrame(list(own.items()), "uid long, score double"),
                               spark.createDataFrame(uses, "uid long, code string"), ["score"])
    assert {r.uid: r.score for r in found.collect()} == pytest.approx(dict(zip(own, expected)), rel=1e-4)


def test_account_without_label_beside_a_risky_one(spark):
    accounts = spark.createDataFrame([(1, 1.0), (2, 0.0), (3, 0.5), (4, None)], "uid long, score double")
    uses = spark.createDataFrame([(1, "a"), (3, "a")], "uid long, code string")
    found = {r.uid: r.score for r in shared.spread_risk(accounts, uses, ["score"]).collect()}
    assert found[3] == pytest.approx(0.625, rel=1e-4) and found[2] == 0 and found[4] is None


@pytest.mark.parametrize("base_dir", data_dirs(), ids=lambda d: os.path.basename(d))
def test_network_scores_cover_the_template(spark, base_dir, scratch):
    folder = f"{scratch}/network-{os.path.basename(base_dir)}"
    found = shared.network_risk_scores(spark, base_dir, folder).collect()
    assert sorted(r.uid for r in found) == sorted(r.uid for r in inputs.score_template(spark, base_dir).collect())
    assert all(0 <= r.tag <= 1 for r in found)
    assert 0 <= spark.read.parquet(f"{folder}/quality").first()["weighted_tpr"] <= 1


def test_late_use_corrects_a_shared_device(spark, scratch):
    def log(name, schema, *rows):
        uses = spark.createDataFrame([(uid, 1, f"00:00:{s}", "d", "train") for uid, s in rows],
                                     "uid long, day int, time string, device_code1 string, split string")
        full = spark.createDataFrame([], schema).unionByName(uses, allowMissingColumns=True)
        full.coalesce(1).write.mode("append").parquet(f"{scratch}/shared-devices/{name}")

    def run():
        root = f"{scratch}/shared-devices"
        devices.start_shared_devices(spark, f"{root}/ops", f"{root}/trans", f"{root}/table", f"{root}/ck").awaitTermination()
        return [(r.accounts, r.shared_at % 60) for r in devices.shared_devices_table(spark, f"{root}/table").collect()]

    log("trans", TRANSACTIONS, (7, 30))
    log("ops", OPERATIONS, (5, 10), (5, 20))
    assert run() == [(2, 30)]
    log("ops", OPERATIONS, (9, 15))
    assert run() == [(3, 15)]
