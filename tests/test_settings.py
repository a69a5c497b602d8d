"""Scoring settings: suggested by result files, chosen for a run, kept with it. Documents are made up for the tests."""

from __future__ import annotations

import dataclasses
import json
from decimal import Decimal

import numpy as np
import pytest

from tierline.config import DEFAULT_SCORING, Bands, ScoringConfig, Tiers, Weights
from tierline.plans import stored
from tierline.session import work_root

OTHER = dataclasses.replace(
    DEFAULT_SCORING,
    revenue=Bands.of(100, 50, 20, "0.5"),
    weights=Weights(revenue=Decimal("1"), frequency=Decimal("0"), punctuality=Decimal("0"), volume=Decimal("0"), diversity=Decimal("0")),
    tiers=Tiers(diamond="Top", bronze="Rest", diamond_min=Decimal("10")),
)


@pytest.mark.parametrize("config", [DEFAULT_SCORING, OTHER])
def test_settings_survive_as_text(config):
    assert ScoringConfig.from_json(config.to_json()) == config


def _profile(net, units, on_time, brands):
    return {"customer_code": "1", "revenue": {"net": net}, "units": {"net": units}, "payments": {"on_time_pct": on_time}, "brands": brands}


def test_cuts_from_a_folder_of_result_files(spark, tmp_path):
    profiles = [_profile(float(k), str(2 * k), k % 101, ["X"]) for k in range(1, 200)] + [_profile(None, "many", -1, []), {"customer_code": "1"}]
    folder = tmp_path / "results"
    (folder / "older").mkdir(parents=True)
    (folder / "list.json").write_text(json.dumps(profiles[:150], indent=1))
    (folder / "one.json").write_text(json.dumps(profiles[150]))
    (folder / "older" / "rest.json").write_text(json.dumps(profiles[151:]))
    (folder / "broken.json").write_text(json.dumps(profiles)[:-40])
    got = {(r["metric"], r["points"]): r["cut"] for r in stored.settings_from_files(spark, str(folder)).collect()}
    revenue, units = np.arange(1, 200), 2 * np.arange(1, 200)
    on_time = np.array([k % 101 for k in range(1, 200) if k % 101])
    want = {("revenue", p): int(np.percentile(revenue, q)) for p, q in zip((10, 8, 6, 4), (95, 90, 75, 50))}
    want |= {("units", p): int(np.percentile(units, q)) for p, q in zip((10, 8, 6, 4), (95, 90, 75, 25))}
    want |= {("punctuality", p): round(np.percentile(on_time, q)) for p, q in zip((10, 8, 6, 4), (90, 75, 50, 25))}
    want |= {("brands", p): c for p, c in zip((10, 8, 6, 4), (6, 4, 2, 1))}
    assert got == want
    unreadable = spark.read.parquet(f"{work_root(spark)}/tables/unreadable_result_files/*").collect()
    assert [r["file_name"].rpartition("/")[2] for r in unreadable] == ["broken.json"]
