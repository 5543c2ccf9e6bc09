"""Written outputs: JSON Lines profiles, headerless CSV results, reruns that replace."""

from __future__ import annotations

import json
import os
import tempfile

from tablens.plans import corpus as cp
from tablens.plans import disparity as dp


def _part_lines(folder: str, suffix: str) -> list[str]:
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-") and name.endswith(suffix):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                lines.extend(line.rstrip("\n") for line in f if line.strip())
    return lines


def test_profile_corpus_writes_one_json_line_per_dataset_and_reruns_replace(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="tablens-test-"), "profiles")
    rows = cp.profile_corpus(spark, sf001, output_dir=out)
    cp.profile_corpus(spark, sf001, output_dir=out)
    records = [json.loads(line) for line in _part_lines(out, ".json")]
    datasets = {r.dataset_id for r in rows.select("dataset_id").distinct().collect()}
    assert sorted(r["dataset_id"] for r in records) == sorted(datasets)
    for rec in records:
        positions = [c["column_position"] for c in rec["columns"]]
        assert positions == sorted(positions)


def test_disparity_report_writes_a_b_c_and_tally(spark, sf001):
    out = tempfile.mkdtemp(prefix="tablens-test-")
    c = dp.disparity_report(spark, sf001, output_dir=out)
    a_lines = _part_lines(os.path.join(out, "A"), ".csv")
    c_lines = _part_lines(os.path.join(out, "C"), ".csv")
    assert len(a_lines) == len(c_lines) == c.count()
    assert all(len(line.split(",")) == 5 for line in a_lines)
    # C is sorted by widest gap descending with empty gaps last.
    gaps = [line.split(",")[1] for line in c_lines]
    present = [float(g) for g in gaps if g]
    assert present == sorted(present, reverse=True)
    assert gaps[len(present):] == [""] * (len(gaps) - len(present))
    tally = _part_lines(os.path.join(out, "tally"), ".csv")
    assert sum(int(line.rsplit(",", 1)[1]) for line in tally) == len(c_lines)
