"""The command line runs one report into a fresh output folder."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from roadlens.__main__ import main


def report_lines(folder):
    files = [f for f in os.listdir(folder) if not f.startswith((".", "_"))]
    assert len(files) == 1
    return open(os.path.join(folder, files[0])).read().splitlines()


def test_cli_with_extract_folder(spark, scratch, data_dir):
    out = str(scratch / f"cli-{uuid.uuid4().hex}")
    assert main(["--extract", str(data_dir / "sf0.001"), "--analysis", "analytics_code_2", "--output", out]) == 0
    lines = report_lines(os.path.join(out, "analytics_code_2"))
    assert lines[0] == "a,b" and len(lines) == 2


def test_cli_with_configuration(spark, scratch, data_dir):
    out = str(scratch / f"cli-{uuid.uuid4().hex}")
    config = {
        "input": {"inputpath": str(data_dir / "sf0.001"), "units": "crash_units.parquet"},
        "output_path": out,
        "analytics_code": "analytics_code_6",
    }
    path = scratch / f"config-{uuid.uuid4().hex}.json"
    path.write_text(json.dumps(config))
    assert main(["--config", str(path)]) == 0
    lines = report_lines(os.path.join(out, "analytics_code_6"))
    assert lines[0] == "VEH_MAKE_ID,TOTAL_DEATHS,TOTAL_INJURIES,TOTAL_DEATH_INJURIES_CNT"


def test_cli_needs_arguments():
    with pytest.raises(SystemExit):
        main([])
