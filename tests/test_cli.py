"""The command-line runner: any job by name against an export folder."""

from __future__ import annotations

import inspect
import os
import subprocess
import sys
import tempfile

from tests.conftest import data_dir
from tillsight.plans.catalog import JOBS


def test_every_job_takes_a_session_and_a_folder():
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "base"], name


def test_runner_saves_a_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "summary")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    proc = subprocess.run(
        [sys.executable, "-m", "tillsight", "catalog_summary", data_dir("sf0.001"), "--save", out,
         "--master", "local[1]"],
        cwd=root, capture_output=True, text=True, timeout=600)
    assert proc.returncode == 0, proc.stderr[-2000:]
    row = spark.read.parquet(out).first()
    assert (row.item_count, row.category_count) == (57, 9)
