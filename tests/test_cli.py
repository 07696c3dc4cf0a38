from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

from splitline import cli
from splitline.catalog import get_batch_jobs, get_streaming_jobs
from tests.builders import build_file_rows, build_race_tables, read_rows, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 2 * len(get_batch_jobs())
    assert "odd_pace_legs(fast, slow)" in lines
    assert len(get_streaming_jobs()) == sum(
        name.startswith("stream_") for name in get_batch_jobs()
    )


def test_run_accepts_parameters_and_writes_output(tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **build_race_tables({"a": [0, 1500, None, None, None, None]})
    )
    out_dir = tmp_path / "out"
    cli.main(
        [
            "run",
            "mean_segment_times",
            "--data",
            data_dir,
            "--out",
            str(out_dir),
            "--set",
            "race_id=r",
            "--set",
            'kinds=["media"]',
        ]
    )
    assert read_rows(out_dir, "mean_segment_times") == [
        {"race_id": "r", "split_name": "5K", "n_entries": 1, "mean_sec": 1500}
    ]


def test_rejects_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "shared_chips", "--data", "anywhere", "--set", "k=3"])
    assert "shared_chips has no parameter k" in capsys.readouterr().err


def test_ascii_jvm_locale_does_not_corrupt_names(tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        athlete_files=build_file_rows({"r.athletes.json": [{"id": 1, "name": "Zoë"}]}),
    )
    arguments = [
        "read_athlete_records",
        "--data",
        data_dir,
        "--out",
        str(tmp_path / "out"),
        "--master",
        "local[1]",
    ]
    result = subprocess.run(
        [sys.executable, "-m", "splitline", "run", *arguments],
        cwd=Path(cli.__file__).parents[1],
        env={**os.environ, "LC_ALL": "C"},
        capture_output=True,
        timeout=300,
    )
    # Java 18+ defaults to UTF-8 regardless of locale.
    if result.returncode == 0:
        assert (
            read_rows(tmp_path / "out", "read_athlete_records")[0]["first_name"]
            == "Zoë"
        )
    else:
        assert b"set LC_ALL=C.UTF-8" in result.stderr
