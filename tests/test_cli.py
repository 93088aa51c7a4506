"""Tests for the command-line interface."""

import json

import pytest

from heftcast import cli
from heftcast.jobs import JOBS
from heftcast.sources.workspace import Workspace


@pytest.fixture
def run(spark, monkeypatch, awkward_dir, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    dir_args = ["--data", awkward_dir, "--output", str(tmp_path)]
    return lambda job, *extra_args: cli.main([job, *dir_args, *extra_args])


def test_job_reports_written_tables(spark, run, tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"after_year": 1990, "target": "mine.births"}))
    run("extract_births", "--settings", str(settings_path), "--set", "after_year=2004")
    assert (
        f"stored mine.births at file:{tmp_path}/mine/births/v000001"
        in capsys.readouterr().out
    )
    stored_df = Workspace(spark, str(tmp_path)).read_table("mine.births")
    assert {row.year for row in stored_df.collect()} == {2005}


def test_save_as_writes_report_to_table(spark, run, tmp_path):
    run("split_key_audit", "--save-as", "reports.splits")
    assert Workspace(spark, str(tmp_path)).read_table("reports.splits").count() == 3


@pytest.mark.parametrize(
    ("assignment", "complaint"),
    [
        ("run.colour=red", "no setting run.colour"),
        ("run.source=", "missing settings: source"),
    ],
)
def test_rejects_invalid_settings(run, capsys, assignment, complaint):
    with pytest.raises(SystemExit):
        run("train_select_publish", "--set", assignment)
    assert complaint in capsys.readouterr().err


def test_every_job_has_help(capsys):
    for name in ("", *JOBS):
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*name.split(), "--help"])
        assert exc_info.value.code == 0 and name in capsys.readouterr().out
