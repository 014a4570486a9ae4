"""End-to-end tests from input files to exports, through the library API and the CLI."""

from __future__ import annotations

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from careatlas import catalog, cli
from careatlas.columns import POSTAL_CODE, REGISTRY_COLUMNS
from careatlas.plans.directory import current_directory_refresh
from careatlas.storage.table import Table
from tests.examples import PROVIDERS
from tests.support import read_export, write_folder, write_table


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def stored(spark, table_dir: Path) -> Table:
    return Table(spark, str(table_dir))


def test_cli_forwards_settings_and_rejects_unknown_keys(spark, tmp_path, out, capsys):
    base_args = [
        "run",
        "registry_sample_extract",
        "--data",
        write_folder(tmp_path / "data", providers=PROVIDERS),
    ]
    cli.main([*base_args, "--out", str(out), "--set", "size=4"])
    assert len(read_export(out / "registry_sample")) == 4
    with pytest.raises(SystemExit, match="1"):
        cli.main([*base_args, "--set", "rows=4"])
    assert "Cannot set 'rows=4'" in capsys.readouterr().err


def test_cli_lists_every_job_with_its_description(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and catalog.get_job_description(job) in stdout
        for name, job in catalog.discover_jobs().items()
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in catalog.discover_jobs() if f"| `{name}` |" not in readme
    ] == []
