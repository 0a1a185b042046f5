"""End-to-end CLI tests, from warehouse creation to reporting."""

from __future__ import annotations

import pytest

from footfall.cli import main
from footfall.sources.store import Store
from footfall.sources.warehouse import Warehouse

CLOCK_ARGS = ["--clock", "2024-03-15T12:00"]


def test_end_to_end_workflow(spark, tmp_path, capsys):
    location = str(tmp_path / "warehouse")
    output = str(tmp_path / "output")
    for command in (
        ["create", location],
        ["seed", location, *CLOCK_ARGS],
        ["check", location, output, *CLOCK_ARGS],
        ["inspect", location, *CLOCK_ARGS],
        ["generate", location, "--users", "45", *CLOCK_ARGS],
        ["report", location, output],
        ["export", location, "v_retention_d1", output],
        [
            "sql",
            location,
            "SELECT concat(sum(cohort_size), ' users in all') FROM v_retention_summary",
        ],
    ):
        assert main(command) == 0, command
    assert "50 users in all" in capsys.readouterr().out
    output_tables = Store(spark, output).snapshot().tables
    assert {
        "dau",
        "rolling_extremes",
        "future_events",
        "v_retention_d1",
    } <= output_tables.keys()
    assert main(["check", location, output, "--clock", "2020-01-01"]) == 1


def test_rejected_batch_returns_nonzero_exit_code(spark, awkward_dir, tmp_path):
    assert main(["load", str(tmp_path), awkward_dir]) == 1
    assert main(["load", str(tmp_path), awkward_dir, "--quarantine"]) == 0
    assert main(["refresh", str(tmp_path)]) == 0
    assert not Warehouse(spark, str(tmp_path)).read("daily_kpis").isEmpty()


def test_query_command_prints_results(spark, small_dir, capsys):
    assert main(["query", "activity.user_funnel", small_dir]) == 0
    assert "users_viewed" in capsys.readouterr().out


def test_unknown_warehouse_or_query_exits_with_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["check", str(tmp_path / "typo"), str(tmp_path / "output")])
    with pytest.raises(SystemExit):
        main(["query", "activity.typo", str(tmp_path)])
    assert "no query activity.typo" in capsys.readouterr().err
