"""End-to-end tests for the study pipeline and CLI, using synthetic CSV files."""

import numpy as np
import pandas as pd
import pytest

from tests.odd_tables import make_csv_text
from tests.support import random_walk
from trendmill import cli

pytestmark = pytest.mark.usefixtures("merged_partitions")

SMALL_GRID = {"max_depth": (1, 2), "n_estimators": (5,)}
BACKTEST_TABLES = {"equity_curves", "backtest_totals"}


def list_tables(folder):
    return {path.name for path in folder.glob("[a-z]*")}


def write_downloads(folder, tail_seed=0, tail_bars=50):
    """Write 450-bar CSV files for three symbols. ``tail_seed`` affects only test-period bars."""
    for i in range(3):
        closes = random_walk(450 - tail_bars, i)
        closes += random_walk(tail_bars, 10 + i + tail_seed)
        csv_text = make_csv_text(np.random.default_rng(i), closes) + "not,a,bar\n"
        (folder / f"S{i}_daily.csv").write_text(csv_text)
    return str(folder)


@pytest.fixture(scope="module")
def downloads(tmp_path_factory):
    return write_downloads(tmp_path_factory.mktemp("downloads"))


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_watch_command_ingests_input_folder(command, downloads, tmp_path, capsys):
    command("watch", "downloads", downloads, tmp_path)
    assert "file_id" in capsys.readouterr().out
    assert len(pd.read_parquet(tmp_path / "bars")) == 1350


@pytest.mark.parametrize(
    ("job", "table"),
    [("class_balance", "class_balance"), ("intraday_daily_bars", "daily_bars")],
)
def test_run_command_writes_job_output(command, odd_dir, tmp_path, job, table):
    command("run", job, odd_dir, tmp_path)
    assert len(pd.read_parquet(tmp_path / table))
