"""End-to-end tests for each CLI command, using synthetic exports and workbooks."""

from datetime import datetime

import pandas as pd
import pytest

from tests.awkward_tables import (
    DAY,
    MINUTE,
    invoice_workbooks,
    make_invoice_line,
    write_tables,
)
from tests.spreadsheets import HEADERS
from tideloom import cli
from tideloom.sources.tables import table_path
from tideloom.workspace import Workspace


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*argv, output="out"):
        args = cli.build_parser().parse_args([*map(str, argv), str(tmp_path / output)])
        args.run(spark, args)
        return tmp_path / output

    return run_command


@pytest.fixture
def export(tmp_path):
    timestamps = [
        datetime(2014, 4, 10, 0, 4) + 5 * MINUTE * step for step in range(12 * 130)
    ]
    (tmp_path / "requests.csv").write_text(
        "\n".join(["timestamp,value", *(f"{ts},{ts.hour + 1}.0" for ts in timestamps)])
    )
    return tmp_path / "requests.csv"


@pytest.fixture
def workbooks(tmp_path):
    (tmp_path / "books").mkdir()
    (tmp_path / "books/north.xlsx").write_bytes(invoice_workbooks()[0][3])
    return tmp_path / "books"


def test_backtest_single_export(run, export, capsys):
    scores = pd.read_parquet(
        run("backtest", "--format", "exports", "requests", export) / "scores"
    )
    assert scores.sort_values("place").model.iloc[-1] == "naive"
    assert "holt_winters" in capsys.readouterr().out


def test_backtest_csv_with_spreadsheet_headers_and_custom_date_range(run, tmp_path):
    lines = [
        f"5,A,,{day % 7 + 1},{datetime(2020, 1, 1, 9) + day * DAY},1.5,13085.0,X"
        for day in range(70)
    ]
    (tmp_path / "sales.csv").write_text("\n".join([",".join(HEADERS), *lines]))
    output_dir = run(
        "backtest",
        "--format",
        "csv",
        "--last-day",
        "2020-02-29",
        "retail",
        tmp_path / "sales.csv",
    )
    assert pd.read_parquet(output_dir / "profile").n_train.tolist() == [46]


def test_summarise(run, export):
    output_dir = run("summarise", "--requests", export, "--requests-format", "exports")
    assert pd.read_parquet(output_dir / "summary").feed.tolist() == ["requests"]


def test_publish(run, export):
    forecast = pd.read_parquet(
        run("publish", "--format", "exports", export) / "outlook/current"
    )
    assert forecast.yhat.tolist() == pytest.approx(
        (12 * (forecast.ts.dt.hour + 1)).tolist()
    )


def test_forecast_from_saved_models(spark, run, tmp_path):
    start = datetime(2020, 1, 6, 9)
    sales = [
        make_invoice_line("weekly", start + day * DAY, 10 + 5 * (day % 7))
        for day in range(230)
    ] + [make_invoice_line("new", start, 1)]
    lines_path = table_path(
        write_tables(tmp_path / "in", invoice_lines=sales), "invoice_lines"
    )
    models_dir = run(
        "train", "--last-day", (start + 219 * DAY).date(), lines_path, output="models"
    )
    for _ in range(2):
        output_dir = run("forecast", "--models", models_dir, lines_path)
    forecasts = pd.read_parquet(output_dir / "forecasts")
    assert len(forecasts) == 11 * 14
    assert forecasts.yhat.tolist() == pytest.approx(
        [10 + 5 * day.weekday() for day in forecasts.sale_date], rel=0.01
    )
    assert pd.read_parquet(output_dir / "unmodelled").stock_code.tolist() == ["new"]
    Workspace.claim(spark, str(models_dir))
    with pytest.raises(ValueError, match="no finished set"):
        run("forecast", "--models", models_dir, lines_path)


def test_consolidate(run, workbooks):
    assert pd.read_parquet(
        run("consolidate", workbooks) / "summary"
    ).n_lines.tolist() == [82]


def test_load(run, export):
    assert (
        len(pd.read_parquet(run("load", "requests", export) / "lines/outcome=accepted"))
        == 12 * 130
    )


def test_merge(run, workbooks, small_dir):
    output_dir = run(
        "merge",
        "--start-from",
        table_path(small_dir, "invoice_lines"),
        "retail",
        workbooks,
    )
    assert pd.read_parquet(output_dir / "current").workbook_units.sum() == sum(
        5 + day % 7 for day in range(80)
    )


def test_follow(run, small_dir):
    output_dir = run(
        "follow", "meter-means", table_path(small_dir, "meter_readings") + "*"
    )
    assert len(pd.read_parquet(output_dir / "current")) > 0


def test_query(run, small_dir):
    assert (
        len(
            pd.read_parquet(
                run("query", "total_daily_series", small_dir) / "total_daily_series"
            )
        )
        == 699
    )
