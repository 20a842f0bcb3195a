"""End-to-end tests for every CLI command, using synthetic sales from a shop in France."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests import brute_force, shop
from tests.checks import sorted_tuples
from tests.shop import make_line, make_message
from tillsight import cli
from tillsight.jobs.extracts import load_centres
from tillsight.jobs.models import load_model
from tillsight.queries import catalogue
from tillsight.sources.store import Store

SALES = [
    make_line(
        customer_id,
        f"2020-{month:02d}-{customer_id:02d}",
        customer_id,
        country="France",
    )
    for customer_id in range(1, 21)
    for month in range(1, 7 + customer_id % 2 * 3)
]
FRANCE_ARGS = ("--country", "France")
STUDY_ARGS = ("--study", "2020-01-01", "2020-07-01", "2020-10-01")


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "sales.csv").write_text(shop.to_csv_text(SALES))
    return tmp_path / "in"


@pytest.fixture
def feed(tmp_path):
    rows = [make_message(1, make_line(50, "2020-02-02", country="France"))] * 2
    shop.write_table(tmp_path / "feed" / "1.parquet", rows, shop.FEED)
    return tmp_path / "feed"


def test_reports_accept_country_and_support_show_and_tidy(
    spark, run, exports, tmp_path, capsys
):
    out_dir = tmp_path / "out"
    run("audit", exports, out_dir)
    run("kpis", exports, out_dir, *FRANCE_ARGS, "--as-of", "2020-03-15")
    run("segments", exports, out_dir, *FRANCE_ARGS)
    store = Store(spark, out_dir)
    assert sorted_tuples(store.read("audit"), "accepted") == [(len(SALES),)]
    assert sorted_tuples(store.read("growth")) == [
        (202001, 2100, None),
        (202002, 2100, 0),
    ]
    assert store.read("customers").count() == 20

    run("show", out_dir)
    assert store.paths("elbow")[0] in capsys.readouterr().out
    run("show", out_dir, "growth")
    assert "2100.0000" in capsys.readouterr().out
    run("tidy", out_dir)
    assert capsys.readouterr().out.split() == store.unused_paths() != []


@pytest.mark.parametrize(("task", "customers"), [("ltv", 19), ("next-purchase", 20)])
def test_score_command_uses_model_job_output(
    spark, run, exports, tmp_path, task, customers
):
    model_dir = tmp_path / "model"
    out_dir = tmp_path / "out"
    run(task, exports, model_dir, *FRANCE_ARGS, *STUDY_ARGS)
    run(
        "score",
        task,
        model_dir,
        model_dir,
        out_dir,
        *FRANCE_ARGS,
        "--period",
        "2020-03-01",
        "2020-09-01",
    )
    assert Store(spark, model_dir).read("predictions").count() == customers
    assert (
        Store(spark, out_dir).read("scores").filter("predicted IS NOT NULL").count()
        == 20
    )


def test_commands_can_be_chained(spark, run, exports, feed, tmp_path):
    load_dir = tmp_path / "loaded"
    ledger_dir = tmp_path / "ledger"
    out_dir = tmp_path / "out"
    run("load", exports, load_dir)
    run("merge", "ledger", load_dir, ledger_dir, feed, feed)
    run("merge", "customers", load_dir, out_dir, feed, *FRANCE_ARGS)
    run("snapshots", ledger_dir, out_dir, "2020-02-01", "2020-03-01", *FRANCE_ARGS)
    run("history", ledger_dir, out_dir, "2020-03-01", *FRANCE_ARGS)
    store = Store(spark, out_dir)
    assert sorted_tuples(store.read("customers").filter("in_feed"), "customer_id") == [
        (50,)
    ]
    snapshot_counts = sorted_tuples(store.read("snapshots").groupBy("as_of").count())
    assert snapshot_counts == [(date(2020, 2, 1), 20), (date(2020, 3, 1), 21)]
    assert store.read("segment_history").count() == 21


def test_stream_validates_required_options(spark, run, feed, tmp_path, capsys):
    command = ("stream", "segment-revenue", feed, tmp_path / "out", *FRANCE_ARGS)
    with pytest.raises(SystemExit):
        run(*command)
    assert "needs --lines" in capsys.readouterr().err
    run(*command, "--lines", shop.write_table(tmp_path / "lines.parquet", SALES))
    totals_df = Store(spark, tmp_path / "out").read("segment_revenue")
    assert sorted_tuples(totals_df) == [(date(2020, 2, 2), "Unscored", 1, 10)]


@pytest.mark.parametrize(
    ("stream", "table", "rows"),
    [
        ("monthly-kpis", "monthly_kpis", 1),
        ("daily-revenue", "daily_revenue", 4),
        ("customer-rfm", "customers", 1),
        ("cadence", "cadence", 1),
        ("lapse-alerts", "alerts", 1),
        ("adaptive-segments", "histograms", 3),
        ("outcomes", "outcomes", 20),
        ("scoring", "predictions", 11),
    ],
)
def test_each_stream_respects_country_and_date_options(
    spark, run, tmp_path, stream, table, rows
):
    messages = [
        make_message(day, make_line(50, f"2020-10-0{day}", country="France"))
        for day in (1, 2, 3, 4)
    ]
    shop.write_table(tmp_path / "in" / "1.parquet", messages, shop.FEED)
    lines_path = shop.write_table(tmp_path / "lines.parquet", SALES)
    input_args = ("--lines", lines_path, "--model", tmp_path / "model")
    date_args = ("--as-of", "2020-10-01", "--feed-as-of", "2020-11-01")
    run(
        "stream",
        stream,
        tmp_path / "in",
        tmp_path / "out",
        *FRANCE_ARGS,
        *input_args,
        *date_args,
    )
    assert Store(spark, tmp_path / "out").read(table).count() == rows


def test_csv_intake_keeps_only_latest_delivery_before_and_after_tidy(
    spark, run, tmp_path, capsys
):
    inbox_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    for file_id, product in enumerate(["FIRST", "SECOND"]):
        text = shop.to_csv_text([make_line(1, None, description=product)])
        delivery = shop.make_delivery(file_id, "a.csv", text)
        shop.write_table(inbox_dir / f"{file_id}.parquet", [delivery], shop.DELIVERIES)
        run("stream", "csv-intake", inbox_dir, out_dir)
    run("show", out_dir, "records")
    assert re.findall("FIRST|SECOND", capsys.readouterr().out) == ["SECOND"]
    run("tidy", out_dir)
    assert sorted_tuples(Store(spark, out_dir).read("records"), "description") == [
        ("SECOND",)
    ]


def test_query_result_is_printed_or_stored(spark, run, shop_folder, tmp_path, capsys):
    run("query", "invoice_preview", shop_folder)
    assert "2010-07-06 10:00:00" in capsys.readouterr().out
    run("query", "invoice_preview", shop_folder, "--output", tmp_path)
    assert Store(spark, tmp_path).read("invoice_preview").count() == 10


def test_queries_respect_options_and_reuse_saved_model(spark, run, tmp_path):
    data_dir = shop.write_tables(tmp_path / "data", SALES)
    out_dir = tmp_path / "out"
    for query in ("ltv_tier_model", "ltv_score_current_customers"):
        run(
            "query",
            query,
            data_dir,
            "--output",
            out_dir,
            *FRANCE_ARGS,
            "--as-of",
            "2020-10-01",
        )
    assert Store(spark, out_dir / "jobs" / "ltv_model").version == 1
    scored_ids = sorted_tuples(
        Store(spark, out_dir).read("ltv_score_current_customers"), "customer_id"
    )
    assert scored_ids == [(customer_id,) for customer_id in range(1, 21, 2)]
    assert spark.conf.get("spark.tillsight.country", None) is None


def test_query_scores_customers_with_centres_saved_by_segments(
    spark, run, exports, tmp_path
):
    data_dir = shop.write_tables(tmp_path / "data", SALES)
    out_dir = tmp_path / "out"
    run("segments", exports, tmp_path / "fitted", *FRANCE_ARGS)
    options = (*FRANCE_ARGS, "--as-of", "2020-10-01", "--centres", tmp_path / "fitted")
    run("query", "rfm_assign_saved_centres", data_dir, "--output", out_dir, *options)
    centres = load_centres(Store(spark, tmp_path / "fitted"))["revenue"]
    scored_df = Store(spark, out_dir).read("rfm_assign_saved_centres")
    cluster_by_revenue = dict(sorted_tuples(scored_df, "revenue", "revenue_cluster"))
    assert cluster_by_revenue == {
        30 * n: brute_force.nearest_centre_index(30 * n, centres)
        for n in range(1, 21, 2)
    }


def test_trains_model_directly_from_csv(spark, run, exports, tmp_path, capsys):
    run(
        "train",
        "ltv",
        exports / "sales.csv",
        tmp_path / "model",
        *FRANCE_ARGS,
        *STUDY_ARGS,
        "--trees",
        2,
    )
    assert "train accuracy" in capsys.readouterr().out
    model = load_model(Store(spark, tmp_path / "model"))
    assert [ensemble.getNumTrees for ensemble in model.trees.ensembles.values()] == [
        2,
        2,
        2,
    ]


@pytest.mark.parametrize("command", ["all", "score", "stream", "query"])
def test_trees_option_applies_to_every_training_command(
    spark, run, exports, feed, tmp_path, command
):
    data_dir = shop.write_tables(tmp_path / "data", SALES)
    out_dir = tmp_path / "out"
    lines_path = exports / "sales.csv"
    model_dir = tmp_path / "model"
    args, saved_model_dir = {
        "all": ((exports, out_dir), out_dir / "ltv_prediction_job"),
        "score": (("ltv", lines_path, model_dir, out_dir), model_dir),
        "stream": (
            ("scoring", feed, out_dir, "--lines", lines_path, "--model", model_dir),
            model_dir,
        ),
        "query": (
            ("ltv_tier_model", data_dir, "--output", out_dir),
            out_dir / "jobs" / "ltv_model",
        ),
    }[command]
    run(command, *args, *FRANCE_ARGS, "--as-of", "2020-10-01", "--trees", 2)
    ensembles = load_model(Store(spark, saved_model_dir)).trees.ensembles.values()
    assert {ensemble.getNumTrees for ensemble in ensembles} == {2}


def test_csv_input_supports_custom_time_format_and_encoding(spark, run, tmp_path):
    records = [
        "1,A,B,2,12/1/2010 8:26:00,5,7,Réunion",
        "2,A,B,1,1/4/2011 9:00:30,5,7,Réunion",
    ]
    text = "\n".join([shop.CSV_HEADER, *records])
    (tmp_path / "sales.csv").write_text(text, encoding="utf-8")
    options = (
        "--time-format",
        "M/d/yyyy H:mm:ss",
        "--encoding",
        "UTF-8",
        "--country",
        "Réunion",
    )
    run("report", "kpis", tmp_path / "sales.csv", tmp_path / "out", *options)
    kpis_df = Store(spark, tmp_path / "out").read("monthly_kpis")
    assert sorted_tuples(kpis_df, "year_month", "revenue", "quantity") == [
        (201012, 10, 2),
        (201101, 5, 1),
    ]


def test_retrain_backtest_forecast_and_replay_commands(
    spark, run, exports, tmp_path, capsys
):
    lines_path = exports / "sales.csv"
    model_dir = tmp_path / "model"
    out_dir = tmp_path / "out"
    retrain_args = ("--study", "2020-02-01", "2020-08-01", "2020-11-01")
    run(
        "retrain",
        lines_path,
        model_dir,
        *FRANCE_ARGS,
        "--as-of",
        "2020-10-01",
        *retrain_args,
        "--trees",
        2,
    )
    assert f"promoted: {model_dir}" in capsys.readouterr().out
    train_args = ("--study", "2020-01-01", "2020-03-01", "2020-06-01")
    test_args = ("--test-study", "2020-04-01", "2020-06-01", "2020-09-01")
    run(
        "backtest",
        lines_path,
        out_dir,
        *FRANCE_ARGS,
        *train_args,
        *test_args,
        "--trees",
        2,
    )
    run("forecast", lines_path, out_dir, "2020-10-01", *FRANCE_ARGS)
    run("replay", exports, out_dir, "--time-formats", "dd.MM.yyyy")
    store = Store(spark, out_dir)
    assert sorted_tuples(store.read("accuracy"), "role", "customers") == [
        ("test", 20),
        ("train", 19),
    ]
    assert store.read("forecasts").count() == 20 and store.read(
        "records"
    ).count() == len(SALES)


def test_queries_are_listed_with_descriptions(run, capsys):
    run("queries")
    assert "invoice_preview\n    The ten earliest lines." in capsys.readouterr().out


@pytest.mark.parametrize(
    ("analysis", "table", "rows"),
    [
        ("kpis", "monthly_kpis", 9),
        ("segments", "customers", 20),
        ("ltv", "predictions", 19),
        ("next-purchase", "predictions", 20),
    ],
)
def test_report_accepts_non_numeric_invoice_numbers(
    spark, run, tmp_path, analysis, table, rows
):
    (tmp_path / "sales.csv").write_text(
        shop.to_csv_text(SALES).replace("\n1,", "\nC1,")
    )
    run(
        "report",
        analysis,
        tmp_path / "sales.csv",
        tmp_path / "out",
        *FRANCE_ARGS,
        *STUDY_ARGS,
        "--trees",
        1,
    )
    assert Store(spark, tmp_path / "out").read(table).count() == rows


@pytest.mark.parametrize("command", ["show", "tidy"])
def test_missing_output_folder_is_reported_and_not_created(run, tmp_path, command):
    with pytest.raises(SystemExit, match="not the output folder"):
        run(command, tmp_path / "nothing")
    assert not (tmp_path / "nothing").exists()


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(catalogue())
