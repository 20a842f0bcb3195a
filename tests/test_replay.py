"""Tests for replaying quarantined records, using synthetic malformed records."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests import shop
from tests.checks import assert_same_rows, collect_rows, sorted_tuples
from tillsight.functions.csv_fields import parse_time
from tillsight.jobs.load import (
    accepted_lines,
    load_exports,
    quarantined_records,
    replay_rejects,
)
from tillsight.sources import files
from tillsight.sources.store import Store

# Raw timestamp string -> expected value after replay (None if it cannot be parsed).
TIMES = {
    "3/25/2011 8:05:30": datetime(2011, 3, 25, 8, 5, 30),
    "3/27/2011 1:30:00": datetime(2011, 3, 27, 1, 30),
    "4/5/2011": datetime(2011, 4, 5),
    "2011-04-06": datetime(2011, 4, 6),
    "25/3/2011 8:05": datetime(2011, 3, 25, 8, 5),
    "25/3/2011": None,
    "25/3/2011 8:05:30": None,
    "30/2/2011 8:05": None,
    "3/25/2011 24:00:00": None,
    "2011-4-6": None,
    " 4/5/2011": None,
}
VALID_RECORD = "1,A,B,1,3/4/2011 8:05,1,1,X"
UNRECOVERABLE_RECORDS = {
    "2,A,B,six,4/5/2011,1,1,X": "bad_number",
    "3,A,4/5/2011": "bad_shape",
}


def record(time: str) -> str:
    return f"4,A,CAFÉ,1,{time},1,1,X"


@pytest.fixture
def exports(tmp_path):
    records = [VALID_RECORD, *UNRECOVERABLE_RECORDS, *map(record, [*TIMES, "4/5/2011"])]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join([shop.CSV_HEADER, *records]), encoding="latin-1"
    )
    return tmp_path / "in"


def test_interrupted_or_repeated_replay_is_idempotent(
    spark, exports, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    output_dir = tmp_path / "out"
    load_exports(spark, exports, output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", fail_commit)
        replay_rejects(spark, exports, output_dir)
    rows = collect_rows(replay_rejects(spark, exports, output_dir))
    assert_same_rows(replay_rejects(spark, tmp_path / "gone", output_dir), rows)

    timestamp_cases = [*TIMES.items(), ("4/5/2011", TIMES["4/5/2011"])]
    expected = [
        (record(text), "recovered" if ts else "bad_date", ts)
        for text, ts in timestamp_cases
    ]
    expected += [(text, reason, None) for text, reason in UNRECOVERABLE_RECORDS.items()]
    assert sorted_tuples(rows, "record", "outcome", "invoice_ts") == sorted(expected)

    records_df = Store(spark, output_dir).read("records")
    timestamps = [datetime(2011, 3, 4, 8, 5), *(ts for _, ts in timestamp_cases if ts)]
    accepted = sorted_tuples(accepted_lines(records_df), "invoice_ts", "year_month")
    assert accepted == [(ts, 201100 + ts.month) for ts in sorted(timestamps)]
    expected_rejects = sorted(
        ("a.csv", text, reason) for text, reason, ts in expected if not ts
    )
    assert (
        sorted_tuples(quarantined_records(records_df), "file_name", "text", "reason")
        == expected_rejects
    )

    load_exports(spark, exports, output_dir)
    assert_same_rows(replay_rejects(spark, exports, output_dir), rows)


def test_replay_accepts_custom_time_formats_and_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{shop.CSV_HEADER}\n{record('05.04.2011')}", encoding="utf-8"
    )
    replayed_df = replay_rejects(
        spark, tmp_path / "a.csv", tmp_path / "out", ["dd.MM.yyyy"], "UTF-8"
    )
    assert sorted_tuples(replayed_df, "description", "invoice_ts") == [
        ("CAFÉ", datetime(2011, 4, 5))
    ]


def test_replays_all_rejects_from_current_deliveries(result, folder):
    audit = [
        row for row in result("invoice_csv_audit", folder) if not row["superseded"]
    ]
    rejects = [
        (row["file_id"],)
        for row in audit
        for _ in range(row["records"] - row["accepted"])
    ]
    assert sorted_tuples(result("invoice_reject_replay", folder), "file_id") == sorted(
        rejects
    )


@pytest.mark.parametrize("time_format", ["M/d", "M/d/yy", "d MMM yyyy", "d/M/yyyy d"])
def test_rejects_unsupported_time_format(spark, time_format):
    with pytest.raises(ValueError, match="needs yyyy"):
        parse_time(lit(""), time_format)
