"""Test CSV feed ingestion. All malformed lines are synthetic test data."""

import gzip

from tallygate import schemas
from tallygate.jobs.load import RawLayer
from tallygate.rules import ORDERS, PAYMENTS
from tallygate.scratch import materialize
from tallygate.session import create_local_dataframe
from tallygate.sources import archive, csv_feeds
from tests.support import (
    ORDER_HEADER,
    PAYMENT_HEADER,
    assert_rows_equal,
    parse_utc,
    count_records_read,
    rows,
    setting,
    collect_stage_metrics,
    write_dataset,
)

NOON = "2024-05-01T12:00:00"


def parse(spark, dataset_dir, csv_format=csv_feeds.CsvFormat()):
    discovered_feeds = csv_feeds.find_feeds(spark, [str(dataset_dir)])
    return materialize(csv_feeds.read_feeds(spark, discovered_feeds, csv_format))


def test_empty_fields_stay_empty_and_missing_fields_are_null(spark, tmp_path):
    write_dataset(
        tmp_path,
        [f",,{NOON},,", "", f"A2,ann,{NOON}", "A3", f" A4,bo,{NOON},x,1,2"],
        [],
    )
    assert_rows_equal(
        rows(csv_feeds.select_loaded_records(parse(spark, tmp_path), ORDERS)),
        [
            ("", "", parse_utc(NOON), "", ""),
            ("A2", "ann", parse_utc(NOON), None, None),
            ("A3", None, None, None, None),
            (" A4", "bo", parse_utc(NOON), "x", "1"),
        ],
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    payments_dir = tmp_path / "shop [é] 100%" / "payments"
    (payments_dir / "may").mkdir(parents=True)
    (payments_dir / "1.csv").write_bytes(
        f"{PAYMENT_HEADER}\r\nB1,A1,{NOON},PAID,1\r\n".encode()
    )
    header = 'amount,"status",memo,paid_ts,order_id,payment_id,amount'
    reordered_csv = f'{header}\n0,PAID,"a,b",{NOON},A2,B2,2'
    (payments_dir / "may" / "2.csv.gz").write_bytes(
        gzip.compress(reordered_csv.encode())
    )

    loaded_df = csv_feeds.select_loaded_records(
        parse(spark, payments_dir.parent), PAYMENTS
    )
    assert_rows_equal(
        rows(loaded_df),
        [(f"B{n}", f"A{n}", parse_utc(NOON), "PAID", str(n)) for n in (1, 2)],
    )


def test_header_and_line_numbers_are_preserved_across_splits(spark, tmp_path):
    bad_line_numbers = {2, 777, 1500}
    lines = [
        f"A{n},ann,{'soon' if n in bad_line_numbers else NOON},PAID,1"
        for n in range(2, 1501)
    ]
    write_dataset(tmp_path, lines, [])
    with setting(spark, "spark.sql.files.maxPartitionBytes", 5000):
        parsed_df = parse(spark, tmp_path)

    assert len(set(rows(parsed_df, "split_start"))) > 10
    assert csv_feeds.select_loaded_records(parsed_df, ORDERS).count() == len(
        lines
    ) - len(bad_line_numbers)
    assert_rows_equal(
        rows(csv_feeds.refused_lines(parsed_df), "line_no", "reason", "line_text"),
        [(n, "bad_timestamp", lines[n - 2]) for n in bad_line_numbers],
    )


def test_misnamed_column_rejects_all_records_in_file(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        f"{ORDER_HEADER.title()}\n\nA1,ann,soon,PAID,1\n"
    )
    rejected_df = csv_feeds.refused_lines(parse(spark, tmp_path))
    assert rows(rejected_df, "line_no", "reason") == [(3, "missing_column")]


def test_large_archived_file_is_restored_as_part_files_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "MAX_LINES_PER_FILE", 10)
    lines = [ORDER_HEADER, *(f"A{n},ann,{NOON},PAID,1" for n in range(25))]
    archive_rows = [
        (7, 10**9 * index, "shop", "orders", text) for index, text in enumerate(lines)
    ]
    archive.restore_datasets(
        create_local_dataframe(spark, archive_rows[::-1], schemas.FEED_LINES),
        str(tmp_path),
    )

    parts = [path.read_text().splitlines() for path in tmp_path.rglob("part-*.txt")]
    assert [part[0] for part in parts] == [ORDER_HEADER] * 3
    assert sorted(line for part in parts for line in part[1:]) == sorted(lines[1:])


def test_dataset_load_is_atomic_and_idempotent(spark, tmp_path):
    valid_line = f"A1,ann,{NOON},PAID,1"
    malformed_line = ",A1,soon,PAID,1"
    dataset_dirs = {
        "sound": write_dataset(tmp_path / "sound", [valid_line], []),
        "faulty": write_dataset(tmp_path / "faulty", [valid_line], [malformed_line]),
        "absent": str(tmp_path / "absent"),
    }
    for _ in range(2):
        loaded_df = RawLayer(spark, str(tmp_path / "raw")).load(dataset_dirs)
        assert rows(loaded_df, "data_dir", "feed", "record_id") == [
            ("sound", "orders", "A1")
        ]
    assert rows(RawLayer(spark, str(tmp_path / "raw")).read()) == rows(loaded_df)


def test_file_with_multiple_splits_is_read_once(spark, tmp_path):
    lines = [f"A{n},ann,{NOON},PAID,1" for n in range(20_000)]
    dataset_dirs = {"shop": write_dataset(tmp_path, lines, [])}
    raw_layer = RawLayer(spark, f"{tmp_path}/raw")
    with setting(spark, "spark.sql.files.maxPartitionBytes", 200_000):
        assert (
            len(lines)
            < count_records_read(spark, lambda: raw_layer.load(dataset_dirs))
            < 1.01 * len(lines)
        )


def test_parses_multiline_fields_and_alternate_timestamp_formats(spark, tmp_path):
    times = [
        "12:00:00+00",
        "07:00:00.000-05",
        "17:30 +0530",
        "12:00:00 UTC",
        "14:00 Europe/Paris",
    ]
    records = [
        f'A{n},"a ""b"",\r\nc",ann,2024-05-01 {time},PAID,'
        for n, time in enumerate(times)
    ]
    records += ['"A\n5",5" nail,,2024-05-01', "A6", "A7,,bo,2024-05-01 12:00 Mars/Base"]
    header = ORDER_HEADER.replace(",", ",memo,", 1)
    (tmp_path / "orders.csv").write_text("\n".join([header, *records]))
    parsed_df = parse(
        spark, tmp_path, csv_feeds.CsvFormat(multiline=True, any_time_spelling=True)
    )

    expected = [(f"A{n}", "ann", parse_utc(NOON), "PAID", "") for n in range(5)]
    expected += [
        ("A\n5", "", parse_utc("2024-05-01"), None, None),
        ("A6", None, None, None, None),
    ]
    assert_rows_equal(
        rows(csv_feeds.select_loaded_records(parsed_df, ORDERS)), expected
    )
    assert rows(csv_feeds.refused_lines(parsed_df), "line_no", "reason") == [
        (9, "bad_timestamp")
    ]


def test_rejected_lines_in_many_files_are_numbered_without_full_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_feeds, "MAX_NAMED_FILES", 1)
    lines = [f"A{n},ann,{'soon' if n == 777 else NOON},PAID,1" for n in range(2, 1501)]
    parsed_df = parse(spark, write_dataset(tmp_path, lines, lines))
    rejected_lines = []
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        stages = collect_stage_metrics(
            spark,
            lambda: rejected_lines.extend(rows(csv_feeds.refused_lines(parsed_df))),
        )

    assert_rows_equal(
        [(line.feed, line.line_no) for line in rejected_lines],
        [("orders", 777), ("payments", 777)],
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
