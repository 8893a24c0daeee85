"""Test archived CSV queries against Python's CSV parser and per-dataset reference SQL."""

import csv
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import groupby

import pytest

from tallygate.queries import files, streams
from tallygate.rules import FEEDS
from tests import tangled
from tests.support import (
    assert_rows_equal,
    run_duckdb_sql,
    started,
    run_named_statement,
)

COLUMNS = {feed.name: feed.columns for feed in FEEDS}
TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-](0\d|1[0-5]):[0-5]\d)?"
)


def parse_time(text):
    if text is None:
        return None
    if not re.fullmatch(TIMESTAMP_PATTERN, text.strip(" ")):
        raise ValueError(text)
    timestamp = datetime.fromisoformat(text.strip(" "))
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


class ReferenceArchive:
    """Pure-Python reference parser for the archived feed lines in a folder."""

    def __init__(self, folder):
        self.feeds = defaultdict(set)
        self.records, self.errors = [], []
        lines = run_duckdb_sql(
            folder, "SELECT * FROM feed_lines ORDER BY data_dir, feed, file_id, line_no"
        )
        for _, (header, *body) in groupby(lines, self.file_of):
            self.feeds[header.data_dir].add(header.feed)
            for line in body:
                if line.line_text and line.feed in COLUMNS:
                    self._parse(header, line)

    @staticmethod
    def file_of(line):
        return (line.data_dir, line.feed, line.file_id)

    def _parse(self, header, line):
        fields = next(csv.DictReader([header.line_text, line.line_text]))
        try:
            key, ref, timestamp, status, amount = (
                fields[name] for name in COLUMNS[line.feed]
            )
            self.records.append(
                (line, (key, ref, parse_time(timestamp), status, amount))
            )
        except KeyError:
            self.errors.append((line, "missing_column"))
        except ValueError:
            self.errors.append((line, "bad_timestamp"))

    def loadable(self):
        complete_datasets = {
            name for name, feeds in self.feeds.items() if feeds >= COLUMNS.keys()
        }
        return complete_datasets - {line.data_dir for line, _ in self.errors}


@pytest.fixture(scope="module")
def archive(folder):
    return ReferenceArchive(folder)


@pytest.fixture(scope="module")
def sound_datasets(archive, folder, tmp_path_factory):
    """Map each dataset that completes a strict run to a folder containing only its raw tables."""
    dataset_dirs = {}
    for name in archive.loadable():
        tables = defaultdict(
            list, recon_exceptions=run_duckdb_sql(folder, "FROM recon_exceptions")
        )
        for line, record in archive.records:
            if line.data_dir == name:
                tables[f"{line.feed}_raw"].append((*record, tangled.NOW))
        dataset_dir = tangled.write_tables(tmp_path_factory.mktemp("dataset"), tables)
        if not run_named_statement(dataset_dir, "quarantined_rows"):
            dataset_dirs[name] = dataset_dir
    return dataset_dirs


@pytest.fixture(scope="module")
def result_of(spark, folder):
    queries = [
        files.gated_run,
        files.files_to_findings,
        files.files_to_revenue_mart,
        files.load_raw_layer,
        files.load_errors,
        streams.stream_file_ingest,
    ]
    with started(queries, spark, folder) as result_of:
        yield result_of


def test_load_errors(result_of, archive):
    expected = [(*line[:4], reason, line.line_text) for line, reason in archive.errors]
    assert_rows_equal(result_of(files.load_errors).rows, expected)


def test_load_raw_layer(result_of, archive):
    loadable_datasets = archive.loadable()
    records = [(line.data_dir, line.feed, *record) for line, record in archive.records]
    expected = [record for record in records if record[0] in loadable_datasets]
    assert_rows_equal(result_of(files.load_raw_layer).rows, expected)


def test_stream_file_ingest(result_of, archive):
    rejected_counts = Counter(archive.file_of(line) for line, _ in archive.errors)
    timestamps_by_file = defaultdict(
        list, {file_key: [] for file_key in rejected_counts}
    )
    for line, record in archive.records:
        timestamps_by_file[archive.file_of(line)].append(record[2])

    def summarize_file(file_key, timestamps):
        event_times = [ts for ts in timestamps if ts] or [None]
        return (
            *file_key,
            len(timestamps),
            rejected_counts[file_key],
            min(event_times),
            max(event_times),
        )

    expected = [summarize_file(*item) for item in timestamps_by_file.items()]
    assert_rows_equal(result_of(streams.stream_file_ingest).rows, expected)


def test_gated_run(result_of, archive, sound_datasets):
    expected = dict.fromkeys(archive.feeds, ("ERROR", None, None, None, None, None, 2))
    for name, dataset_dir in sound_datasets.items():
        (run_result,) = run_named_statement(dataset_dir, "quarantine_run")
        expected[name] = (*run_result[:6], int(run_result.status == "FAIL"))

    runs = result_of(files.gated_run).rows
    assert {run.data_dir: run[2:9] for run in runs} == expected
    assert len({run.run_id for run in runs}) == len(expected)
    assert all(
        (run.error_message is not None) == (run.status == "ERROR") for run in runs
    )


def test_files_to_findings(result_of, sound_datasets):
    def iter_findings(dataset_dir):
        for name, passed, details in run_named_statement(dataset_dir, "check_suite"):
            yield ("test", name, "", passed, details, None, None)
        for name, key, details, suppressed, *_ in run_named_statement(
            dataset_dir, "row_mismatches"
        ):
            yield ("mismatch", name, key, suppressed, details, None, None)
        for day, name, a, b, *_, passed in run_named_statement(
            dataset_dir, "recon_summary"
        ):
            yield ("metric", name, str(day), passed, None, a, b)

    expected = [
        (name, *row)
        for name, dataset_dir in sound_datasets.items()
        for row in iter_findings(dataset_dir)
    ]
    assert_rows_equal(result_of(files.files_to_findings).rows, expected)


def test_files_to_revenue_mart(result_of, sound_datasets):
    expected = [
        (name, *daily_revenue, run_result.status)
        for name, dataset_dir in sound_datasets.items()
        for run_result in run_named_statement(dataset_dir, "quarantine_run")
        for daily_revenue in run_named_statement(dataset_dir, "revenue_mart")
    ]
    assert_rows_equal(result_of(files.files_to_revenue_mart).rows, expected)
