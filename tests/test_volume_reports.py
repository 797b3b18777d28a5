"""Test volume report parsing against Python's csv module. The malformed files are synthetic."""

import bz2
import csv
import gzip
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strikelens.operators.volume import volume_series
from strikelens.plans import ingest, runs
from strikelens.sources.archive import unpack_archive
from strikelens.sources.sinks import OutputSnapshot
from strikelens.sources.volume_reports import read_volume_files, read_volume_folder
from tests import made_up
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.made_up import VOLUME_HEADER

LINES_SCHEMA = "path string, dt date, cls string, ticker string, prod string, exch string, vol double"
FILES = {
    "marked.csv": (
        f"\N{BYTE ORDER MARK}{VOLUME_HEADER}\r\n1/2/2024,A,A,STK,X,5\r\n\r\n1/2/2024,A\r\n"
    ),
    "a b/reordered.csv": (
        f'"Volume",Note,{VOLUME_HEADER}\n-2.5,"x, y",2/30/2024,"", a ,,X,9,more\n \n'
    ),
    "faulty.csv": f'{VOLUME_HEADER}\n,,,,,"1,204"\n{VOLUME_HEADER}\n,,,,, 1\n,,,,,1e3\n,,,,,+7',
    "renamed.csv": f"{VOLUME_HEADER.replace('Volume', 'Contracts')}\n1/2/2024,A,A,STK,X,5\n",
    "long.csv": "Volume," + VOLUME_HEADER + "\n" + "1,1/3/2024,B,B,STK,X\r\n" * 9000,
    "bare.csv": VOLUME_HEADER,
    "empty.csv": "",
}


def parse_with_csv_module(spark, files: dict[str, str]):
    rows = []
    for path, content in files.items():
        header, *records = csv.reader(
            content.removeprefix("\N{BYTE ORDER MARK}").splitlines() or [""]
        )
        if not set(VOLUME_HEADER.split(",")) <= set(header):
            continue
        for record in filter(None, records):
            padded = record + [""] * len(header)
            trade_date, *dimensions, volume = (
                padded[header.index(column)] or None
                for column in VOLUME_HEADER.split(",")
            )
            try:
                trade_date = datetime.strptime(trade_date or "", "%m/%d/%Y").date()
            except ValueError:
                trade_date = None
            if volume is None or re.fullmatch(r"[+-]?\d+(\.\d+)?", volume):
                rows.append((path, trade_date, *dimensions, volume and float(volume)))
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.mark.parametrize("source", ["table", "folder"])
def test_each_file_is_parsed_using_its_own_header(spark, configure, tmp_path, source):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    files_df = made_up.table(
        spark, "volume_files", [dict(path=p, content=c) for p, c in FILES.items()]
    )
    if source == "table":
        result = read_volume_files(files_df)
    else:
        unpack_archive(files_df, str(tmp_path))
        result = read_volume_folder(spark, str(tmp_path))
    assert_same_rows(result.rows, parse_with_csv_module(spark, FILES))
    assert to_sorted_tuples(result.rejects, "source", "reason") == [
        ("a b/reordered.csv", "bad_volume"),
        ("empty.csv", "missing_column"),
        *[("faulty.csv", "bad_volume")] * 4,
        ("renamed.csv", "missing_column"),
    ]


def test_corrupt_compressed_files_are_fully_rejected_and_valid_files_are_read(
    spark, tmp_path
):
    long_csv = FILES["long.csv"]
    bom_csv = FILES["marked.csv"]
    contents = {
        "a.csv": bom_csv.encode(),
        "a.csv.gz": gzip.compress(bom_csv.encode()),
        "long.csv.bz2": bz2.compress(long_csv.encode()),
        "b.csv.gz": b"not compressed at all",
        "cut.csv.gz": gzip.compress(long_csv.encode())[:-20],
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    result = read_volume_folder(spark, str(tmp_path))
    valid_files = {"a.csv": bom_csv, "a.csv.gz": bom_csv, "long.csv.bz2": long_csv}
    assert_same_rows(result.rows, parse_with_csv_module(spark, valid_files))
    assert to_sorted_tuples(result.rejects, "source", "reason") == [
        ("b.csv.gz", "unreadable"),
        ("cut.csv.gz", "unreadable"),
    ]


def test_sample_files_match_reference_and_rerun_supersedes_snapshot(
    spark, medium_dir, tmp_path
):
    files = pq.read_table(f"{medium_dir}/volume_files.parquet").to_pylist()
    expected_df = parse_with_csv_module(
        spark, {file["path"]: file["content"] for file in files}
    )
    assert_same_rows(ingest.read_volume_csv(spark, medium_dir), expected_df)
    for _ in range(2):
        assert_same_rows(
            runs.volume_spike_job(spark, medium_dir, str(tmp_path)),
            volume_series(expected_df),
        )
    expected_tables = ["latest_volume", "rejects", "volume_series"]
    history = OutputSnapshot(spark, str(tmp_path)).history()
    assert [run.state for run in history] == ["current", "superseded"]
    for run in history:
        assert (
            sorted(entry.name for entry in Path(run.folder).iterdir())
            == expected_tables
        )
