"""Tests that data round-trips through the sinks unchanged. The edge-case strings are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from strikelens.sources.sinks import (
    OutputSnapshot,
    create_write_once_writer,
    read_csv,
    read_partitioned_chain,
    write_csv,
    write_partitioned_chain,
    write_table,
)
from strikelens.sources.tables import read_table
from tests.comparing import assert_same_rows, to_sorted_tuples

BLANK_STRINGS = [None, "", " ", "  padded\t", "\r", "\n", "line\nbreak", "cr\rlf\r\n"]
CSV_SPECIAL_STRINGS = [
    "a,b",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "#1",
    "\\N",
    "null",
]
TEXTS = [*BLANK_STRINGS, *CSV_SPECIAL_STRINGS, "caf\xe9 \N{GRINNING FACE}", "nul\0byte"]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1 / 3, None]
    rows = [
        (text, i, numbers[i % 5], date(1900 + i, 1, 1), text)
        for i, text in enumerate(TEXTS)
    ]
    df = spark.createDataFrame(
        rows, "first string, id bigint, x double, day date, last string"
    )
    assert to_sorted_tuples(
        write_csv(df.coalesce(2), str(tmp_path))
    ) == to_sorted_tuples(df)


def test_compressed_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [(text, i / 7 if i else None, text) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "first string, x double, last string")
    write_csv(df.coalesce(2), str(tmp_path), compressed=True)
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path), df.schema)
    ) == to_sorted_tuples(df)


def test_second_export_replaces_first(spark, tmp_path):
    write_csv(spark.range(100), str(tmp_path))
    assert to_sorted_tuples(
        write_csv(spark.range(2, numPartitions=1), str(tmp_path))
    ) == [(0,), (1,)]
    files = Path(OutputSnapshot(spark, str(tmp_path)).locate()).glob("*.csv")
    assert [file.read_text() for file in files] == ["id\n0\n1\n"]


def test_superseded_output_is_retained_even_if_rerun_fails(spark, tmp_path):
    folder = str(tmp_path / "scores")
    spark.range(3).write.parquet(folder)
    assert to_sorted_tuples(write_table(spark.range(1), folder)) == [(0,)]
    with pytest.raises(Exception, match="stopped"):
        write_table(spark.range(1).select(raise_error("stopped").cast("long")), folder)
    assert to_sorted_tuples(write_table(spark.range(2), folder)) == [(0,), (1,)]
    retained_paths = [
        *(run.folder for run in OutputSnapshot(spark, folder).history()),
        folder,
    ]
    assert [spark.read.parquet(path).count() for path in retained_paths] == [2, 1, 3]


def test_write_once_allows_retry_only_for_incomplete_write(spark, tmp_path):
    folder = tmp_path / "load"
    create_write_once_writer(spark.range(3), str(folder)).save()
    with pytest.raises(FileExistsError):
        create_write_once_writer(spark.range(2), str(folder))
    (folder / "_SUCCESS").unlink()
    create_write_once_writer(spark.range(2), str(folder)).save()
    assert spark.read.parquet(str(folder)).count() == 2


@pytest.mark.parametrize(
    "name", ["notes.txt", "rate=0.04.txt", "part-one.docx", "a=1/b", ".own"]
)
def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path, name):
    (tmp_path / "_SUCCESS").touch()
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep me"


def test_read_csv_fails_on_schema_mismatch(spark, tmp_path):
    write_csv(spark.range(1).selectExpr("id AS a", "id AS b"), str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "b bigint, a bigint").collect()


def test_partitioned_chain_preserves_all_rows(spark, awkward_dir, tmp_path):
    quotes_df = read_table(spark, awkward_dir, "option_quotes").select(
        "quote_id", "name", "type", "exp"
    )
    write_partitioned_chain(quotes_df.withColumn("type", lit("stale")), str(tmp_path))
    stored_df = write_partitioned_chain(quotes_df, str(tmp_path))
    assert_same_rows(stored_df, quotes_df.replace("", None, "type"))
    folder = OutputSnapshot(spark, str(tmp_path)).locate()
    partition_df = spark.read.parquet(f"{folder}/type=put/exp=2024-11-14")
    assert (
        partition_df.count()
        == quotes_df.filter("type = 'put' AND exp = '2024-11-14'").count()
        > 0
    )


def test_filtered_read_prunes_partitions(spark, awkward_dir, tmp_path):
    quotes_df = read_table(spark, awkward_dir, "option_quotes")
    write_partitioned_chain(quotes_df, str(tmp_path), "chain")
    for file in tmp_path.rglob("type=call/*/*.parquet"):
        file.write_text("damaged on purpose")
    stored_df = read_partitioned_chain(spark, str(tmp_path), "chain")
    predicate = "type = 'put'"
    assert stored_df.dtypes == quotes_df.dtypes
    assert to_sorted_tuples(
        stored_df.filter(predicate), "quote_id"
    ) == to_sorted_tuples(quotes_df.filter(predicate), "quote_id")


def test_empty_chain_replaces_existing_data(spark, awkward_dir, tmp_path):
    quotes_df = read_table(spark, awkward_dir, "option_quotes")
    for df in (quotes_df, quotes_df.limit(0)):
        write_partitioned_chain(df, str(tmp_path))
    assert read_partitioned_chain(spark, str(tmp_path)).isEmpty()
