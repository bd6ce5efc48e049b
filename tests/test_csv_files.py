"""Tests for parsing CSV text from tables and real directories. Malformed files are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.csv_text import infer_narrowest_type, to_number
from gaugeflow.operators import csv_files
from gaugeflow.session import temporary_settings
from gaugeflow.sources import files
from gaugeflow.sources.storage import HadoopStorage
from gaugeflow.sources.tables import read_csv
from tests import brute_force
from tests.helpers import assert_same_rows, write_files
from tests.odd_tables import EXPORTS, make_history_texts

LONG_FILE = "a,b\r\n" + "".join(f"{i},x\r\n\n" for i in range(3000))
CSV_TEXTS = {
    **EXPORTS,
    "long[1].csv": LONG_FILE,
    "long_and_ragged.csv": LONG_FILE + "1,2,3",
}


def expected_lines(texts):
    for path, text in texts.items():
        rows = brute_force.parse_csv_rows(text)
        if not rows:
            yield path, 0, None, False, False, None
        is_ragged = any(len(row) > len(rows[0]) for row in rows)
        yield from (
            (path, line_no, rows[0], is_ragged, False, row)
            for line_no, row in enumerate(rows)
        )


def assert_lines_match(lines_df, texts):
    assert_same_rows(
        csv_files.with_fields(lines_df).drop("line").collect(), expected_lines(texts)
    )


def test_field_splitting_matches_csv_module(spark):
    rng = random.Random(4)
    cells = ["", "a", " b ", '""', '"c,d"', '"e""f"', '""""', 'g"h', '"i"j', "é"]
    cells.append('"' + "x, " * 30_000 + '"')
    texts = {
        f"{i}.csv": "\n".join(
            ",".join(rng.choices(cells, k=rng.randint(1, 4))) for _ in range(3)
        )
        for i in range(40)
    }
    texts |= CSV_TEXTS | {"cut_off.csv": 'a,b\n1,"left, open'}
    files_df = spark.createDataFrame(
        list(texts.items()), "file_path string, file_text string"
    )
    assert_lines_match(csv_files.split_files_into_lines(files_df), texts)


def test_large_file_is_split_across_partitions(spark, many_partitions):
    texts = {
        "short.csv": "a\n1",
        "long.csv": "a,b\n" + "1234567890,1234567890\n" * 20_000,
    }
    files_df = spark.createDataFrame(
        list(texts.items()), "file_path string, file_text string"
    )

    lines_df = csv_files.split_files_into_lines(files_df)

    assert_lines_match(lines_df, texts)
    assert (
        lines_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 10_000
    )


def test_small_input_splits_preserve_lines(spark, tmp_path):
    folder = files.FileFolder(spark, write_files(tmp_path / "some exports", CSV_TEXTS))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        assert_lines_match(folder.lines(), CSV_TEXTS)


def test_reads_only_selected_files(spark, tmp_path):
    folder = files.FileFolder(spark, write_files(tmp_path, CSV_TEXTS))
    selected = {
        path: CSV_TEXTS[path] for path in ("empty.csv", "blank.csv", "long[1].csv")
    }
    selected["a b+c%20/crlf.csv"] = CSV_TEXTS["a b+c%20/crlf.csv"]
    assert_lines_match(
        folder.lines({path: len(text) for path, text in selected.items()}), selected
    )


@pytest.mark.parametrize("split_bytes", [20_000, 2**27])
def test_partially_corrupt_file_is_skipped_entirely_and_reported(
    spark, tmp_path, split_bytes
):
    text = "a,b\n" + "1,2\n" * 100_000
    for name in ("damaged.csv", "sound.csv"):
        HadoopStorage(spark, str(tmp_path)).write_text(
            f"{tmp_path}/{name}", f"\ufeff{text}"
        )
    # Overwrite one byte so the file no longer matches its sidecar checksum.
    with (tmp_path / "damaged.csv").open("r+b") as corrupt_file:
        corrupt_file.seek(300_003)
        corrupt_file.write(b"7")
    folder = files.FileFolder(spark, str(tmp_path))

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        all_df = folder.lines()
        selected_df = folder.lines(
            dict.fromkeys(["damaged.csv", "sound.csv", "gone.csv"], len(text))
        )

    for lines_df, skipped in (
        (all_df, ["damaged.csv"]),
        (selected_df, ["damaged.csv", "gone.csv"]),
    ):
        counts_df = (
            lines_df.filter(csv_files.is_data_line())
            .groupBy("file_path", "header")
            .count()
        )
        assert counts_df.collect() == [("sound.csv", ["a", "b"], 100_000)]
        reasons = dict(csv_files.find_unreadable_files(lines_df).collect())
        assert reasons == dict.fromkeys(skipped, "damaged")


def test_listing_includes_markers_and_empty_files(spark, tmp_path, either_storage):
    texts = make_history_texts()
    folder = files.FileFolder(spark, write_files(tmp_path, texts))

    sizes = dict(folder.listing().select("file_path", "size_bytes").collect())
    finished_paths = {
        row.file_path for row in folder.listing(finished_only=True).collect()
    }

    assert sizes == {path: len(text.encode()) for path, text in texts.items()}
    assert {path.split("/")[0] for path in texts.keys() - finished_paths} == {
        "batch_200",
        "backup",
    }


def test_missing_path_is_empty_for_open_files_but_raises_for_read_lines(
    spark, tmp_path
):
    assert files.open_files(spark, f"{tmp_path}/nothing").lines().count() == 0
    with pytest.raises(FileNotFoundError):
        files.read_lines(spark, f"{tmp_path}/nothing")


def test_to_number_matches_reference(spark):
    cells = ["1", " -1.5e+3 ", "9.", ".5", "1e999", "NaN", "-Infinity"]
    cells += [None, "", " ", ".", "e3", "1e", "1 2"]
    cells += [
        "1d",
        "1f",
        "0x1p3",
        "inf",
        "nan",
        "+Infinity",
        "-NaN",
        "1_0",
        "\t1",
        "1\n",
        "\u0661",
    ]
    parsed_df = spark.createDataFrame(zip(cells), "cell string").select(
        "*", to_number(F.col("cell"))
    )
    assert_same_rows(
        parsed_df.collect(), [(cell, brute_force.number(cell)) for cell in cells]
    )


def test_infers_narrowest_type(spark):
    expected_types = {
        "-2147483648": "int",
        " +" + "0" * 50 + "7 ": "int",
        "2147483648": "bigint",
        "-9223372036854775808": "bigint",
        "9223372036854775808": "double",
        "9" * 60: "double",
        "3.0": "double",
        " 2024-02-29 00:00:00": "timestamp",
        "2023-02-29 00:00:00": "string",
        " ": "string",
    }
    cells_df = spark.createDataFrame(zip(expected_types), "cell string")
    assert (
        dict(cells_df.select("cell", infer_narrowest_type(F.col("cell"))).collect())
        == expected_types
    )


def test_read_csv_supports_string_inferred_and_explicit_schemas(spark, tmp_path):
    path = write_files(
        tmp_path, {"a.csv": 'P-TPT,classe,note\n1.5,3,"a ""b"", c"\n2,,7\n'}
    )

    inferred_df = read_csv(spark, path, infer_types=True)
    explicit_df = read_csv(spark, path, "`P-TPT` float, classe double, note string")

    assert inferred_df.dtypes == [
        ("P-TPT", "double"),
        ("classe", "int"),
        ("note", "string"),
    ]
    assert (
        inferred_df.collect()
        == explicit_df.collect()
        == [(1.5, 3, 'a "b", c'), (2.0, None, "7")]
    )
    assert read_csv(spark, path).first() == ("1.5", "3", 'a "b", c')
