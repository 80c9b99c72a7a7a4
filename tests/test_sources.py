"""Round-trip tests for CSV files, the table store and an embedded database. Edge-case text is synthetic."""

from __future__ import annotations

import dataclasses
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from tallyhouse.model.feed import (
    FIELDS,
    HEADER_LINE,
    read_feed,
    read_feed_by_position,
    write_feed,
)
from tallyhouse.model.snapshot import Snapshot
from tallyhouse.operators.tables import conform_to_schema
from tallyhouse.sources import csv
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.scratch import materialize, get_shared_dir
from tallyhouse.sources.store import TableLayout, TableStore
from tests.compare import assert_matches_spec, assert_same_rows, collect_sorted_rows
from tests.snapshots import make_df

NOW = datetime(2024, 10, 16, 2)
CSV_ROW = "T1,C1,21/6/65,M,NORTHWICK,100.50,2/8/24,141103,25"


def get_part_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def failing(df):
    return df.filter(raise_error("a task fails").isNull())


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(2)
    chars = ["a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "\x00", "﻿", "é", "𠮷"]
    rows = [
        tuple("".join(rng.choices(chars, k=rng.randint(0, 5))) or None for _ in FIELDS)
        for _ in range(3000)
    ]
    feed_df = make_df(
        spark,
        ", ".join(f"{name} string" for name in FIELDS),
        [*rows, (None,) * len(FIELDS)],
    )
    write_feed(feed_df, str(tmp_path / "feed"))
    assert_same_rows(
        read_feed(spark, str(tmp_path / "feed"), **csv.LOSSLESS_CSV_OPTIONS), feed_df
    )


def test_read_feed_resolves_columns_by_header_name(spark, tmp_path):
    reordered_lines = [
        ",".join(reversed(line.split(","))) for line in (HEADER_LINE, CSV_ROW)
    ]
    (tmp_path / "feed.csv").write_text("\r\n".join(reordered_lines))
    assert collect_sorted_rows(read_feed(spark, str(tmp_path))) == [
        tuple(CSV_ROW.split(","))
    ]


@pytest.mark.parametrize("copies", [1, 50])
def test_read_feed_ignores_extra_column_in_some_files(spark, tmp_path, copies):
    (tmp_path / "a.csv").write_text(HEADER_LINE + f"\n{CSV_ROW}" * 10)
    (tmp_path / "b.csv").write_text(
        f"{HEADER_LINE},Channel" + f"\n{CSV_ROW},web" * copies
    )
    assert collect_sorted_rows(read_feed(spark, str(tmp_path))) == [
        tuple(CSV_ROW.split(","))
    ] * (10 + copies)


def test_read_feed_fails_on_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER_LINE}\n{CSV_ROW}")
    (tmp_path / "b.csv").write_text(
        HEADER_LINE.replace("TransactionID,CustomerID", "CustomerID,TransactionID")
        + f"\n{CSV_ROW}"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_feed(spark, str(tmp_path)).collect()


def test_read_feed_by_position_includes_source_file_name(spark, tmp_path):
    (tmp_path / "day 1+2%.csv").write_text(
        '\nany,header\nT1,"",\n  \n' + CSV_ROW + ",web"
    )
    expected = [
        ("day 1+2%.csv", "T1", *[None] * 8),
        ("day 1+2%.csv", *CSV_ROW.split(",")),
    ]
    assert collect_sorted_rows(read_feed_by_position(spark, str(tmp_path))) == expected


def test_restore_splits_large_csv_into_part_files(spark, odd_dir, tmp_path):
    csv.restore_csv_files(
        Snapshot(spark, odd_dir).feed_lines, str(tmp_path / "files"), lines_per_part=7
    )
    assert len(get_part_file_mtimes(tmp_path)) > 15
    assert_matches_spec(
        read_feed_by_position(spark, str(tmp_path / "files"), lineSep="\n"),
        "scan_csv_feed",
        odd_dir,
    )


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace({"a": spark.range(3), "b": spark.range(4)}, {"run": 1})
    assert store.retired_folders() == []
    with pytest.raises(Exception, match="a task fails"):
        store.replace({"a": spark.range(30), "b": failing(spark.range(40))}, {"run": 2})
    reopened_store = TableStore(spark, str(tmp_path))
    assert (
        reopened_store.read("a").count(),
        reopened_store.read("b").count(),
        reopened_store.mark("run"),
    ) == (3, 4, 1)
    assert any("/a/" in folder for folder in reopened_store.retired_folders())


def test_table_can_be_overwritten_while_being_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    original_df = store.save("a", spark.range(3))
    updated_df = store.save("a", original_df.select((col("id") + 10).alias("id")))
    assert (collect_sorted_rows(original_df), collect_sorted_rows(updated_df)) == (
        [(0,), (1,), (2,)],
        [(10,), (11,), (12,)],
    )


def test_append_and_partition_overwrite_do_not_rewrite_existing_files(spark, tmp_path):
    store, (monday, tuesday) = TableStore(spark, str(tmp_path)), (
        date(2024, 9, 2),
        date(2024, 9, 3),
    )
    store.save(
        "a",
        make_df(spark, "day date, n int", [(monday, 1), (tuesday, 2), (None, 3)]),
        TableLayout(partition_by="day"),
    )
    initial_mtimes = get_part_file_mtimes(tmp_path)
    store.append({"a": make_df(spark, "n int, day date", [(4, monday), (5, tuesday)])})
    store.replace_partitions("a", make_df(spark, "day date, n int", [(tuesday, 6)]))
    assert collect_sorted_rows(store.read("a")) == [
        (None, 3),
        (monday, 1),
        (monday, 4),
        (tuesday, 6),
    ]
    assert initial_mtimes.items() <= get_part_file_mtimes(tmp_path).items()
    assert [folder.rsplit("/", 1)[1] for folder in store.retired_folders()] == [
        "day=2024-09-03"
    ] * 2


def test_compaction_preserves_rows_and_is_visible_to_other_readers(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    reader = TableStore(spark, str(tmp_path))
    assert "a" not in reader
    for start in (0, 2, 4):
        writer.append({"a": spark.range(start, start + 2)})
    assert len(reader.version("a").folders) == 3
    writer.compact("a")
    assert len(reader.version("a").folders) == 1
    assert collect_sorted_rows(reader.read("a")) == [(number,) for number in range(6)]


def test_stage_split_preserves_all_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = make_df(spark, "n int", [(1,), (2,), (None,)])
    for threshold, expected in [
        (1, [[(2,)], [(None,), (1,)]]),
        (2, [[], [(None,), (1,), (2,)]]),
    ]:
        assert [
            collect_sorted_rows(store.read_version(version))
            for version in store.stage_split("a", df, col("n") > threshold)
        ] == expected


def test_manifest_is_never_overwritten(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    path = str(tmp_path / "manifest.json")
    fs.create_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "second")
    assert fs.read_text(path) == "first"


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = (
        HadoopFileSystem(spark).qualified(get_shared_dir(spark)).removeprefix("file:")
    )
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())
