"""Tests for CSV exports, landing folders, workbooks and database extracts. All test data is synthetic."""

import os
import random

import pytest
from lakewright.sources.landing import (
    copy_files,
    select_folder_files,
    list_files,
    read_landing_area,
)
from lakewright.sources.workbooks import read_workbook
from tests.support.files import RawCell, workbook
from tests.support.frames import (
    assert_same_rows,
    create_df,
    to_sorted_tuples,
    parse_utc,
    values,
)


def test_reads_directory_tree_as_landing_area(spark, tmp_path):
    root = tmp_path / "landing area"
    arrival_time = parse_utc("2025-01-02 03:04:05")
    contents = {
        "listings/a 100%.b.CSV": b"x",
        "listings/née vide": b"",
        "calls/sw+é.csv": b"\xff",
    }
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        os.utime(root / name, (arrival_time.timestamp(),) * 2)
    landing_df = read_landing_area(spark, str(root))
    assert_same_rows(
        to_sorted_tuples(landing_df),
        [(name, arrival_time, content) for name, content in contents.items()],
    )
    assert values(select_folder_files(landing_df, "listings"), "file_extension") == [
        "csv",
        "unknown",
    ]
    assert values(list_files(spark, str(root)), "file_size_bytes") == [0, 1, 1]


def test_files_outside_selected_folder_are_not_read(spark, tmp_path):
    for name in ("listings", "calls"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_bytes(name.encode())
    landing_df = read_landing_area(spark, str(tmp_path))
    (tmp_path / "calls" / "a.csv").unlink()
    assert values(select_folder_files(landing_df, "listings"), "file_bytes") == [
        b"listings"
    ]


def test_empty_landing_area_returns_no_rows(spark, tmp_path):
    assert read_landing_area(spark, str(tmp_path)).count() == 0


def test_copy_files_prevents_path_traversal(spark, tmp_path):
    files = [("a.csv.gz", b"1"), ("../escape", b"2"), ("..", b"3"), ("", b"")]
    assert (
        copy_files(
            create_df(spark, "file_name string, file_bytes binary", files),
            str(tmp_path / "kept"),
        )
        == 4
    )
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]
    assert sorted(path.read_bytes() for path in (tmp_path / "kept").iterdir()) == [
        b"",
        b"1",
        b"2",
        b"3",
    ]
    assert (tmp_path / "kept" / "a.csv.gz").read_bytes() == b"1"


@pytest.mark.parametrize("shared_strings", [False, True])
def test_read_workbook_parses_cell_types(shared_strings):
    rich_text = RawCell(
        't="inlineStr"><is><r><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></is>'
    )
    rows = [
        ["b", None, "a"],
        [" x ", "under no header", RawCell("><f>1+1</f><v>2.0</v>")],
        [None, ""],
        [rich_text, None, RawCell('t="e"><v>#DIV/0!</v>')],
    ]
    contents = read_workbook(workbook(rows, shared_strings), ["a", "b", "absent"])
    assert contents == {
        "columns": ["b", "a"],
        "records": [["2", " x ", None], [None, "bold", None]],
    }


def test_read_workbook_handles_corrupt_input_without_raising():
    rng = random.Random(0)
    valid_bytes = workbook([["a"], ["x"]], shared_strings=True)
    assert read_workbook(valid_bytes[:-30], ["a"]) is None
    for offset in range(len(valid_bytes)):
        corrupt_bytes = (
            valid_bytes[:offset]
            + bytes([rng.randrange(256)])
            + valid_bytes[offset + 1 :]
        )
        assert read_workbook(corrupt_bytes, ["a"]) in (
            None,
            {"columns": ["a"], "records": [["x"]]},
        )
