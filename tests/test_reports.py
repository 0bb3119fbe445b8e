"""Tests for writing, parsing, merging and auditing topic reports. The malformed records are synthetic."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward_library import HEADER, REPORT_FILES
from tests.helpers import assert_same_rows, create_df, write_result_folders
from themeloom.functions.csv_lines import is_well_quoted, split_fields
from themeloom.plans.audits import audit_result_folders
from themeloom.plans.reports import load_reports, merge_reports
from themeloom.queries.saved_topics import write_topic_reports
from themeloom.sources.reports import REPORT_SCHEMA, read_report, write_report

GOOD, BAD = brute_force.parse_report_records(REPORT_FILES)


def random_strings(alphabet: str, n: int, min_length: int) -> list[str]:
    rng = random.Random(5)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(min_length, 8))) for _ in range(n)
    ]


@pytest.fixture
def root(tmp_path):
    (tmp_path / "results" / "nothing at all").mkdir(parents=True)
    return write_result_folders(tmp_path / "results", REPORT_FILES)


def test_split_fields_matches_reference_parser(spark):
    lines = [
        *random_strings('a,,""\\я\r', 20_000, 0),
        '"' + 'a\\"' * 100_000 + '"',
        "a," * 50_000,
    ]
    line = F.col("line")
    parsed = create_df(spark, zip(lines), "line string").select(
        line, F.when(is_well_quoted(line), split_fields(line))
    )
    assert dict(parsed.collect()) == {
        text: brute_force.parse_csv_line(text) for text in lines
    }


def test_strings_round_trip_through_write_and_merge(spark, tmp_path):
    strings = random_strings('a,"\\я #\t\ufeff', 2000, 1)
    records = [(topic, words, words[::-1]) for topic, words in enumerate(strings)] + [
        (-1, None, None)
    ]
    write_report(
        create_df(spark, records, REPORT_SCHEMA), str(tmp_path / "results/run")
    )
    assert_same_rows(read_report(spark, str(tmp_path / "results/run")), records)
    merged = merge_reports(spark, str(tmp_path / "results"), str(tmp_path / "target"))
    assert_same_rows(merged.records.drop("folder"), records)


def test_saved_topics_are_formatted_as_report_rows(spark, awkward_dir):
    report = {
        row[:2]: row[2:] for row in write_topic_reports(spark, awkward_dir).collect()
    }
    assert len(report) == 9
    assert report[1, 0] == ("cat,sea,ship", "0.5,0.001,2.5E-4")
    assert report[1, 1][0] == "кот,и,кот,<unk_-1>,<unk_99>,море,cat"
    assert report[1, 2] == report[1, 3] == (None, None)
    assert report[2, 0][0] == '"quoted",back\\slash,dog,,in no book'
    assert report[2, 4] == ("back\\slash", "123456789.1250000000")


def test_overwrite_escapes_quotes_and_removes_old_part_files(spark, tmp_path):
    write_report(
        create_df(spark, [(topic, "old", "1") for topic in range(9)], REPORT_SCHEMA),
        str(tmp_path / "report"),
    )
    write_report(
        create_df(spark, [(0, 'say",so', "1")], REPORT_SCHEMA), str(tmp_path / "report")
    )
    assert [part.read_text() for part in tmp_path.glob("report/part-*")] == [
        f'{HEADER}\n0,"say\\",so",1\n'
    ]


def test_merge_keeps_valid_records_and_reports_errors(spark, root, tmp_path):
    merged = merge_reports(spark, root, str(tmp_path / "target"))
    assert_same_rows(merged.records, [(folder, *values) for folder, _, *values in GOOD])
    assert_same_rows(merged.bad_records.select("folder", "file_name", "line"), BAD)
    assert_same_rows(
        merged.errors.select("folder"), [("no parts",), ("nothing at all",)]
    )

    paths = tmp_path.glob("target/merged/*/*.csv")
    rows_by_partition = {
        path.parent.name: list(csv.reader(path.read_text().splitlines()))
        for path in paths
    }
    assert (
        len(rows_by_partition) == len(list(tmp_path.glob("target/merged/*/*.csv"))) == 6
    )
    paths_by_folder = {
        row.folder: Path(row.path.removeprefix("file:"))
        for row in merged.files.collect()
    }
    assert paths_by_folder.keys() == {folder for folder, *_ in REPORT_FILES} - {
        "no parts"
    }
    assert set(paths_by_folder.values()) == set(
        tmp_path.glob("target/merged/*/topics.csv")
    )
    assert rows_by_partition["folder=whole"][4] == ["1", 'кот,,say",a\\', "0.5,2.5E-4"]
    assert rows_by_partition["folder=k%3D10 50%25"] == [
        [*HEADER.split(","), "remark", "remark.1"],
        ["2", "a,b", "0.1", "", ""],
        ["2", "d", "", "", ""],
        ["3", "c", "0.2", "first", "second"],
    ]


def test_merge_overwrites_previous_output(spark, root, tmp_path):
    merge_reports(spark, root, str(tmp_path / "target"))
    second_merge = merge_reports(spark, root, str(tmp_path / "target"), folders="007")
    assert_same_rows(second_merge.records, [("007", 7, "a", "1")])
    assert second_merge.bad_records.isEmpty() and second_merge.errors.isEmpty()


@pytest.mark.parametrize("folder", ["no parts", "not there"])
def test_merge_reports_missing_part_files(spark, root, tmp_path, folder):
    merged = merge_reports(spark, root, str(tmp_path / "target"), folders=folder)
    assert merged.records.collect() == []
    assert_same_rows(merged.errors, [(folder, "no part files")])


def test_strict_load_rejects_mismatched_headers(spark, root, tmp_path):
    loaded = load_reports(spark, root, str(tmp_path / "target"))
    rejected_folders = ("k=10 50%", "no topic")
    assert_same_rows(
        loaded.records, [record for record in GOOD if record[0] not in rejected_folders]
    )
    assert_same_rows(
        loaded.rejected_parts.drop("header"),
        [file[:2] for file in REPORT_FILES if file[0] in rejected_folders],
    )
    expected_statuses = (
        ["bad_quoting"] * 3 + ["wrong_field_count"] * 2 + ["bad_topic"] * 2
    )
    assert_same_rows(
        loaded.bad_records.select("line_number", "status"),
        enumerate(expected_statuses, start=2),
    )


def test_audit_covers_every_folder(spark, root):
    expected = [
        ("whole", 4, 5, 0, True, [2, 3], [0]),
        ("broken", 1, 1, 7, False, [0, 1, 2, 3], []),
        ("k=10 50%", 3, 3, 0, False, [0, 1], [2]),
        ("run-2025-03-01T10:00+01", 1, 1, 0, False, [0, 1, 2, 3], []),
        ("007", 1, 1, 0, False, [0, 1, 2, 3], []),
        ("no topic", 1, 0, 1, False, [0, 1, 2, 3], []),
        ("no parts", 0, 0, 0, True, [0, 1, 2, 3], []),
        ("nothing at all", 0, 0, 0, False, [0, 1, 2, 3], []),
    ]
    assert_same_rows(audit_result_folders(spark, root, n_topics=4), expected)


def test_merge_preserves_control_characters_in_fields(spark, tmp_path):
    words = ["a\rb", "\r", "\x00", "a\u2028b\x85", "\ta "]
    csv_text = "\n".join(
        [HEADER, *(f'{topic},"{word}","{word}"' for topic, word in enumerate(words))]
    )
    root = write_result_folders(tmp_path / "results", [("run", "part-0.csv", csv_text)])
    merged = merge_reports(spark, root, str(tmp_path / "target"))
    assert_same_rows(
        merged.records, [("run", topic, word, word) for topic, word in enumerate(words)]
    )
