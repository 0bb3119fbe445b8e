"""Tests that each CLI command runs its job and writes the expected output."""

import pyarrow.parquet as pq
import pytest

from tests.awkward_library import RAW_FILES, REPORT_FILES
from tests.helpers import write_result_folders, write_tree
from themeloom.cli import main

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def sources(tmp_path, awkward_dir):
    return {
        "tree": write_tree(tmp_path / "tree", RAW_FILES),
        "results": write_result_folders(tmp_path / "results", REPORT_FILES),
        "tables": awkward_dir,
        "table": f"{awkward_dir}/documents.parquet",
    }


@pytest.mark.parametrize(
    ("command", "source", "extra", "table", "column"),
    [
        ("weights", "tree", [], "tf_idf", "tfidf"),
        ("audit-texts", "tree", [], "text_audit", "status"),
        ("audit-reports", "results", [], "report_audit", "missing_topics"),
        ("watch-texts", "tree", [], "term_counts", "tf"),
        ("watch-reports", "results", ["--folders", "wh*"], "records", "termWordsStr"),
        (
            "analyse",
            "tables",
            ["weighting.document_frequency"],
            "document_frequency",
            "df",
        ),
    ],
)
def test_command_writes_table_and_can_be_rerun(
    sources, tmp_path, command, source, extra, table, column
):
    row_counts = []
    for _ in range(2):
        assert main([command, sources[source], str(tmp_path / "output"), *extra]) == 0
        row_counts.append(len(pq.read_table(tmp_path / "output" / table)[column]))
    assert row_counts[0] == row_counts[1] > 0


@pytest.mark.parametrize(
    ("command", "source"), [("topics", "tree"), ("table-topics", "table")]
)
def test_writes_report_to_per_trial_directory(sources, tmp_path, command, source):
    options = [
        "--topics=2",
        "--iterations=1",
        "--trial=3",
        f"--stop-words={sources['tables']}/stop_words.parquet",
    ]
    assert main([command, sources[source], str(tmp_path / "output"), *options]) == 0
    (part_file,) = tmp_path.glob(
        "output/trial-3-documents-1-iterations/topics/part-*.csv"
    )
    assert [line.split(",")[0] for line in part_file.read_text().splitlines()] == [
        "topic",
        "0",
        "1",
    ]


@pytest.mark.parametrize(("folders", "status"), [("*/whole", 0), ("results/no*", 1)])
def test_merge_exit_code_reports_missing_part_files(sources, tmp_path, folders, status):
    assert (
        main(["merge", str(tmp_path), str(tmp_path / "output"), "--folders", folders])
        == status
    )
    assert len(list(tmp_path.glob("output/merged/*/*.csv"))) == 1


def test_unknown_analysis_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["analyse", "tables", "output", "weighting.nothing"])
    assert "there is no analysis weighting.nothing" in capsys.readouterr().err
