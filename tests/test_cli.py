"""End-to-end tests for the CLI, from argument parsing to output files."""

import subprocess
import sys
from pathlib import Path

import pytest

from flyleaf import cli
from tests import made_up

SHORT_BOOK_ARGS = (
    "--min-words 20 --max-words 2000 --header-window 150 --footer-window 200".split()
)


@pytest.mark.parametrize(
    "sizes", [[], ["1"], ["0", "3"], ["1", "-3"], ["one", "3"], ["1", "2.5"]]
)
def test_invalid_arguments_exit_with_usage_message(capsys, sizes):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["evaluate", "books", "out", *sizes])
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage: flyleaf evaluate")


def test_package_runs_as_module():
    command = [sys.executable, "-m", "flyleaf", "query", "--help"]
    result = subprocess.run(
        command, cwd=Path(cli.__file__).parents[1], capture_output=True, text=True
    )
    assert result.returncode == 0 and "marker_usage" in result.stdout


def test_evaluate_accepts_directory_or_glob_and_rejects_invalid_paths(
    spark, tmp_path, capsys
):
    for path, _, _, text in made_up.make_short_books(12)[:12]:
        file = tmp_path / "books" / path.removeprefix(made_up.PREFIX)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())

    def run_evaluate(source, output):
        paths = [str(tmp_path / source), str(tmp_path / output)]
        return cli.main(
            [
                "evaluate",
                *paths,
                "2",
                "3",
                "--path-prefix",
                f"file:{tmp_path}/books/",
                *SHORT_BOOK_ARGS,
            ]
        )

    assert run_evaluate("books", "folder") == run_evaluate("books/*/*.txt", "glob") == 0
    (report,) = {file.read_text() for file in tmp_path.glob("*/report/part-*")}
    assert report.startswith("n-gram length: 3\n") and "1: 0 0 0" not in report
    assert run_evaluate("books", "folder") == 1
    assert "already exists" in capsys.readouterr().err
    assert run_evaluate("missing", "never") == 1
    assert (
        "does not exist" in capsys.readouterr().err
        and not (tmp_path / "never").exists()
    )


@pytest.mark.parametrize(
    "commands",
    [
        ["sweep book_files OUT --sizes 2"],
        ["run-requests run_requests book_files OUT"],
        ["strip book_files OUT"],
        ["strip-with-model book_files passages OUT"],
        ["export-stories book_files OUT"],
        ["learn-markers book_files passages OUT"],
        ["validate-markers book_files passages OUT"],
        [
            "learn-markers book_files passages MODEL",
            "strip-with-markers book_files MODEL OUT",
        ],
        ["label book_files OUT --header-phrases etext ebook"],
        ["split book_files holdout_keys OUT"],
        ["train book_files MODEL", "score book_deliveries MODEL OUT"],
        ["train book_files MODEL", "drift book_deliveries MODEL OUT"],
        [
            "import-corpus book_files CORPUS --link",
            "refresh CORPUS OUT",
            "release CORPUS passages OUT",
        ],
        [
            "import-corpus book_files CORPUS --link",
            "refresh CORPUS OUT",
            "merge book_deliveries CORPUS",
            "compact CORPUS",
            "refresh CORPUS OUT",
        ],
        ["run-reports block_predictions OUT"],
        ["report-metrics run_reports OUT"],
        ["length-profile length_dumps OUT"],
        ["stream-stories book_deliveries OUT"],
        ["stream-terms passages OUT"],
        ["stream-classify passages passages OUT"],
        ["stream-confusion block_predictions OUT"],
        ["query doc_keys TABLES --save OUT"],
    ],
    ids=lambda commands: commands[-1].split()[0],
)
def test_each_command_writes_output(spark, sample_tables, tmp_path, commands):
    placeholder_paths = {
        table.stem: table for table in Path(sample_tables).glob("*.parquet")
    }
    placeholder_paths |= {
        name: tmp_path / name for name in ("OUT", "MODEL", "CORPUS")
    } | {"TABLES": sample_tables}
    for command in commands:
        assert (
            cli.main([str(placeholder_paths.get(arg, arg)) for arg in command.split()])
            == 0
        )
    assert list((tmp_path / "OUT").rglob("part-*"))
