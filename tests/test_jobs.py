"""Tests for batch job output, including reruns after an interruption."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from flyleaf.functions.text import terms
from flyleaf.jobs import evaluation, reporting, requests, stripping
from flyleaf.plans import dumps
from flyleaf.sources import tables
from flyleaf.sources.folders import StoragePath
from flyleaf.sources.text_files import read_files, read_text_files
from tests import made_up
from tests.brute_force import held_out
from tests.comparing import assert_rows_equal, table_to_rows
from tests.counting import with_evaluation_counter
from tests.made_up import PREFIX, SHORT_BOOKS_ARCHIVE, make_df
from tests.stopping import stopped_at

EXPECTED_REJECTS = [
    (PREFIX + status, status)
    for status in "no_text too_short too_long no_header empty_body".split()
]


@pytest.fixture(scope="module")
def books(spark):
    return make_df(spark, tables.BOOK_FILES, made_up.make_short_books(12))


def read_output_table(path, *columns):
    return pq.read_table(path, columns=list(columns) or None)


def test_read_text_files_preserves_content(spark, tmp_path):
    # Synthetic content with line endings, a BOM and special characters that a naive reader would alter.
    texts = {
        "A b+c%20é.TXT": "\N{BYTE ORDER MARK}one\r\ntwo\r",
        "deep/x=1/no suffix": "\x00😀\n\n",
        "a.gz": "x",
    }
    for name, text in {**texts, "empty": "", "_hidden": "x"}.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        (f"file:{tmp_path / name}", len(text.encode()), text)
        for name, text in texts.items()
    ]
    assert_rows_equal(read_text_files(spark, str(tmp_path)), expected)
    assert_rows_equal(read_text_files(spark, f"{tmp_path}/*.TXT"), expected[:1])


def test_evaluation_writes_atomically_and_rejects_existing_output(books, tmp_path):
    output_dir = tmp_path / "out"
    with stopped_at(evaluation, "write_reports", afterwards=True):
        evaluation.train_and_evaluate(books, str(output_dir), 3, 4, SHORT_BOOKS_ARCHIVE)
    assert list(tmp_path.iterdir()) == []

    matrix = sorted(
        table_to_rows(
            evaluation.train_and_evaluate(
                books, str(output_dir), 3, 4, SHORT_BOOKS_ARCHIVE
            )
        )
    )
    expected_lines = [
        "n-gram length: 4",
        "     0     1     2",
        *("{1}: {2} {3} {4}".format(*row) for row in matrix),
    ]
    assert [file.read_text() for file in output_dir.glob("report/part-*")] == [
        "\n".join(expected_lines) + "\n"
    ]
    assert_rows_equal(read_output_table(output_dir / "rejected"), EXPECTED_REJECTS)
    with pytest.raises(FileExistsError):
        evaluation.train_and_evaluate(books, str(output_dir))


def test_sweep_metrics_round_trip_through_reports(spark, books, tmp_path):
    metrics_df = evaluation.sweep_block_sizes(
        books, str(tmp_path / "sweep"), (3, 900), SHORT_BOOKS_ARCHIVE
    )
    assert_rows_equal(
        read_output_table(tmp_path / "sweep/metrics"), table_to_rows(metrics_df)
    )
    reports_df = read_files(spark, str(tmp_path / "sweep/reports"), tables.RUN_REPORTS)
    recomputed_df = reporting.summarize_reports(
        reports_df, str(tmp_path / "again")
    ).drop("path")
    assert_rows_equal(
        recomputed_df, table_to_rows(metrics_df.select(recomputed_df.columns))
    )


def test_strip_corpus_retry_writes_no_duplicates(books, tmp_path):
    output_dir = tmp_path / "out"
    with stopped_at(StoragePath, "move_to", call=2):
        stripping.strip_corpus(books, str(output_dir), SHORT_BOOKS_ARCHIVE)
    assert not output_dir.exists()
    stripping.strip_corpus(books, str(output_dir), SHORT_BOOKS_ARCHIVE)
    assert_rows_equal(
        read_output_table(output_dir / "bodies", "path"),
        table_to_rows(books.select("path"))[:12],
    )
    assert_rows_equal(
        read_output_table(output_dir / "quarantine", "path", "status"), EXPECTED_REJECTS
    )


def test_writes_sections_and_quarantines_rejects(books, tmp_path):
    stripping.write_sections(books, str(tmp_path / "out"), SHORT_BOOKS_ARCHIVE)
    assert read_output_table(tmp_path / "out/sections").num_rows == 36
    assert_rows_equal(
        read_output_table(tmp_path / "out/quarantine", "path", "status"),
        EXPECTED_REJECTS,
    )


def test_sections_are_partitioned_by_split_and_label(spark, books, tmp_path):
    holdout_keys_df = make_df(
        spark, "doc_key string", [("shelf1/book4",), ("shelf1/book4",), (None,)]
    )
    stripping.write_split_sections(
        books, holdout_keys_df, str(tmp_path / "out"), SHORT_BOOKS_ARCHIVE
    )
    assert_rows_equal(
        read_output_table(tmp_path / "out/split=test/label=2", "path"),
        [(PREFIX + "shelf1/book4.txt",)],
    )
    assert read_output_table(tmp_path / "out/split=train/label=0").num_rows == 11


def test_requests_resume_without_rewriting_completed_reports(spark, books, tmp_path):
    rows = [(i, f"{PREFIX}shelf{i % 2}/*", f"dir{i}", "1", "3") for i in range(12)]
    rows += [
        (12, "*", "../../escape", "1", "3"),
        (13, "*", "x", "1", "2.5"),
        (14, "", "x", "1", "3"),
    ]
    requests_df = make_df(spark, tables.RUN_REQUESTS, rows)
    output_dir = tmp_path / "out"
    with stopped_at(requests, "add_reports", afterwards=True):
        requests.run_requests(
            requests_df.filter("request_id < 3"),
            books,
            str(output_dir),
            SHORT_BOOKS_ARCHIVE,
        )
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in output_dir.glob("runs/**/part-*")
    }
    assert 0 < len(mtimes_before) < 13

    resumed_df = requests.run_requests(
        requests_df, books, str(output_dir), SHORT_BOOKS_ARCHIVE
    )
    mtimes_after = {
        file: file.stat().st_mtime_ns for file in output_dir.glob("runs/**/part-*")
    }
    assert (
        mtimes_before.items() < mtimes_after.items()
        and len({file.parent for file in mtimes_after}) == len(mtimes_after) == 13
    )
    assert list(tmp_path.iterdir()) == [output_dir]
    expected_errors = [
        (13, "block_size is not a positive integer"),
        (14, "input_glob is missing"),
    ]
    assert_rows_equal(
        read_output_table(output_dir / "invalid/attempt=2", "request_id", "problem"),
        expected_errors,
    )
    assert_rows_equal(
        resumed_df,
        table_to_rows(
            requests.run_requests(
                requests_df, books, str(tmp_path / "once"), SHORT_BOOKS_ARCHIVE
            )
        ),
    )


def test_batched_requests_tokenize_each_section_once(
    spark, books, tmp_path, monkeypatch
):
    counted_text, eval_counter = with_evaluation_counter(spark, "text")
    monkeypatch.setattr(
        requests, "terms", lambda text, length: terms(counted_text, length)
    )
    rows = [
        (i, f"{PREFIX}*/{'*' * (1 + i // 2)}", "out", "1", str(1 + i % 4))
        for i in range(40)
    ]
    matrices_df = requests.run_requests(
        make_df(spark, tables.RUN_REQUESTS, rows),
        books,
        str(tmp_path),
        SHORT_BOOKS_ARCHIVE,
    )
    assert (matrices_df.count(), eval_counter.value) == (40 * 3, 12 * 3)


def test_requests_handle_arbitrary_and_changed_output_dirs_without_duplicates(
    spark, books, tmp_path
):
    def run_with_output_dirs(output_dirs):
        rows = [
            (i, f"{PREFIX}*/*", output_dir, "1", "3")
            for i, output_dir in enumerate(output_dirs)
        ]
        requests_df = make_df(spark, tables.RUN_REQUESTS, rows)
        return table_to_rows(
            requests.run_requests(
                requests_df, books, str(tmp_path), SHORT_BOOKS_ARCHIVE
            )
        )

    output_dirs = [
        "x" * 5000,
        "x" * 5001,
        "d/" * 2500,
        "é\x00",
        "a+b %2F=*?",
        "..",
        "x._COPYING_",
        "good",
    ]
    initial_rows = run_with_output_dirs(output_dirs)
    assert len(initial_rows) == 3 * len(output_dirs) and all(
        None not in row for row in initial_rows
    )
    assert len(list(tmp_path.glob("runs/output_dir=*"))) == len(output_dirs)
    assert_rows_equal(
        run_with_output_dirs([*output_dirs[:-1], "corrected"]), initial_rows
    )
    assert list(tmp_path.glob("runs/output_dir=corrected/request_id=7/part-*"))


@pytest.mark.parametrize(
    ("sizes", "lists_rejects"), [([3], False), ([3], True), ([3, 5, 10], True)]
)
def test_evaluation_splits_each_book_once_and_materializes_no_training_text(
    spark, books, tmp_path, monkeypatch, sizes, lists_rejects
):
    counted_text, eval_counter = with_evaluation_counter(spark, "text")
    materialized_paths = []
    original_temporary_table = evaluation.temporary_table

    @contextmanager
    def temporary_table_spy(df):
        with original_temporary_table(df) as materialized_df:
            materialized_paths.extend(
                path for (path,) in table_to_rows(materialized_df.select("path"))
            )
            yield materialized_df

    monkeypatch.setattr(evaluation, "temporary_table", temporary_table_spy)
    rejected_dir = str(tmp_path / "rejected") if lists_rejects else None
    evaluation.evaluate_books(
        books.withColumn("text", counted_text),
        sizes,
        SHORT_BOOKS_ARCHIVE,
        rejected_dir=rejected_dir,
    )
    assert eval_counter.value == books.count()
    assert bool(materialized_paths) == lists_rejects and all(
        held_out(path, SHORT_BOOKS_ARCHIVE) for path in materialized_paths
    )


def test_files_skipped_by_spark_are_quarantined(spark, tmp_path):
    input_dir = tmp_path / "books"
    for name, text in {
        "a.txt": "An eBook",
        "empty.txt": "",
        "_preface.txt": "x",
        ".old/b.txt": "x",
    }.items():
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_text(text)
    stripping.strip_corpus(read_files(spark, str(input_dir)), str(tmp_path / "out"))
    expected = {
        "a.txt": "too_short",
        "empty.txt": "too_short",
        "_preface.txt": "no_text",
        ".old/b.txt": "no_text",
    }
    quarantined = read_output_table(tmp_path / "out/quarantine", "path", "status")
    assert_rows_equal(
        quarantined,
        [(f"file:{input_dir / name}", status) for name, status in expected.items()],
    )


def test_length_profile_parses_each_dump_once(spark, odd_tables, tmp_path):
    dumps_df, (counted_content, eval_counter) = tables.LENGTH_DUMPS.load(
        spark, odd_tables
    ), with_evaluation_counter(spark, "content")
    reporting.profile_lengths(
        dumps_df.withColumn("content", counted_content), str(tmp_path / "out")
    ).collect()
    assert eval_counter.value == dumps_df.count()


@pytest.mark.parametrize("max_files", [1, 2])
def test_run_reports_respect_max_files_without_splitting_reports(
    spark, tmp_path, max_files
):
    rows = [
        (run_id, block_size, 0, 1, 0, 2, made_up.START_TIME)
        for run_id in (1, 2)
        for block_size in range(1, 12)
    ]
    predictions_df = make_df(spark, tables.BLOCK_PREDICTIONS, rows)
    output_dir = tmp_path / "out"
    reporting.write_run_reports(predictions_df, str(output_dir), max_files)
    matrix_lines = ["     0     1     2", "0: 0 0 0", "1: 0 0 1", "2: 0 0 0"]
    for run_id in (1, 2):
        lines_per_file = [
            file.read_text().splitlines()
            for file in output_dir.glob(f"run_id={run_id}/part-*")
        ]
        reports = [
            lines[start : start + 5]
            for lines in lines_per_file
            for start in range(0, len(lines), 5)
        ]
        assert len(lines_per_file) <= max_files
        assert sorted(reports) == sorted(
            [f"n-gram length: {block_size}", *matrix_lines]
            for block_size in range(1, 12)
        )
    with pytest.raises(FileExistsError):
        reporting.write_run_reports(predictions_df, str(output_dir))


def test_invalid_reports_are_quarantined_with_reason(spark, tmp_path):
    contents = [
        made_up.SAMPLE_REPORT,
        None,
        made_up.SAMPLE_REPORT * 2,
        made_up.SAMPLE_REPORT.replace("1999", "-1"),
    ]
    reports_df = make_df(spark, tables.RUN_REPORTS, list(zip("abcd", contents)))
    reporting.summarize_reports(reports_df, str(tmp_path / "out"))
    expected_errors = [
        ("b", "no content"),
        ("c", "10 lines, not 5"),
        ("d", "malformed title or counts"),
    ]
    assert_rows_equal(read_output_table(tmp_path / "out/invalid"), expected_errors)
    assert_rows_equal(read_output_table(tmp_path / "out/metrics", "path"), [("a",)] * 7)


def test_length_profile_writes_lengths_rejects_and_histograms(
    spark, odd_tables, tmp_path
):
    profile_df = reporting.profile_lengths(
        tables.LENGTH_DUMPS.load(spark, odd_tables), str(tmp_path / "out")
    )
    assert (
        spark.read.csv(str(tmp_path / "out/lengths"), header=True).count()
        == profile_df.first().n_lengths
    )
    rejected_entries = ["NA", "-4", "1e5", "1234567890", "7\n", "٣"]
    assert_rows_equal(
        read_output_table(tmp_path / "out/rejected"),
        [("dump1", entry) for entry in rejected_entries],
    )
    assert_rows_equal(
        read_output_table(tmp_path / "out/histograms"),
        table_to_rows(dumps.length_histogram_bands(spark, odd_tables)),
    )
