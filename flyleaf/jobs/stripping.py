"""Jobs that extract stories and sections from a corpus, or learn the markers that delimit them.

Each job writes to a new directory that is published only on completion, so rerunning an
interrupted job produces every output file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, lit, nullif, when

from flyleaf.operators import learned_cuts
from flyleaf.operators.boundaries import body_margins, model_boundaries
from flyleaf.operators.learned_cuts import LearnedMarkers
from flyleaf.operators.marker_search import MarkerSearchConfig, learn_markers
from flyleaf.operators.paragraphs import fit_story_model, extract_readable_stories
from flyleaf.operators.sections import (
    STATUS_OK,
    segment_books,
    explode_sections,
    label_sections,
    strip_books,
)
from flyleaf.operators.splits import (
    get_labelled_passages,
    split_books,
    split_by_list,
    with_doc_key,
)
from flyleaf.operators.training import fit
from flyleaf.settings import DEFAULT_ARCHIVE, MODEL, Archive, ModelSettings
from flyleaf.sources.folders import StoragePath, new_output, staging_folder
from flyleaf.sources.row_files import build_safe_file_name, write_files
from flyleaf.sources.tables import read_parquet_like, write_texts

QUARANTINE = "quarantine"


def _write_with_quarantine(
    df: DataFrame, output_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to ``table_name`` and invalid rows to ``quarantine`` in a single pass."""
    output_path = StoragePath(df.sparkSession, output_dir)
    with new_output(output_path.spark, output_path) as staging_dir, staging_folder(
        staging_dir
    ) as partitioned_dir:
        target_table = when(col("status") == STATUS_OK, table_name).otherwise(
            QUARANTINE
        )
        write_texts(df.withColumn("table", target_table), partitioned_dir, "table")
        for partition in (table_name, QUARANTINE):
            if (partitioned_dir / f"table={partition}").exists():
                (partitioned_dir / f"table={partition}").move_to(
                    staging_dir / partition
                )
            else:
                write_texts(df.limit(0), staging_dir / partition)
    return read_parquet_like(df, output_path / table_name), read_parquet_like(
        df, output_path / QUARANTINE
    )


def strip_corpus(
    books: DataFrame, output_dir: str, archive: Archive = DEFAULT_ARCHIVE
) -> DataFrame:
    """Write the ``bodies`` and ``quarantine`` tables and return their union as ``(path, doc_key, status, body)``."""
    stripped = strip_books(with_doc_key(books.select("path", "text"), archive), archive)
    bodies, quarantined = _write_with_quarantine(stripped, output_dir, "bodies")
    return bodies.unionByName(quarantined)


def write_sections(
    books: DataFrame, output_dir: str, archive: Archive = DEFAULT_ARCHIVE
) -> DataFrame:
    """Write the ``sections`` and ``quarantine`` tables and return the sections as ``(path, label, doc_key, text)``."""
    segmented = segment_books(with_doc_key(books, archive), archive)
    exploded = explode_sections(
        segmented, "path", "doc_key", "status", keep_rejected=True
    )
    sections, _ = _write_with_quarantine(exploded, output_dir, "sections")
    return sections.select("path", "label", "doc_key", "text")


def write_split_sections(
    books: DataFrame,
    test_keys: DataFrame,
    output_dir: str,
    archive: Archive = DEFAULT_ARCHIVE,
) -> DataFrame:
    """Write sections partitioned by ``split`` and ``label``, and return ``(path, label, split, text)``."""
    books_with_split = split_by_list(with_doc_key(books, archive), test_keys)
    sections = label_sections(books_with_split.select("path", "split", "text"), archive)
    with new_output(books.sparkSession, output_dir) as staging_dir:
        write_texts(sections, staging_dir, "split", "label")
    return read_parquet_like(sections, output_dir).select(
        "path", "label", "split", "text"
    )


def strip_with_model(
    books: DataFrame,
    passages: DataFrame,
    output_dir: str,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
) -> DataFrame:
    """Fit a model on all labelled passages, then write and return the book bodies it detects."""
    with new_output(books.sparkSession, output_dir) as staging_dir:
        bodies = model_boundaries(
            books, fit(get_labelled_passages(passages), settings), archive, settings
        )
        write_texts(bodies, staging_dir)
    return read_parquet_like(bodies, output_dir)


def export_stories(
    books: DataFrame,
    output_dir: str,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
) -> DataFrame:
    """Export each book's story verbatim as a UTF-8 file and return the result of ``extract_readable_stories``.

    Files are written under ``stories``. The ``index`` table has one row per book with its story
    boundaries and, unless the story is empty or null, its ``file``, ``n_bytes`` and ``sha256``.
    """
    with new_output(books.sparkSession, output_dir) as staging_dir:
        stories = extract_readable_stories(
            books, fit_story_model(books, archive, settings), settings
        )
        content = nullif("story", lit(""))
        story_files = stories.withColumns(
            {
                "content": content,
                "file": concat(lit("stories/"), build_safe_file_name(col("path"))),
            }
        )
        files_with_metadata = story_files.selectExpr(
            "* EXCEPT (story, file)",
            "IF(story_from < story_to, file, NULL) AS file",
            "bigint(octet_length(content)) AS n_bytes",
            "sha2(content, 256) AS sha256",
        )
        write_files(files_with_metadata, staging_dir, index="index")
    return stories


def propose_markers(
    books: DataFrame,
    passages: DataFrame,
    output_dir: str,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
    search_config: MarkerSearchConfig = MarkerSearchConfig(),
) -> DataFrame:
    """Fit a model on all labelled passages, then write and return the markers that best reproduce its boundaries."""
    with new_output(books.sparkSession, output_dir) as staging_dir:
        margins = body_margins(
            books, fit(get_labelled_passages(passages), settings), archive, settings
        )
        markers = learn_markers(margins, archive, search_config)
        _write_markers(markers, staging_dir)
    return markers


def _write_markers(markers: DataFrame, markers_dir: StoragePath) -> None:
    markers.coalesce(1).sortWithinPartitions(desc("side"), "place").write.json(
        str(markers_dir)
    )


def read_markers(spark: SparkSession, markers_dir: str) -> LearnedMarkers:
    """Load the markers written by ``propose_markers``, including any later edits to the file."""
    return LearnedMarkers.of_picks(
        spark.read.json(markers_dir, "side string, place int, phrase string")
    )


def validate_markers(
    books: DataFrame,
    passages: DataFrame,
    output_dir: str,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
    search_config: MarkerSearchConfig = MarkerSearchConfig(),
) -> DataFrame:
    """Learn ``markers`` on the training split, then write and return their ``comparison`` on the test split.

    The boundaries predicted by a model fitted on all labelled passages serve as ground truth for both splits.
    """
    with new_output(books.sparkSession, output_dir) as staging_dir:
        model = fit(get_labelled_passages(passages), settings)
        train_books, test_books = split_books(books, archive, settings.holdout)
        markers = learn_markers(
            body_margins(train_books, model, archive, settings), archive, search_config
        )
        _write_markers(markers, staging_dir / "markers")
        test_margins = body_margins(test_books, model, archive, settings)
        comparison = learned_cuts.evaluate_markers(
            test_margins, LearnedMarkers.of_picks(markers), archive, search_config
        )
        comparison.write.parquet(str(staging_dir / "comparison"))
    return read_parquet_like(
        comparison, StoragePath(books.sparkSession, output_dir) / "comparison"
    )


def strip_at_markers(
    books: DataFrame,
    markers: LearnedMarkers,
    output_dir: str,
    archive: Archive = DEFAULT_ARCHIVE,
) -> DataFrame:
    """Like ``strip_corpus``, but using learned markers. Each row also records the two markers that set its boundaries."""
    stripped = learned_cuts.strip_books(
        with_doc_key(books.select("path", "text"), archive), markers, archive
    )
    return DataFrame.unionByName(
        *_write_with_quarantine(stripped, output_dir, "bodies")
    )
