"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input schema and recompute
``n_chars`` when the text changes. Rows with the same id and text are processed identically until the
near-duplicate stage deduplicates them. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from flyleaf.jobs.stages import run_stages
from flyleaf.llm import jaccard_join, language_id, line_dedup, packing, substring_dedup
from flyleaf.llm.documents import rewrite_texts
from flyleaf.llm.queries import read_table, tokenizer_file
from flyleaf.operators.scaling import repartition_if_small
from flyleaf.session import build_session
from flyleaf.sources.folders import new_output, new_scratch_path
from flyleaf.sources.tables import write_texts


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled rows and filter the documents with it.

    Drops texts that are null, contain no letters or match no known language. If no row is labelled,
    warns and applies only the first two checks.
    """
    return language_id.filter_by_language_score(
        repartition_if_small(docs, "doc_id"), language_id.fit(docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left with no words."""
    return rewrite_texts(docs, line_dedup.remove_repeated_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long substrings, keeping the first occurrence, and drop documents left with no words."""
    return rewrite_texts(docs, substring_dedup.remove_repeats)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence."""
    chunks = packing.tokenise_and_chunk(docs, tokenizer_file("byte_bpe_50k.json"))
    packed = packing.pack(chunks).withColumn("ids_crc32", crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, checkpointing each stage to ``work_dir``.

    Rerunning with the same ``work_dir`` resumes after the last completed stage. If it is omitted,
    a new scratch directory is created in shared storage.
    """
    steps = [
        (name, lambda docs, stage=stage: stage(spark, docs, sf_dir))
        for name, stage in STAGES
    ]
    return run_stages(
        read_table(spark, sf_dir),
        steps,
        work_dir or new_scratch_path(spark, "corpus-pipeline"),
    )


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the new folder for the sequences")
    parser.add_argument(
        "--work-dir",
        help="a shared folder for the stages; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("flyleaf corpus pipeline")
    with new_output(spark, args.output) as output_dir:
        write_texts(
            packing.assemble_sequences(run(spark, args.data_dir, args.work_dir)),
            output_dir,
        )


if __name__ == "__main__":
    main()
