"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from flyleaf.jobs import evaluation, models, reporting, requests, stripping
from flyleaf.operators.scaling import repartition_if_small
from flyleaf.plans import (
    book_models,
    corpus,
    dumps,
    passages,
    runs,
    sections,
    streams,
    variants,
)
from flyleaf.session import build_session
from flyleaf.settings import (
    DEFAULT_ARCHIVE,
    MODEL,
    SPAN_BLOCK_SIZE,
    SWEEP_BLOCK_SIZES,
    Archive,
    Holdout,
    LengthBand,
    ModelSettings,
)
from flyleaf.sources import tables
from flyleaf.sources.book_store import CorpusStore
from flyleaf.sources.folders import new_output
from flyleaf.sources.model_store import ModelStore
from flyleaf.sources.text_files import read_files
from flyleaf.streaming.classification import ClassificationStream
from flyleaf.streaming.hourly_confusion import HourlyConfusionStream
from flyleaf.streaming.stories import StoryStream
from flyleaf.streaming.term_counts import TermCountStream

QUERIES = {
    name: function
    for module in (
        book_models,
        corpus,
        dumps,
        passages,
        runs,
        sections,
        streams,
        variants,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def positive_integer(text: str) -> int:
    if not (text.isascii() and text.isdigit() and 0 < int(text) < 2**31):
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive integer")
    return int(text)


def _archive_from_args(args: Namespace) -> Archive:
    return Archive(
        path_prefix=args.path_prefix,
        header_window=args.header_window,
        footer_window=args.footer_window,
        band=LengthBand(args.min_words, args.max_words),
    )


def _archive(args: Namespace) -> Archive:
    return replace(
        _archive_from_args(args),
        name=args.archive_name.lower(),
        header_phrases=tuple(args.header_phrases),
    )


def _settings(args: Namespace) -> ModelSettings:
    return ModelSettings(
        args.min_length, args.floor, Holdout(args.seed, args.test_fraction)
    )


def _read_books(spark: SparkSession, args: Namespace) -> DataFrame:
    return repartition_if_small(
        read_files(spark, args.input, source_format=args.format), "path"
    )


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Train a model, evaluate it on the held-out books, and write the confusion report."""
    books = _read_books(spark, args)
    size_args = (args.num_output_files, args.block_size)
    evaluation.train_and_evaluate(
        books, args.output, *size_args, _archive(args), _settings(args)
    ).show()


def sweep(spark: SparkSession, args: Namespace) -> None:
    """Write reports and metric curves for several block sizes."""
    books = _read_books(spark, args)
    evaluation.sweep_block_sizes(
        books, args.output, args.sizes, _archive(args), _settings(args)
    )


def run_requests(spark: SparkSession, args: Namespace) -> None:
    """Evaluate every valid request that has no finished report yet."""
    requests_df = tables.RUN_REQUESTS.read(spark, args.requests)
    requests.run_requests(
        requests_df,
        _read_books(spark, args),
        args.output,
        _archive(args),
        _settings(args),
    )


def strip(spark: SparkSession, args: Namespace) -> None:
    """Strip boilerplate from all valid books using markers, and write the body text."""
    stripping.strip_corpus(_read_books(spark, args), args.output, _archive(args))


def strip_with_model(spark: SparkSession, args: Namespace) -> None:
    """Strip boilerplate without markers, using a model trained on hand-labelled passages."""
    books = _read_books(spark, args)
    labelled_passages = tables.PASSAGES.read(spark, args.passages)
    stripping.strip_with_model(
        books, labelled_passages, args.output, _archive(args), _settings(args)
    )


def export_stories(spark: SparkSession, args: Namespace) -> None:
    """Export each book's body as a text file, preserving case, punctuation and line breaks."""
    stripping.export_stories(
        _read_books(spark, args), args.output, _archive(args), _settings(args)
    )


def learn_markers(spark: SparkSession, args: Namespace) -> None:
    """Rank candidate markers at the section boundaries predicted by a model trained on hand-labelled passages."""
    books = _read_books(spark, args)
    labelled_passages = tables.PASSAGES.read(spark, args.passages)
    stripping.propose_markers(
        books, labelled_passages, args.output, _archive(args), _settings(args)
    ).show(truncate=False)


def validate_markers(spark: SparkSession, args: Namespace) -> None:
    """Learn markers from the training books, and compare them with the hand-picked ones on the held-out books."""
    books = _read_books(spark, args)
    labelled_passages = tables.PASSAGES.read(spark, args.passages)
    stripping.validate_markers(
        books, labelled_passages, args.output, _archive(args), _settings(args)
    ).show()


def strip_with_markers(spark: SparkSession, args: Namespace) -> None:
    """Strip boilerplate from all valid books using learned markers, and write the body text."""
    learned_markers = stripping.read_markers(spark, args.markers)
    stripping.strip_at_markers(
        _read_books(spark, args), learned_markers, args.output, _archive_from_args(args)
    )


def label(spark: SparkSession, args: Namespace) -> None:
    """Write the header, body and footer of all valid books as labelled examples."""
    stripping.write_sections(_read_books(spark, args), args.output, _archive(args))


def split(spark: SparkSession, args: Namespace) -> None:
    """Write the labelled sections, split into train and test sets by a list of test keys."""
    test_keys = tables.HOLDOUT_KEYS.read(spark, args.test_keys)
    stripping.write_split_sections(
        _read_books(spark, args), test_keys, args.output, _archive(args)
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the word distributions and save them."""
    models.train_and_save(
        _read_books(spark, args), args.model, _archive(args), _settings(args)
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """List the spans of delivered books that a saved model classifies as header, body or footer."""
    deliveries = tables.BOOK_DELIVERIES.read(spark, args.deliveries)
    models.score_deliveries(deliveries, args.model, args.output, args.size)


def import_corpus(spark: SparkSession, args: Namespace) -> None:
    """Initialise a corpus store from a table of books."""
    if args.link:
        CorpusStore.link(spark, args.table, args.corpus)
    else:
        CorpusStore.create(tables.BOOK_FILES.read(spark, args.table), args.corpus)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge inserted, updated and deleted files into a corpus store."""
    CorpusStore(spark, args.corpus).merge(
        tables.BOOK_DELIVERIES.read(spark, args.deliveries)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a corpus store by removing superseded rows."""
    CorpusStore(spark, args.corpus).compact()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Update a saved model from a corpus store, or train it if it does not exist."""
    corpus_store = CorpusStore(spark, args.corpus)
    if ModelStore(spark, args.model).exists():
        print(
            f"{models.refresh_model(corpus_store, args.model).count()} counts changed"
        )
    else:
        version = corpus_store.version()
        models.train_and_save(
            corpus_store.read(version),
            args.model,
            _archive(args),
            _settings(args),
            version,
        )


def release(spark: SparkSession, args: Namespace) -> None:
    """Refresh a saved model, and promote it only if it does not regress on hand-labelled passages."""
    models.release_model(
        CorpusStore(spark, args.corpus),
        tables.PASSAGES.read(spark, args.passages),
        args.model,
    ).show()


def drift(spark: SparkSession, args: Namespace) -> None:
    """Write weekly drift metrics for delivered books against the markers and a saved model."""
    models.monitor_deliveries(
        tables.BOOK_DELIVERIES.read(spark, args.deliveries), args.model, args.output
    )


def run_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the confusion reports of every run in a prediction log."""
    predictions = tables.BLOCK_PREDICTIONS.read(spark, args.table)
    reporting.write_run_reports(predictions, args.output, args.max_files)


def report_metrics(spark: SparkSession, args: Namespace) -> None:
    """Write accuracy, recall and precision of saved confusion reports."""
    files = read_files(spark, args.input, tables.RUN_REPORTS, args.format)
    reporting.summarize_reports(files, args.output)


def length_profile(spark: SparkSession, args: Namespace) -> None:
    """Profile the book lengths in word-count dumps."""
    files = read_files(spark, args.input, tables.LENGTH_DUMPS, args.format)
    reporting.profile_lengths(files, args.output).show()


def _run_stream(job, table: tables.Table, spark: SparkSession, args: Namespace) -> None:
    job.start(
        table.stream(spark, args.inbox, args.files_per_batch), args.every
    ).awaitTermination()


def stream_stories(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table of stripped body text as deliveries arrive."""
    _run_stream(
        StoryStream(spark, args.state, _archive(args)),
        tables.BOOK_DELIVERIES,
        spark,
        args,
    )


def stream_terms(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update term counts as labelled passages arrive."""
    _run_stream(
        TermCountStream(spark, args.state, _settings(args)),
        tables.PASSAGES,
        spark,
        args,
    )


def stream_classify(spark: SparkSession, args: Namespace) -> None:
    """Classify unlabelled passages as they arrive."""
    classifier = ClassificationStream(spark, args.state)
    classifier.fit_once(tables.PASSAGES.read(spark, args.passages), _settings(args))
    _run_stream(classifier, tables.PASSAGES, spark, args)


def stream_confusion(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update hourly confusion counts as predictions arrive."""
    _run_stream(
        HourlyConfusionStream(spark, args.state), tables.BLOCK_PREDICTIONS, spark, args
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of archive tables, and show the result or save it as Parquet."""
    if args.save:
        with new_output(spark, args.save) as output_dir:
            QUERIES[args.name](spark, args.data_dir).write.parquet(str(output_dir))
    else:
        QUERIES[args.name](spark, args.data_dir).show(truncate=60)


_ARGUMENTS = {
    "input": dict(
        help="a folder or glob of UTF-8 text files, or a Parquet table of them"
    ),
    "output": dict(help="the folder to write"),
    "num_output_files": dict(
        type=positive_integer, help="the most files the report may take"
    ),
    "block_size": dict(type=positive_integer, help="tokens per block"),
    "requests": dict(help="a Parquet table of run requests"),
    "passages": dict(help="a Parquet table of hand-labelled passages"),
    "markers": dict(help="the folder that learn-markers wrote"),
    "test_keys": dict(help="a Parquet table of book keys"),
    "deliveries": dict(help="a Parquet table of deliveries"),
    "table": dict(help="the Parquet table to read"),
    "model": dict(help="the folder of the saved model"),
    "corpus": dict(help="the folder of the stored corpus"),
    "inbox": dict(help="the folder in which Parquet files arrive"),
    "state": dict(help="the folder of the stream's tables and progress"),
    "name": dict(choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"),
    "data_dir": dict(help="the folder that holds the tables as NAME.parquet"),
    "--save": dict(metavar="FOLDER", help="write the result to this new folder"),
    "--link": dict(
        action="store_true", help="refer to the table instead of copying it"
    ),
    "--sizes": dict(
        type=positive_integer, nargs="+", default=SWEEP_BLOCK_SIZES, help="block sizes"
    ),
    "--size": dict(
        type=positive_integer, default=SPAN_BLOCK_SIZE, help="tokens per block"
    ),
    "--max-files": dict(
        type=positive_integer, default=1, help="the most files per run"
    ),
    "--format": dict(
        choices=["text", "parquet"], help="if not given, by the name of the input"
    ),
    "--every": dict(
        metavar="INTERVAL", help="run on, such as '5 minutes', instead of catching up"
    ),
    "--files-per-batch": dict(
        type=positive_integer, help="the most files in one batch"
    ),
    "--archive-name": dict(
        default=DEFAULT_ARCHIVE.name, help="the archive's name in its markers"
    ),
    "--path-prefix": dict(
        default=DEFAULT_ARCHIVE.path_prefix, help="the part of a path left out of keys"
    ),
    "--header-phrases": dict(
        nargs="+",
        default=DEFAULT_ARCHIVE.header_phrases,
        help="the markers of headers, best first",
    ),
    "--header-window": dict(
        type=int, default=DEFAULT_ARCHIVE.header_window, help="in characters"
    ),
    "--footer-window": dict(
        type=int, default=DEFAULT_ARCHIVE.footer_window, help="in characters"
    ),
    "--min-words": dict(
        type=int, default=DEFAULT_ARCHIVE.band.low, help="the shortest usable book"
    ),
    "--max-words": dict(
        type=int, default=DEFAULT_ARCHIVE.band.high, help="the longest usable book"
    ),
    "--min-length": dict(
        type=positive_integer, default=MODEL.min_length, help="the shortest token"
    ),
    "--floor": dict(
        type=float, default=MODEL.floor, help="the probability of an unseen term"
    ),
    "--seed": dict(
        type=int, default=MODEL.holdout.seed, help="decides which books are held out"
    ),
    "--test-fraction": dict(
        type=float, default=MODEL.holdout.fraction, help="the share held out"
    ),
}
_BOUNDARY_ARGS = "--path-prefix --header-window --footer-window --min-words --max-words"
_ARCHIVE_ARGS = f"--archive-name --header-phrases {_BOUNDARY_ARGS}"
_MODEL_ARGS = "--min-length --floor --seed --test-fraction"
_STREAM_ARGS = "inbox state --every --files-per-batch"

_COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    evaluate: f"input output num_output_files block_size --format {_ARCHIVE_ARGS} {_MODEL_ARGS}",
    sweep: f"input output --sizes --format {_ARCHIVE_ARGS} {_MODEL_ARGS}",
    run_requests: f"requests input output --format {_ARCHIVE_ARGS} {_MODEL_ARGS}",
    strip: f"input output --format {_ARCHIVE_ARGS}",
    strip_with_model: f"input passages output --format {_ARCHIVE_ARGS} {_MODEL_ARGS}",
    export_stories: f"input output --format {_ARCHIVE_ARGS} {_MODEL_ARGS}",
    learn_markers: f"input passages output --format {_ARCHIVE_ARGS} {_MODEL_ARGS}",
    validate_markers: f"input passages output --format {_ARCHIVE_ARGS} {_MODEL_ARGS}",
    strip_with_markers: f"input markers output --format {_BOUNDARY_ARGS}",
    label: f"input output --format {_ARCHIVE_ARGS}",
    split: f"input test_keys output --format {_ARCHIVE_ARGS}",
    train: f"input model --format {_ARCHIVE_ARGS} {_MODEL_ARGS}",
    score: "deliveries model output --size",
    import_corpus: "table corpus --link",
    merge: "deliveries corpus",
    compact: "corpus",
    refresh: f"corpus model {_ARCHIVE_ARGS} {_MODEL_ARGS}",
    release: "corpus passages model",
    drift: "deliveries model output",
    run_reports: "table output --max-files",
    report_metrics: "input output --format",
    length_profile: "input output --format",
    stream_stories: f"{_STREAM_ARGS} {_ARCHIVE_ARGS}",
    stream_terms: f"{_STREAM_ARGS} {_MODEL_ARGS}",
    stream_classify: f"passages {_STREAM_ARGS} {_MODEL_ARGS}",
    stream_confusion: _STREAM_ARGS,
    query: "name data_dir --save",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="flyleaf", description="Tell boilerplate from story in books."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Invalid arguments print a usage message and exit with status 2 before Spark starts."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"flyleaf {args.run.__name__}"
    )
    try:
        args.run(spark, args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"flyleaf: {error}", file=sys.stderr)
        return 1
    return 0
