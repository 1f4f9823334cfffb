"""Run a batch of evaluation requests, each with its own input glob and block size.

Globs and block sizes are treated as data, so the number of Spark jobs is independent of the number
of requests and each book is segmented only once.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    ifnull,
    inline_outer,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring,
    try_url_decode,
    when,
    zeroifnull,
)

from flyleaf.functions.decisions import predict
from flyleaf.functions.text import terms, parse_unsigned_int
from flyleaf.operators import confusion
from flyleaf.operators.globs import GlobIndex
from flyleaf.operators.lookup import (
    SCORE_COLUMNS,
    TermLookup,
    build_log_likelihood_lookup,
)
from flyleaf.operators.scaling import lookup_join, materialize
from flyleaf.operators.sections import label_sections
from flyleaf.operators.splits import split_books
from flyleaf.operators.training import TermCounts
from flyleaf.settings import DEFAULT_ARCHIVE, LABELS, MODEL, Archive, ModelSettings
from flyleaf.sources.folders import StoragePath, staging_folder
from flyleaf.sources.reports import add_reports, parse_reports
from flyleaf.sources.text_files import read_text_files

_ARGUMENTS = ("input_glob", "output_dir", "num_output_files", "block_size")
_NUMERIC_ARGUMENTS = ("num_output_files", "block_size")
_PARTITION_COLUMNS = ["output_dir", "request_id"]

# File systems limit names to 255 bytes.
_MAX_ESCAPED_NAME_LENGTH = 240


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse the numeric arguments and add ``problem``: the first validation error, or null if valid."""
    numeric_cols = {name: parse_unsigned_int(col(name)) for name in _NUMERIC_ARGUMENTS}
    missing_errors = [
        when(ifnull(name, lit("")) == "", f"{name} is missing") for name in _ARGUMENTS
    ]
    format_errors = [
        when(zeroifnull(value) == 0, f"{name} is not a positive integer")
        for name, value in numeric_cols.items()
    ]
    return requests.withColumns(
        {"problem": coalesce(*missing_errors, *format_errors), **numeric_cols}
    )


def to_partition_value(dir_name: Column) -> Column:
    """Convert a user-supplied directory name to a partition value.

    Spark escapes partition values, which prevents path traversal outside the output root. A name that
    is too long, is not printable ASCII or ends in ``._COPYING_`` is replaced by a sanitised prefix,
    ``~`` and the SHA-256 hash of the full name.
    """
    escaped_length = length(dir_name) + 2 * regexp_count(dir_name, lit(r"\W"))
    is_safe = (escaped_length <= _MAX_ESCAPED_NAME_LENGTH) & ~dir_name.rlike(
        r"[^ -~]|\._COPYING_\z"
    )
    prefix = regexp_replace(substring(dir_name, 1, 64), r"\W", "_")
    return when(is_safe, dir_name).otherwise(
        concat(prefix, lit("~"), sha2(dir_name, 256))
    )


def evaluate_requests(
    books: DataFrame,
    requests: DataFrame,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
) -> DataFrame:
    """Add confusion counts to each valid request.

    One model is trained per distinct glob, and each distinct (glob, block size) pair is
    evaluated once.
    """
    block_sizes_by_glob = requests.groupBy("input_glob").agg(
        collect_set("block_size").alias("block_sizes")
    )
    globs = materialize(
        block_sizes_by_glob.withColumn("model", monotonically_increasing_id())
    )
    splits = split_books(books.select("path", "text"), archive, settings.holdout)
    index = GlobIndex.build(globs, "input_glob", struct("model", "block_sizes"))
    train_tokens, test_tokens = (
        _tokenise_per_model(split, index, archive, settings) for split in splits
    )

    group_keys = ["model", "block_size"]
    blocks = (
        _fit_models(train_tokens, settings.floor)
        .add_to(test_tokens.withColumn("term", _model_term_key()), keep_terms=False)
        .withColumn("block_size", explode("block_sizes"))
        .groupBy(
            *group_keys,
            "path",
            col("label").alias("actual"),
            expr("pos div block_size"),
        )
        .agg(
            F.count("*").alias("n_tokens"),
            *(F.sum(score).alias(score) for score in SCORE_COLUMNS),
        )
        .filter("n_tokens = block_size")
    )
    confusion_counts = confusion.confusion_counts(
        blocks.withColumn("predicted", predict(SCORE_COLUMNS, "block_size")), group_keys
    )
    counts_by_glob = materialize(
        confusion_counts.join(globs.select("model", "input_glob"), "model").drop(
            "model"
        )
    )
    return lookup_join(
        requests, counts_by_glob, ["input_glob", "block_size"], "request_id"
    ).fillna(0, confusion.CELL_COLUMNS)


def _tokenise_per_model(
    books: DataFrame, index: GlobIndex, archive: Archive, settings: ModelSettings
) -> DataFrame:
    """Segment and tokenise the books that match any glob, returning one row per token and matching glob."""
    sections = label_sections(index.matching(books), archive)
    tokenised = sections.withColumn("tokens", terms(col("text"), settings.min_length))
    per_model = tokenised.select("path", "label", "tokens", inline_outer("matches"))
    exploded = per_model.select(
        "*", posexplode_outer("tokens").alias("pos", "term")
    ).drop("tokens")
    return exploded.filter("term IS NOT NULL")


def _model_term_key() -> Column:
    return concat_ws(" ", "model", "term")


def _fit_models(tokens: DataFrame, floor: float) -> TermLookup:
    """Fit all models into a single lookup, keyed by the term prefixed with its model ID."""
    count_aggs = [
        count_if(col("label") == label).alias(f"cnt_{label}") for label in LABELS
    ]
    counts = materialize(
        tokens.groupBy("model", "term")
        .agg(*count_aggs)
        .withColumn("term", _model_term_key())
    )
    totals = materialize(
        counts.groupBy("model").agg(
            *(F.sum(f"cnt_{label}").alias(f"total_{label}") for label in LABELS)
        )
    )
    multi_model_counts = replace(
        TermCounts.measure(counts),
        table=lookup_join(counts, totals, ["model"], salt_by="term"),
    )
    log_prob_exprs = {
        f"log_{label}": f"ln(try_divide(nullif(cnt_{label}, 0), total_{label}))"
        for label in LABELS
    }
    return replace(
        build_log_likelihood_lookup(multi_model_counts, floor), per_term=log_prob_exprs
    )


def _join_existing_reports(requests: DataFrame, runs_dir: StoragePath) -> DataFrame:
    """Left-join each request to the confusion counts in its existing report; null if it has no report."""
    if not runs_dir.exists():
        return requests.withColumns(
            {name: lit(None).cast("long") for name in confusion.CELL_COLUMNS}
        )
    reports = parse_reports(
        read_text_files(runs_dir.spark, str(runs_dir)).withColumnRenamed(
            "text", "content"
        )
    )
    escaped_dir_name, request_id = (
        regexp_extract("path", r"/output_dir=([^/]*)/request_id=([^/]*)/[^/]*\z", group)
        for group in (1, 2)
    )
    keyed_reports = reports.select(
        try_url_decode(F.replace(escaped_dir_name, lit("+"), lit("%2B"))).alias(
            "output_dir"
        ),
        request_id.try_cast("long").alias("request_id"),
        lit(True).alias("valid"),
        *confusion.CELL_COLUMNS,
    )
    return requests.join(keyed_reports, [*_PARTITION_COLUMNS, "valid"], "left")


def run_requests(
    requests: DataFrame,
    books: DataFrame,
    output: str,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
) -> DataFrame:
    """Write a report under ``output`` for each valid request and return all confusion matrices.

    Each report is a single file, which satisfies any ``num_output_files``, in the partition
    ``runs/output_dir=<name>/request_id=<id>``. Completed reports are never overwritten, so rerunning an
    interrupted job processes only the pending requests. Invalid requests get null counts, and each
    call writes them with their validation errors to a new ``invalid/attempt=<n>`` directory.
    """
    root = StoragePath(books.sparkSession, output)
    validated = validate_requests(requests).withColumns(
        {
            "valid": col("problem").isNull(),
            "output_dir": to_partition_value(col("output_dir")),
        }
    )
    with staging_folder(root) as staging_dir:
        validated.filter("NOT valid").select("request_id", "problem").write.parquet(
            str(staging_dir)
        )
        attempt_dirs = (root / f"invalid/attempt={attempt}" for attempt in count(1))
        staging_dir.publish_as(next(path for path in attempt_dirs if not path.exists()))

    without_reports = _join_existing_reports(validated, root / "runs").filter(
        f"valid AND {confusion.CELL_COLUMNS[0]} IS NULL"
    )
    pending = materialize(
        without_reports.select(*_PARTITION_COLUMNS, "input_glob", "block_size")
    )
    if not pending.isEmpty():
        add_reports(
            evaluate_requests(books, pending, archive, settings),
            root / "runs",
            _PARTITION_COLUMNS,
        )

    results = _join_existing_reports(validated, root / "runs").select(
        "request_id", "valid", *confusion.CELL_COLUMNS
    )
    matrices = confusion.matrix_rows(results)
    return matrices.select("request_id", "actual", "valid", *matrices.columns[3:])
