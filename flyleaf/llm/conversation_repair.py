"""Repair chat logs with the minimum-cost edits that make user and assistant turns alternate.

The input has columns ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or
text is treated as a single space, and rows with a null ``conv_id`` form one conversation. Rows are ordered
by ``turn``, nulls first, with ties broken by role and text.

Conversations are shuffled once and streamed through a Viterbi decoder. Those with more than ``segment_rows``
rows are split into segments that are processed in parallel. Each segment first computes its cost for every
pair of entry and exit states. These costs determine the states at the segment boundaries, after which each
segment is decoded independently. Segmentation does not affect the result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    row_number,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flyleaf.llm import viterbi
from flyleaf.llm.ranking import with_rank
from flyleaf.operators.scaling import lookup_join, materialize

FAULTS = ("blank", "duplicate", "truncated")

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_MAX_LONG = 2**63 - 1
_ROWS_PER_BATCH = 1024

_EDIT_FIELDS = "segment long, step int, edit string, cost int, turn long, role string, fault string, new_role string, text string"
_REPORT_FIELDS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)

Rows = Iterator[tuple]


def find_edits(turns: DataFrame, segment_rows: int = 4096) -> DataFrame:
    """Return one row per edit. ``segment`` and ``step`` define the order within each conversation.

    ``fault`` is the first match among ``blank`` (whitespace only), ``duplicate`` (same role and text as an
    earlier row) and ``truncated`` (does not end in ``.``, ``!`` or ``?``). ``edit`` and ``cost`` are one of
    ``K`` (keep, 0), ``R`` (reassign the role, 3), ``D`` (delete, 4) or ``I`` (insert an empty row, 3).
    Blank and duplicate rows are always deleted, and retaining a truncated row costs an extra 3. The result
    is the minimum-cost edit sequence whose role initials match ``(s?(ua)+)?``, with ties broken alphabetically.

    ``new_role`` is null for deleted rows; ``turn`` and ``role`` are null for inserted rows. Texts are
    preserved in full regardless of length. Empty input returns no rows.
    """
    return DataFrame.union(*_compute_edits(turns, segment_rows))


def repair_conversations(turns: DataFrame, segment_rows: int = 4096) -> DataFrame:
    """Apply the edits from ``find_edits`` and renumber turns from 0. A conversation may be dropped entirely."""
    retained = materialize(find_edits(turns, segment_rows).where("edit != 'D'"))
    segment_key = struct("conv_id", "segment").alias("key")
    segment_sizes = retained.groupBy(segment_key).count()
    offset = F.sum("count").over(
        Window.partitionBy("key.conv_id").orderBy("key.segment")
    ) - col("count")
    with_offsets = retained.select("*", segment_key).join(
        segment_sizes.withColumn("earlier", offset), "key"
    )
    turn = (
        col("earlier")
        + row_number().over(Window.partitionBy("key").orderBy("step"))
        - 1
    )
    return with_offsets.select(
        "conv_id", turn.alias("turn"), col("new_role").alias("role"), "text"
    )


def build_repair_report(
    turns: DataFrame, expected_ids: DataFrame | None = None, segment_rows: int = 4096
) -> DataFrame:
    """Summarise the faults and edits from ``find_edits``, with one row per conversation.

    ``gaps`` counts missing turn numbers, ``illegal`` counts invalid role transitions between adjacent rows,
    and each fault type has its own count. ``audit`` concatenates the edit codes, and ``repaired_sha256``
    is the digest of the repaired ``role:text`` lines. To compute it, each conversation's edits are streamed
    through a single task, which accumulates only the audit string in memory.

    If ``expected_ids`` is given, the report covers exactly those ids, with zero counts for ids without turns.
    """
    unsegmented, segmented = _compute_edits(turns, segment_rows)
    regrouped = segmented.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "step"
    )
    reports = DataFrame.union(
        *(
            _map_partitions(edits, _summarise_conversations, _REPORT_FIELDS)
            for edits in (unsegmented, regrouped)
        )
    )
    if expected_ids is None:
        return reports
    ids = expected_ids.select(col("conv_id").alias("expected")).distinct()
    joined = (
        ids.join(reports, expr("expected <=> conv_id"), "left")
        .drop("conv_id")
        .toDF(*reports.columns)
    )
    return joined.fillna(dict(zip(reports.columns[1:], _summarise_edits([]))))


def _compute_edits(turns: DataFrame, segment_rows: int) -> tuple[DataFrame, DataFrame]:
    """Return the edits of short conversations (co-located and sorted per conversation) and of long conversations."""
    if segment_rows < 1:
        raise ValueError("segment_rows must be positive")
    sanitised_cols = (
        make_valid_utf8(coalesce(name, lit(" "))).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select(
        "conv_id",
        struct("conv_id").alias("key"),
        col("turn").cast("long"),
        *sanitised_cols,
    )
    long_ids = materialize(
        rows.groupBy("key").count().where(col("count") > segment_rows)
    )
    has_long = not long_ids.isEmpty()
    with_counts = (
        lookup_join(rows, long_ids, ["key"], "turn")
        if has_long
        else rows.withColumn("count", lit(None))
    )

    unsegmented = _map_partitions(
        _to_single_segments(with_counts.where("count IS NULL")),
        _decode_segments,
        _EDIT_FIELDS,
    )
    if not has_long:
        return unsegmented, unsegmented.limit(0)
    return unsegmented, _map_partitions(
        _split_into_segments(with_counts.where("count IS NOT NULL"), segment_rows),
        _decode_segments,
        _EDIT_FIELDS,
    )


def _detect_fault(is_duplicate: Column) -> Column:
    text = col("text")
    blank, duplicate, truncated = FAULTS
    return (
        when(~text.rlike(r"\S"), blank)
        .when(is_duplicate, duplicate)
        .when(~text.rlike(r"[.!?]\s*+\z"), truncated)
    )


def _to_single_segments(rows: DataFrame) -> DataFrame:
    """Build the input for ``_decode_segments`` with one segment per conversation."""
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    flagged = rows.repartition("conv_id").withColumn(
        "fault", _detect_fault(row_number().over(dedup_window) > 1)
    )
    sorted_rows = flagged.sortWithinPartitions("conv_id", "turn", "role", "text")
    boundary_exprs = [f"{viterbi.START} AS entry", "int(NULL) AS exit"]
    return sorted_rows.selectExpr(
        "conv_id", "0L AS segment", *boundary_exprs, "turn", "role", "fault", "text"
    )


def _split_into_segments(rows: DataFrame, segment_rows: int) -> DataFrame:
    """Build the input for ``_decode_segments`` as bounded-size segments with their entry and exit states."""
    ranked = with_rank(
        rows.withColumn("content", sha2("text", 256)), "conv_id", "turn", "role", "text"
    )
    dedup_keys = ["key", "role", "content"]
    rank_ranges = ranked.groupBy(*dedup_keys).agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    flagged = lookup_join(
        ranked, materialize(rank_ranges.where("first < last")), dedup_keys, "rank"
    ).withColumns(
        {
            "fault": _detect_fault(col("first") < col("rank")),
            "segment": expr(f"rank div {segment_rows}"),
        }
    )

    def partition_by_segment(df: DataFrame) -> DataFrame:
        return df.repartition("segment").sortWithinPartitions("segment", "rank")

    turn_metadata = partition_by_segment(flagged).select(
        "conv_id", "segment", "role", "fault"
    )
    exits = _map_partitions(
        turn_metadata,
        _find_exit_states,
        "segment long, exits array<array<struct<state int, cost long>>>",
    )
    sorted_exits = exits.repartition("conv_id").sortWithinPartitions(
        "conv_id", desc("segment")
    )
    boundaries = _map_partitions(
        sorted_exits, _resolve_boundary_states, "segment long, entry int, exit int"
    )
    boundary_lookup = materialize(
        boundaries.withColumn("key", struct("conv_id")).drop("conv_id")
    )
    with_boundaries = partition_by_segment(
        lookup_join(flagged, boundary_lookup, ["key", "segment"], "segment")
    )
    return with_boundaries.select(
        "conv_id", "segment", "entry", "exit", "turn", "role", "fault", "text"
    )


def _map_partitions(
    df: DataFrame, func: Callable[[Rows], Rows], fields_ddl: str
) -> DataFrame:
    """Stream each partition through ``func``, which yields tuples of ``conv_id`` and the fields in ``fields_ddl``."""
    schema = StructType().add("conv_id", df.schema["conv_id"].dataType)
    schema = StructType([*schema, *StructType.fromDDL(fields_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        rows = (
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        for results in batched(func(rows), _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*results))), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _classify_row(role: str, fault: str | None) -> tuple[str | None, bool]:
    """Return the decoder inputs: the role initial (None if the row must be deleted) and whether it is truncated."""
    return None if fault in ("blank", "duplicate") else role[:1], fault == "truncated"


def _find_exit_states(rows: Rows) -> Rows:
    for segment_key, group in groupby(rows, itemgetter(0, 1)):
        decoders = list(map(viterbi.Decoder, viterbi.STATES))
        for *_, role, fault in group:
            for decoder in decoders:
                decoder.read(*_classify_row(role, fault))
        yield *segment_key, [decoder.exits() for decoder in decoders]


def _resolve_boundary_states(segments: Rows) -> Rows:
    """Find the best exit state for each entry state in a backward pass, then trace the optimal path forward."""
    for conv_id, group in groupby(segments, itemgetter(0)):
        remaining_costs, best_exits = viterbi.CLOSING_COSTS, []
        for _, segment, exits in group:
            totals = (
                [
                    (state, cost + remaining_costs[state])
                    for state, cost in map(dict.values, row)
                ]
                for row in exits
            )
            states, remaining_costs = zip(
                *(min(options, key=itemgetter(1)) for options in totals)
            )
            best_exits.append((segment, states))
        entry_state = viterbi.START
        while best_exits:
            segment, states = best_exits.pop()
            yield conv_id, segment, entry_state, (
                states[entry_state] if best_exits else None
            )
            entry_state = states[entry_state]


def _decode_segments(rows: Rows) -> Rows:
    def decode_moves(
        group: Rows, entry_state: int, exit_state: int | None
    ) -> Iterator[tuple[viterbi.Move, tuple]]:
        decoder = viterbi.Decoder(entry_state)
        for *_, turn, role, fault, text in group:
            yield from decoder.read(
                *_classify_row(role, fault), (turn, role, fault, text)
            )
        yield from decoder.finish(exit_state)

    for (conv_id, segment, *boundaries), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        edits = (
            (*edit, row)
            for move, row in decode_moves(group, *boundaries)
            for edit in zip(move.letters, move.roles)
        )
        for step, (edit, new_role, row) in enumerate(edits):
            turn, role, fault, text = (None, None, None, "") if edit == "I" else row
            cost = viterbi.edit_cost(edit, fault == "truncated")
            yield conv_id, segment, step, edit, cost, turn, role, fault, (
                role if edit == "K" else new_role
            ), text


def _summarise_conversations(edits: Rows) -> Rows:
    for conv_id, group in groupby(edits, itemgetter(0)):
        yield conv_id, *_summarise_edits(group)


def _summarise_edits(edits: Iterable[tuple]) -> tuple:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn, prev_role, separator = None, None, ""
    for *_, edit, cost, turn, role, fault, new_role, text in edits:
        audit += edit.encode()
        counts["cost"] += cost
        counts[fault] += 1
        if turn is not None:
            counts["gaps"] += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            prev_turn = turn
        if role is not None:
            counts["illegal"] += (
                prev_role is not None
                and prev_role[:1] + role[:1] not in _VALID_ROLE_TRANSITIONS
            )
            prev_role = role
        if new_role is not None:
            digest.update(f"{separator}{new_role}:{text}".encode())
            separator = "\n"
    totals = (
        min(counts[name], _MAX_LONG) for name in ("gaps", *FAULTS, "illegal", "cost")
    )
    return *totals, audit.decode(), digest.hexdigest()
