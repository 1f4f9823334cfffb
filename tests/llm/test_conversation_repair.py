"""Test conversation repair against a brute-force search over edit scripts. All chat turns are synthetic."""

import gc
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from flyleaf.llm import conversation_repair, viterbi
from tests.comparing import assert_rows_equal, table_to_rows
from tests.llm import brute_force, made_up

ROLES = ["system", "user", "assistant", "tool"]


def group_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return conversations


def table(spark, rows):
    conflicting_names = (
        "key",
        "segment",
        "rank",
        "fault",
        "content",
        "first",
        "entry",
        "step",
        "cost",
    )
    return made_up.corpus(spark, rows, made_up.TURNS_SCHEMA).select(
        "*", *(lit(0).alias(name) for name in conflicting_names)
    )


def decode_repair(turn_types):
    decoder = viterbi.Decoder()
    moves = [
        move
        for role, is_truncated in turn_types
        for move, _ in decoder.read(role and role[0], is_truncated)
    ]
    moves += [move for move, _ in decoder.finish()]
    return sum(move.cost for move in moves), "".join(move.letters for move in moves)


def test_decoder_finds_lexicographically_first_min_cost_script():
    rng = random.Random(25)
    turn_types = [*product(ROLES, (False, True)), (None, False)]
    conversations = [
        conversation
        for n_rows in range(4)
        for conversation in product(turn_types, repeat=n_rows)
    ]
    conversations += [
        rng.choices(
            turn_types, [rng.random() ** 3 for _ in turn_types], k=rng.randint(4, 12)
        )
        for _ in range(300)
    ]
    for conversation in conversations:
        rows = [
            (role, str(i) + "." * (not is_truncated)) if role else ("user", " ")
            for i, (role, is_truncated) in enumerate(conversation)
        ]
        assert decode_repair(conversation) == brute_force.find_min_cost_repair(rows)[:2]


def test_decoder_emits_edits_incrementally_and_frees_pruned_paths():
    rng = random.Random(26)
    decoder = viterbi.Decoder()
    n_pending = 0
    max_pending = 0
    gc.collect()
    gc.disable()
    try:
        for index in range(50_000):
            n_pending += 1 - len(
                decoder.read(rng.choice(["ua"[index % 2]] * 8 + ["u", "s", None]))
            )
            max_pending = max(max_pending, n_pending)
        n_live_nodes = sum(type(obj) is viterbi.Node for obj in gc.get_objects())
    finally:
        gc.enable()
    assert max_pending < 50 and n_live_nodes <= 4 * n_pending + 1


@pytest.mark.parametrize(
    ("segment_rows", "settings"), [(4096, {}), (5, {}), (1, made_up.NO_BROADCAST_CONF)]
)
def test_report_matches_brute_force_for_any_segment_size(
    spark, configured, segment_rows, settings
):
    rows = made_up.edge_case_turns()
    expected = [
        (conv_id, *brute_force.build_conversation_report(turns))
        for conv_id, turns in group_by_conversation(rows).items()
    ]
    with configured(settings):
        assert_rows_equal(
            conversation_repair.build_repair_report(
                table(spark, rows), segment_rows=segment_rows
            ),
            expected,
        )


def test_edits_and_repaired_turns_match_hand_computed_example(spark):
    turns = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Why?"),
        (7, 1, "user", "Why?"),
        (7, 3, "tool", "Because"),
        (8, 0, "assistant", None),
        (8, 1, "user", "Thanks!\n"),
    ]
    edits = conversation_repair.find_edits(table(spark, turns)).orderBy(
        "conv_id", "segment", "step"
    )
    assert table_to_rows(edits.select("edit", "cost", "turn", "fault", "new_role")) == [
        ("K", 0, 0, None, "system"),
        ("K", 0, 1, None, "user"),
        ("D", 4, 1, "duplicate", None),
        ("R", 6, 3, "truncated", "assistant"),
        ("D", 4, 0, "blank", None),
        ("K", 0, 1, None, "user"),
        ("I", 3, None, None, "assistant"),
    ]
    expected_turns = [
        *turns[:2],
        (7, 2, "assistant", "Because"),
        (8, 0, "user", "Thanks!\n"),
        (8, 1, "assistant", ""),
    ]
    assert_rows_equal(
        conversation_repair.repair_conversations(table(spark, turns), segment_rows=2),
        expected_turns,
    )


def test_large_conversation_is_split_across_partitions_with_same_result(
    spark, configured
):
    role_expr = "CASE WHEN hash(id) % 9 = 0 OR id % 2 = 0 THEN 'user' ELSE 'assistant' END AS role"
    turns = spark.range(30_000).selectExpr(
        "1L AS conv_id", "id AS turn", role_expr, "(id % 29000) || '.' AS text"
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        edits_per_partition = (
            conversation_repair.find_edits(turns, 500)
            .groupBy(spark_partition_id())
            .count()
        )
        assert (
            max(n_edits for _, n_edits in table_to_rows(edits_per_partition)) < 15_000
        )
    (unsegmented_report,) = table_to_rows(
        conversation_repair.build_repair_report(turns, segment_rows=30_000)
    )
    assert (
        table_to_rows(conversation_repair.build_repair_report(turns, segment_rows=500))
        == [unsegmented_report]
        and unsegmented_report[3] > 500
    )


def test_expected_conversations_without_turns_report_zero_counts(spark):
    empty_df = table(spark, [])
    expected_conversations = table(
        spark, [(1, 0, "user", "Hi."), (1, 1, None, None), (None,) * 4]
    )
    expected_rows = [
        (conv_id, 0, 0, 0, 0, 0, 0, "", brute_force.sha256()) for conv_id in (1, None)
    ]
    assert_rows_equal(
        conversation_repair.build_repair_report(empty_df, expected_conversations),
        expected_rows,
    )
    assert_rows_equal(conversation_repair.build_repair_report(empty_df), [])
    assert_rows_equal(conversation_repair.repair_conversations(empty_df), [])
