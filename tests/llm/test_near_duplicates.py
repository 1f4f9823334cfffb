"""Tests for connected components, the Jaccard join and fuzzy line deduplication against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    expr,
    lit,
    raise_error,
    split,
)

from flyleaf.llm import (
    components,
    edit_distance,
    jaccard_join,
    line_dedup,
    line_keys,
    linking,
)
from flyleaf.llm.queries import read_table
from tests.comparing import assert_rows_equal, table_to_rows
from tests.llm import brute_force, made_up
from tests.made_up import make_df


def make_near_duplicate_documents(seed, n_words, separator=" "):
    """Generate edge cases, edited copies above and below any threshold, an edit chain and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for size in (2, 2, 3, 5, 10, 120):
        original = made_up.generate_text(rng, n_words)
        texts += [
            made_up.apply_random_edits(rng, original, rng.randrange(6))
            for _ in range(size)
        ]
    for _ in range(40):
        texts.append(made_up.apply_random_edits(rng, texts[-1], 1))
    passage = made_up.generate_text(rng, 50)
    texts += [
        passage + separator + made_up.generate_text(rng, rng.randint(1, 20))
        for _ in range(60)
    ]
    rng.shuffle(texts)
    return [*made_up.odd_texts(), *enumerate(texts, 100)]


def test_connected_components_of_chain_star_and_pairs(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1500, i) for i in range(1000, 1400)]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    groups = defaultdict(list)
    for node, group in sorted(
        table_to_rows(
            components.connected_components(make_df(spark, "a bigint, b bigint", edges))
        )
    ):
        groups[group].append(node)
    assert sorted(groups.values()) == [
        list(range(301)),
        [*range(1000, 1400), 1500],
        [2000, 2001],
    ]
    assert all(group in nodes for group, nodes in groups.items())


def make_single_bucket_postings(spark, n_items, is_host_expr="true"):
    item_expr = "struct(id AS node, id AS rank) AS item"
    return spark.range(n_items).selectExpr(
        "0L AS bucket",
        f"{n_items} AS bucket_size",
        f"{is_host_expr} AS is_host",
        item_expr,
    )


def find_linked_components(postings_df, condition):
    """Return each node with the minimum node ID of its component, and the number of candidate pairs verified."""
    pair_counts = []

    def verify(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter(condition)

    groups_df = linking.find_similar_groups(
        postings_df, lambda a, b: lit(True), verify, lambda df: df, n_tries=2
    )
    return components.with_group_min(groups_df, "node").select("node", "least"), sum(
        pair_counts
    )


@pytest.fixture
def n_meetings(monkeypatch):
    """Record the number of candidate pairs generated by the final step of each linking run, before filtering."""
    pair_counts = []
    generate_pairs = linking._meetings

    def generate_pairs_spy(members_df):
        pair_counts.append(generate_pairs(members_df).count())
        return generate_pairs(members_df)

    monkeypatch.setattr(linking, "_meetings", generate_pairs_spy)
    return pair_counts


def test_dense_bucket_is_connected_with_linear_number_of_pairs(spark):
    groups_df, n_verified = find_linked_components(
        make_single_bucket_postings(spark, 2000), "true"
    )
    assert_rows_equal(groups_df, [(node, 0) for node in range(2000)])
    assert n_verified <= 2 * 2000


def test_dense_bucket_with_dissimilar_leader_is_connected_in_later_passes(spark):
    groups_df, n_verified = find_linked_components(
        make_single_bucket_postings(spark, 2000), "a * b > 0 AND (a + b) % 3 > 0"
    )
    assert_rows_equal(groups_df, [(node, 1) for node in range(1, 2000)])
    assert n_verified <= 20 * 2000


def test_each_cross_group_pair_with_host_is_generated_once(spark, monkeypatch):
    monkeypatch.setattr(linking, "_TILE", 4)
    members_df = make_single_bucket_postings(spark, 60, "id % 3 = 0").withColumn(
        "group", expr("least(item.node div 4, 9)")
    )
    pairs_df = linking._meetings(
        linking._find_multi_group_buckets(members_df)
    ).selectExpr("least(x.node, y.node)", "greatest(x.node, y.node)")
    cross_group_pairs = [
        (a, b)
        for a, b in combinations(range(60), 2)
        if min(a // 4, 9) != min(b // 4, 9)
    ]
    assert_rows_equal(
        pairs_df, [(a, b) for a, b in cross_group_pairs if a * b % 3 == 0]
    )


def test_templated_pages_just_below_threshold_are_pruned_from_candidates(
    spark, n_meetings
):
    rng = random.Random(21)
    template = made_up.generate_text(rng, 300)
    below_threshold = [
        f"{template} {made_up.generate_text(rng, 60)}" for _ in range(400)
    ]
    above_threshold = [
        f"{template} {made_up.generate_text(rng, 25)}" for _ in range(100)
    ]
    groups_df = jaccard_join.find_groups(
        made_up.corpus(spark, list(enumerate(below_threshold + above_threshold)))
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        [(i, min(i, 400)) for i in range(500)],
    )
    assert n_meetings[0] < 500


def assert_removes_only_near_duplicates(spark, suffixes):
    """Assert that suffixed template lines just below the threshold are kept and near copies are deduplicated."""
    rng, n_lines = random.Random(22), len(suffixes)
    template = made_up.generate_text(rng, 45)
    lines = [f"{template} {suffix}" for suffix in suffixes] + [
        made_up.apply_random_edits(rng, template, 2) for _ in suffixes
    ]
    deduped_df = line_dedup.remove_repeated_lines(
        made_up.corpus(spark, list(enumerate(lines)))
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "n_lines_removed"),
        [(i, int(i > n_lines)) for i in range(2 * n_lines)],
    )


def test_candidate_pairs_scale_linearly_for_lines_with_unique_words(spark, n_meetings):
    for n_lines in (200, 800):
        assert_removes_only_near_duplicates(
            spark, [" ".join(f"own{i}x{j}" for j in range(18)) for i in range(n_lines)]
        )
    assert n_meetings[1] <= 4 * max(n_meetings[0], 200)


def test_templated_lines_with_small_vocabulary_generate_few_candidate_pairs(
    spark, n_meetings
):
    rng = random.Random(32)
    suffixes = [made_up.words(rng, 18, "fr") for _ in range(800)]
    assert_removes_only_near_duplicates(spark, list(map(" ".join, suffixes)))
    assert n_meetings[0] < 800**2 / 20


@pytest.mark.parametrize(
    ("width", "percent", "settings"), [(5, 80, {}), (3, 65, made_up.NO_BROADCAST_CONF)]
)
def test_jaccard_groups_match_brute_force(
    spark, configured, monkeypatch, width, percent, settings
):
    monkeypatch.setattr(linking, "_TILE", 16)
    number_sequences = [" ".join(map(str, range(n))) for n in (12, 14, 17)]
    rows = make_near_duplicate_documents(width, 20 * width - 30) + list(
        enumerate(number_sequences, 1000)
    )
    expected_groups = brute_force.jaccard_groups(rows, width, percent)
    assert (
        max(
            Counter(
                representative for _, representative in expected_groups.values()
            ).values()
        )
        > 30
    )
    with configured(settings):
        groups_df = jaccard_join.find_groups(
            made_up.corpus(spark, rows), width, percent
        )
        assert_rows_equal(
            groups_df,
            [
                (row[0], expected_groups[row][0], expected_groups[row][1][0])
                for row in rows
            ],
        )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = made_up.odd_texts()
    representatives = {
        representative
        for _, representative in brute_force.jaccard_groups(rows).values()
    }
    deduped_df = jaccard_join.drop_near_duplicates(made_up.corpus(spark, rows))
    assert_rows_equal(
        made_up.check_extra_columns_and_collect(deduped_df, "doc_id", "text"),
        representatives,
    )


@pytest.mark.parametrize("percent", [30, 50, 65, 80])
def test_similar_lines_share_a_blocking_key(spark, percent):
    lines = [
        line for n_words in range(1, 6) for line in product((1, 2, 3), repeat=n_words)
    ]
    lines_df = spark.createDataFrame(
        [(list(line),) for line in lines], "hashes array<long>"
    )
    weights = lit([3, 0, 1, 1]).cast("array<long>")
    key_sets = [
        set(keys)
        for (keys,) in lines_df.select(
            line_keys.line_blocking_keys(lines_df.hashes, weights, percent)
        ).collect()
    ]
    for (a, a_keys), (b, b_keys) in combinations(zip(lines, key_sets), 2):
        if 100 * (len(b) - brute_force.edit_distance(a, b)) >= percent * len(b):
            assert a_keys & b_keys


def test_line_similarity_threshold_is_inclusive(spark):
    rng, texts = random.Random(19), []
    for n_words, extra_edits, replacement in product(
        (5, 9, 10, 14, 20, 31, 50), (0, 1), (["other"], [])
    ):
        line = made_up.words(rng, n_words)
        texts.append(" ".join(line))
        for edit in reversed(range(n_words // 5 + extra_edits)):
            line[3 * edit + 1 : 3 * edit + 2] = replacement
        texts.append(" ".join(line))
    rows = list(enumerate(texts))
    expected = brute_force.remove_repeated_lines(rows)
    assert [row[3] for row in expected] == [0, 1, 0, 1, 0, 0, 0, 0] * 7
    deduped_df = line_dedup.remove_repeated_lines(
        made_up.corpus(spark, rows), exhaustive=True
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_lines_removed"), expected
    )


def test_word_edit_distance_matches_reference(spark):
    rng = random.Random(6)
    pairs = [
        [rng.choices(["a", "b", "日本", "😀"], k=rng.randrange(12)) for _ in "ab"]
        for _ in range(200)
    ]
    pairs_df = spark.createDataFrame(pairs, "a array<string>, b array<string>")
    distances = [brute_force.edit_distance(*pair) for pair in pairs]
    actual = table_to_rows(
        pairs_df.select(edit_distance.word_edits(col("a"), col("b"), lit(5)))
    )
    assert actual == [(distance if distance <= 5 else -1,) for distance in distances]


def test_chunked_edit_distance_check_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(edit_distance, "_STRETCH_WORDS", 5)
    rng = random.Random(17)
    lines = [made_up.generate_text(rng, rng.randint(12, 40)) for _ in range(300)]
    pairs = [
        [line.split(), made_up.apply_random_edits(rng, line, rng.randrange(10)).split()]
        for line in lines
    ]
    pairs += [[words, words[:2] + words[6:] + words[2:6]] for words, _ in pairs[:50]]
    pairs += [
        [rng.choices("ab", k=rng.randrange(14)) for _ in "ab"] for _ in range(200)
    ]
    pairs += [[[], []], [[], ["a"] * 6], [["a"] * 6, ["a"] * 2]]
    pairs_df = spark.createDataFrame(pairs, "a array<string>, b array<string>")
    actual = table_to_rows(
        pairs_df.select(
            edit_distance.is_within_edit_distance(col("a"), col("b"), lit(4))
        )
    )
    assert actual == [(brute_force.edit_distance(*pair) <= 4,) for pair in pairs]


def test_substituted_and_appended_words_skip_full_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(edit_distance, "word_edits", lambda a, b, limit: lit(-1))
    cases = {
        "abcdef": True,
        "aXcdeY": True,
        "abcdefXY": True,
        "Xbcde": True,
        "XbcdeYZ": False,
        "Xabcdef": False,
    }
    pairs_df = spark.createDataFrame(
        [(list("abcdef"), list(variant)) for variant in cases],
        "a array<string>, b array<string>",
    )
    match_columns = (
        edit_distance.is_within_edit_distance(col(a), col(b), lit(2))
        for a, b in ("ab", "ba")
    )
    assert table_to_rows(pairs_df.select(*match_columns)) == [
        (is_match, is_match) for is_match in cases.values()
    ]


def test_near_duplicates_of_very_long_line_skip_full_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(edit_distance, "word_edits", lambda a, b, limit: lit(-1))
    rng = random.Random(18)
    line = made_up.generate_text(rng, 200_000)
    deduped_df = line_dedup.remove_repeated_lines(
        made_up.corpus(
            spark, [(1, line), (2, made_up.apply_random_edits(rng, line, 9))]
        )
    )
    assert_rows_equal(deduped_df.select("doc_id", "n_lines_removed"), [(1, 0), (2, 1)])


def test_shifted_reordered_and_half_replaced_long_lines_skip_full_edit_distance(
    spark, monkeypatch
):
    monkeypatch.setattr(
        edit_distance,
        "word_edits",
        lambda a, b, limit: raise_error("as a whole").cast("int"),
    )
    rng = random.Random(23)
    line = made_up.words(rng, 200_000)
    new_words = made_up.words(rng, 100_000)
    cases = [
        (line, 0),
        (new_words[:60] + line, 1),
        (line[:70_000] + new_words[:9000] + line[70_000:150_000] + line[160_000:], 1),
        (line[8000:] + line[:8000], 1),
        (new_words + line[:100_000], 0),
    ]
    docs_df = made_up.corpus(
        spark, [(i, " ".join(words)) for i, (words, _) in enumerate(cases)]
    )
    deduped_df = line_dedup.remove_repeated_lines(docs_df).select(
        "doc_id", "n_lines_removed"
    )
    assert_rows_equal(
        deduped_df, [(i, n_removed) for i, (_, n_removed) in enumerate(cases)]
    )


def test_simhash_blocks_match_reference(spark):
    rng = random.Random(24)
    lines = [
        made_up.words(rng, n, lang)
        for n in (1, 2, 3, 5, 8, 20, 72, 73, 400)
        for lang in made_up.SYLLABLES
    ]
    lines += [["a"], ["la"] * 9, list("abcdefghijklmnopqrstuvwxyz")]
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "line int, words array<string>"
    )
    expected = [
        (i, *block)
        for i, line in enumerate(lines)
        for block in brute_force.simhash_blocks(line)
    ]
    assert_rows_equal(line_keys.simhash_blocks(lines_df), expected)


def test_simhash_has_no_false_positives_and_at_least_90_percent_recall(
    spark, larger_tables
):
    def collect_kept_lines(**dedup_options):
        deduped_df = line_dedup.remove_repeated_lines(
            read_table(spark, larger_tables), **dedup_options
        )
        return set(
            table_to_rows(
                deduped_df.select(
                    "doc_id", explode(array_remove(split("text", "\n"), ""))
                )
            )
        )

    exact_kept = collect_kept_lines(min_percent=100)
    simhash_kept = collect_kept_lines()
    exhaustive_kept = collect_kept_lines(exhaustive=True)
    assert exhaustive_kept <= simhash_kept <= exact_kept
    assert (
        len(exact_kept - simhash_kept) >= 0.9 * len(exact_kept - exhaustive_kept) > 200
    )


@pytest.mark.parametrize("exhaustive", [False, True])
@pytest.mark.parametrize(
    ("seed", "settings"), [(6, {}), (4, made_up.NO_BROADCAST_CONF)]
)
def test_line_dedup_matches_brute_force(
    spark, configured, monkeypatch, seed, settings, exhaustive
):
    monkeypatch.setattr(linking, "_TILE", 16)
    reordered = [
        "red green blue black white",
        "White, black; blue green red",
        "RED green blue black white!\n--\n",
    ]
    rows = make_near_duplicate_documents(seed, 90, "\n") + list(
        enumerate(reordered, 1000)
    )
    expected = brute_force.remove_repeated_lines(rows)
    assert expected[-2:] == [(1001, reordered[1], 1, 0), (1002, "--\n", 3, 1)]
    exact_deduped_rows = brute_force.remove_repeated_lines(rows, percent=100)
    assert sum(row[3] for row in expected) > 50 + sum(
        row[3] for row in exact_deduped_rows
    )
    with configured(settings):
        deduped_df = line_dedup.remove_repeated_lines(
            made_up.corpus(spark, rows), exhaustive=exhaustive
        )
        assert_rows_equal(
            made_up.check_extra_columns_and_collect(
                deduped_df, "doc_id", "text", "n_lines", "n_lines_removed"
            ),
            expected,
        )
