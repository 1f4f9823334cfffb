"""Tests for the corpus and model stores: merges, incremental refreshes and failure recovery."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest

from flyleaf.jobs import models
from flyleaf.operators import scaling
from flyleaf.settings import Holdout, ModelSettings
from flyleaf.sources.book_store import CorpusStore
from flyleaf.sources.model_store import ModelStore
from flyleaf.sources.tables import BOOK_DELIVERIES, BOOK_FILES
from flyleaf.sources.versions import VersionedStore
from tests import made_up
from tests.comparing import assert_rows_equal, table_to_rows
from tests.counting import with_evaluation_counter
from tests.made_up import SHORT_BOOKS_ARCHIVE, START_TIME, make_df
from tests.stopping import stopped_at

BOOKS = made_up.make_short_books(12)
DELIVERIES = made_up.deliveries(
    random.Random(8), [row[0] for row in BOOKS[:8]] + list("uvwxyz"), 36
)


@pytest.fixture
def corpus(spark, tmp_path):
    return CorpusStore.create(
        make_df(spark, BOOK_FILES, BOOKS), str(tmp_path / "corpus")
    )


def merge(corpus, rows):
    corpus.merge(make_df(corpus.spark, BOOK_DELIVERIES, rows))


def distributions(spark, model_dir):
    return table_to_rows(
        ModelStore(spark, str(model_dir)).load().counts.distributions()
    )


def test_incremental_merges_with_compaction_match_single_merge(spark, corpus, tmp_path):
    single_merge_corpus = CorpusStore.create(
        make_df(spark, BOOK_FILES, BOOKS), str(tmp_path / "at once")
    )
    merge(single_merge_corpus, DELIVERIES)
    merge(corpus, DELIVERIES[30:])
    merge(corpus, DELIVERIES[:15])
    corpus.compact()
    merge(corpus, DELIVERIES[10:35])
    assert_rows_equal(corpus.read(), table_to_rows(single_merge_corpus.read()))


def test_merge_is_idempotent(corpus):
    merge(corpus, DELIVERIES)
    version = corpus.version()
    merge(corpus, DELIVERIES)
    assert corpus.version() == version == 2


def test_tombstone_suppresses_only_older_deliveries(corpus):
    def merge_and_read(delivery_id, days, withdrawn):
        merge(
            corpus,
            [
                (
                    delivery_id,
                    "x",
                    None,
                    START_TIME + timedelta(days),
                    START_TIME,
                    withdrawn,
                    None,
                )
            ],
        )
        return table_to_rows(
            corpus.read().filter("path = 'x'").select("delivery_id", "outcome")
        )

    assert merge_and_read(1, 5, True) == []
    assert merge_and_read(2, 4, False) == []
    assert merge_and_read(3, 5, False) == [(3, "added")]


def test_interrupted_merge_preserves_previous_version(corpus):
    original_rows = table_to_rows(corpus.read())
    with stopped_at(VersionedStore, "commit"):
        merge(corpus, DELIVERIES)
    assert_rows_equal(corpus.read(), original_rows)
    merge(corpus, DELIVERIES)
    assert_rows_equal(corpus.read(version=1), original_rows)


def test_single_merge_changes_skip_size_estimation_and_self_join(
    corpus, monkeypatch, capsys
):
    merge(corpus, DELIVERIES)
    monkeypatch.setattr(
        scaling, "broadcast_bytes", lambda df: pytest.fail("the keys were read again")
    )
    corpus.changes(1, 2).explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and "LeftAnti" not in plan


def test_changes_between_versions_handle_nulls_duplicates_and_compaction(
    spark, tmp_path
):
    def make_delivery(delivery_id, path, text, withdrawn=False):
        return (
            delivery_id,
            path,
            None,
            START_TIME + timedelta(delivery_id),
            START_TIME,
            withdrawn,
            text,
        )

    books_df = make_df(
        spark,
        BOOK_FILES,
        [("a", None, START_TIME, "first"), ("b", None, START_TIME, None)],
    )
    corpus = CorpusStore.create(books_df, str(tmp_path / "corpus"))
    merge(
        corpus,
        [
            make_delivery(1, "a", "second"),
            make_delivery(2, "b", None, True),
            make_delivery(3, None, ""),
        ]
        * 2,
    )
    merge(corpus, [make_delivery(4, "a", None)])
    corpus.compact()

    removed_rows = [("a", "first", -1), ("b", None, -1)]
    assert_rows_equal(
        corpus.changes(1, 2), [*removed_rows, ("a", "second", 1), (None, "", 1)]
    )
    assert_rows_equal(corpus.changes(2, 3), [("a", "second", -1), ("a", None, 1)])
    assert_rows_equal(corpus.changes(3, 4), [])
    for end_version in (3, 4):
        assert_rows_equal(
            corpus.changes(1, end_version),
            [*removed_rows, ("a", None, 1), (None, "", 1)],
        )


def test_link_fails_if_corpus_exists(spark, corpus, tmp_path):
    with pytest.raises(FileExistsError):
        CorpusStore.link(spark, "elsewhere", str(tmp_path / "corpus"))


def test_merge_fails_if_corpus_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        merge(CorpusStore(spark, str(tmp_path / "mistyped")), DELIVERIES)


def test_conflicting_commit_is_rejected(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    base_manifest = store.commit(None, value="a")
    store.commit(base_manifest, value="b")
    with pytest.raises(FileExistsError):
        store.commit(base_manifest, value="c")
    assert store.latest() == {"value": "b", "version": 2}


def test_interrupted_save_preserves_model_and_settings(spark, tmp_path):
    books_df = make_df(spark, BOOK_FILES, BOOKS)
    settings = ModelSettings(7, 1e-5, Holdout(1, 0.5))
    archive = replace(SHORT_BOOKS_ARCHIVE, header_phrases=("produced by", "e-book"))
    saved_rows = table_to_rows(
        models.train_and_save(
            books_df, str(tmp_path), archive, settings
        ).counts.distributions()
    )
    with stopped_at(VersionedStore, "commit"):
        models.train_and_save(books_df, str(tmp_path), SHORT_BOOKS_ARCHIVE)

    loaded_model = ModelStore(spark, str(tmp_path)).load()
    assert (loaded_model.settings, loaded_model.archive) == (settings, archive)
    assert_rows_equal(loaded_model.counts.distributions(), saved_rows)

    delivery_df = make_df(
        spark,
        BOOK_DELIVERIES,
        [(1, "x", None, START_TIME, START_TIME, False, "Captain whale " * 31)],
    )
    assert_rows_equal(
        models.score_deliveries(delivery_df, str(tmp_path), str(tmp_path / "out")),
        [(1, 0, 2, 1)],
    )


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [
        ([], ((0, 0, 0), 0, 0)),
        ([("é", 1, 2, None), ("é", 1, 0, None), (None, 5, 0, None)], ((7, 2, 0), 3, 4)),
    ],
)
def test_save_computes_model_stats_without_rereading_counts(
    spark, tmp_path, monkeypatch, rows, sizes
):
    read_counts, (counted_term, read_counter) = (
        ModelStore._read_counts,
        with_evaluation_counter(spark, "term"),
    )
    monkeypatch.setattr(
        ModelStore,
        "_read_counts",
        lambda *args: read_counts(*args).withColumn("term", counted_term),
    )
    counts_df = make_df(
        spark, "term string, cnt_0 bigint, cnt_1 bigint, cnt_2 bigint", rows
    )
    saved_counts = (
        ModelStore(spark, str(tmp_path))
        .save(counts_df, ModelSettings(), SHORT_BOOKS_ARCHIVE)
        .counts
    )
    assert (
        saved_counts.totals,
        saved_counts.n_terms,
        saved_counts.term_bytes,
    ) == sizes and read_counter.value == 0
    assert_rows_equal(saved_counts.table, rows)


def test_repeated_and_interrupted_refreshes_match_full_retrain(spark, corpus, tmp_path):
    model_dir = str(tmp_path / "model")
    models.train_and_save(
        corpus.read(), model_dir, SHORT_BOOKS_ARCHIVE, corpus_version=corpus.version()
    )
    initial_distributions = distributions(spark, model_dir)

    merge(corpus, DELIVERIES[:12])
    with stopped_at(VersionedStore, "commit"):
        models.refresh_model(corpus, model_dir)
    assert models.refresh_model(corpus, model_dir).count() > 0
    assert models.refresh_model(corpus, model_dir).count() == 0
    merge(corpus, DELIVERIES[:30])
    merge(corpus, DELIVERIES)
    corpus.compact()
    models.refresh_model(corpus, model_dir)

    retrained = models.train_and_save(
        corpus.read(), str(tmp_path / "fresh"), SHORT_BOOKS_ARCHIVE
    ).counts
    refreshed = ModelStore(spark, model_dir).load().counts
    assert {row[1] for row in initial_distributions} - {
        row[0] for row in table_to_rows(retrained.table)
    }, "no term fell to zero"
    assert_rows_equal(refreshed.table, table_to_rows(retrained.table))
    assert refreshed.totals == retrained.totals


def test_latest_version_is_found_after_old_manifests_are_pruned(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    for _ in range(12):
        store.commit(store.latest())
    min(tmp_path.glob("manifests/0*.json")).unlink()
    assert store.latest() == {"version": 12}
