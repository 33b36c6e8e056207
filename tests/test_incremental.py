"""Test that incremental updates are idempotent and recover from interrupted runs."""

from datetime import UTC, datetime

import pytest

from reelmine.incremental import similar_movies
from reelmine.incremental.ingest import load_lines
from reelmine.incremental.similar_movies import SimilarMoviesStore
from reelmine.sources.tables import SCHEMAS
from reelmine.sources.versioned import VersionedTable
from tests.support.comparison import assert_same_rows, to_sorted_rows
from tests.support.frames import create_df


def day_to_timestamp(day: int) -> datetime:
    return datetime(2023, 1, day, tzinfo=UTC)


def create_feed_df(spark, *events: tuple):
    """Create a rating feed DataFrame from `(user, movie, rating, day)` events."""
    rows = [
        (event_id, *event, day_to_timestamp(day), day_to_timestamp(9))
        for event_id, (*event, day) in enumerate(events)
    ]
    return create_df(spark, rows, SCHEMAS["rating_feed"])


def merge_with_failed_last_write(store, feed) -> None:
    original_merge = VersionedTable.merge

    def failing_merge(table, version, rows):
        if table is store.table:
            raise InterruptedError
        return original_merge(table, version, rows)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "merge", failing_merge)
        store.merge(feed)


def test_reload_ingests_only_new_files(spark, tmp_path):
    # The malformed line is synthetic.
    initial_lines = [
        (1, "a.csv", 1, "1,2,3"),
        (2, "a.csv", 2, "1,2,3"),
        (3, "a.csv", 3, "1;2"),
    ]
    for lines in (initial_lines, [*initial_lines, (4, "b.csv", 1, "5,6,4.5")]):
        loaded = load_lines(
            create_df(spark, lines, SCHEMAS["rating_lines"]), "ratings", str(tmp_path)
        )
    assert [row[-3:] for row in to_sorted_rows(loaded.accepted)] == [
        (1, 2, 3),
        (1, 2, 3),
        (5, 6, 4.5),
    ]
    assert to_sorted_rows(loaded.quarantine) == [(3, "a.csv", 3, "short", "1;2")]


def test_similar_movies_merge_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    store = SimilarMoviesStore(spark, str(tmp_path))
    store.initialize(
        create_df(spark, [(1, 1), (1, 2), (7, 8), (7, 9)], SCHEMAS["test_pairs"])
    )
    feed = create_feed_df(
        spark, *[(user, movie, 3.0, 1) for user in (2, 3) for movie in (2, 3)]
    )

    merge_with_failed_last_write(store, feed)
    assert to_sorted_rows(store.merge(feed)) == [
        (1, 2, 1, 1 / 3, "removed"),
        (2, 3, 0, 2 / 3, "added"),
    ]
    assert to_sorted_rows(store.merge(feed)) == []
    assert to_sorted_rows(store.read()) == [(2, 3, 2 / 3), (8, 9, 1.0)]


def test_merge_joins_only_raters_of_added_or_removed_pairs(
    spark, tmp_path, monkeypatch
):
    store = SimilarMoviesStore(spark, str(tmp_path))
    store.initialize(spark.range(2_000).selectExpr("id AS user_id", "id AS movie_id"))
    right_row_counts = []
    original_join = similar_movies.skew_safe_join

    def join_spy(left, right, *args):
        right_row_counts.append(right.count())
        return original_join(left, right, *args)

    monkeypatch.setattr(similar_movies, "skew_safe_join", join_spy)
    feed = spark.range(1).selectExpr("1L AS user_id", "2L AS movie_id", "4D AS rating")
    assert_same_rows(store.merge(feed), [(1, 2, 0.0, 0.5, "added")])
    assert max(right_row_counts) < 100
