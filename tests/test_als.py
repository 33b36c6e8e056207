"""Tests and fixtures for the ALS matrix factorization model."""

import threading

import numpy as np
import pytest

from reelmine.jobs.prediction import als_predictions
from reelmine.operators.prediction.holdout import split_holdout
from reelmine.plans.staging import materialize
from reelmine.queries import inputs
from reelmine.sources.tables import read_table, table_path
from reelmine.sources.versioned import VersionedTable
from tests.support.comparison import to_sorted_rows
from tests.support.frames import create_df


@pytest.fixture(scope="module")
def split(spark, medium_dir):
    return inputs.holdout(spark, medium_dir)


def compute_absolute_errors(
    predictions, baseline: float
) -> tuple[np.ndarray, np.ndarray]:
    rating, prediction = np.array(
        to_sorted_rows(predictions.select("rating", "prediction"))
    ).T
    return np.abs(rating - prediction), np.abs(rating - baseline)


def test_interrupted_job_resumes_with_identical_predictions(
    spark, odd_dir, tmp_path, monkeypatch
):
    paths = [
        *(table_path(odd_dir, name) for name in ("ratings", "test_pairs")),
        f"{tmp_path}/out",
    ]
    checkpoint_attempts = []
    original_replace = VersionedTable.replace

    def interrupt_once(table, iteration, messages):
        checkpoint_attempts.append(iteration)
        if checkpoint_attempts == [5, 7]:
            raise InterruptedError
        return original_replace(table, iteration, messages)

    def run_job(**options) -> list[tuple]:
        return to_sorted_rows(als_predictions(spark, *paths, **options).rows)

    monkeypatch.setattr(VersionedTable, "replace", interrupt_once)
    checkpoint_dir = f"{tmp_path}/progress"
    with pytest.raises(InterruptedError):
        run_job(iterations=8, progress=checkpoint_dir)
    assert run_job(iterations=8, progress=checkpoint_dir) == run_job(iterations=8)
    assert checkpoint_attempts == [5, 7, 7]


@pytest.fixture(scope="module")
def circled(spark):
    """Create synthetic ratings in 24 clusters, plus hot movie and user keys and cross-cluster noise."""
    pairs = {
        (u, u % 24 + 24 * n) for u in range(480) for n in range(16) if (u // 24 + n) % 4
    }
    pairs |= {(u, -1) for u in range(-1, 600)} | {(-1, m) for m in range(384)}
    pairs |= {(u, (7 * u + 1) % 384) for u in range(0, 480, 5)}
    rows = [(user, movie, 1.0 + user * movie % 5) for user, movie in sorted(pairs)]
    return materialize(
        create_df(spark, rows, "user_id bigint, movie_id bigint, rating double")
    )
