"""Tests that streaming jobs recover from failures, handle late events and stay within bounds."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from reelmine.sources.tables import read_table
from reelmine.streaming.pairs import FrequentPairs
from tests.support.comparison import to_dict
from tests.support.frames import create_df


def test_heavy_users_are_excluded_from_stored_counts_but_included_in_support(
    spark, tmp_path, shrink
):
    shrink(TILE_WIDTH=10, CROWD_SIZE=10, PAGE_MEMBERS=4)
    rng = random.Random(5)
    basket_sizes = [rng.randrange(12, 40) for _ in range(100)] + [3] * 300
    rows = [
        (user, m)
        for user, n in enumerate(basket_sizes)
        for m in rng.sample(range(150), n)
    ]
    rng.shuffle(rows)
    # The last batch only adds one movie to heavy users' baskets, so stored counts are unchanged.
    batches = (
        rows[::3],
        rows[1::3] + rows[2::3],
        {(user, 7) for user in range(30)} - set(rows),
    )

    job = FrequentPairs(spark, str(tmp_path), support=3)
    baskets = defaultdict(list)
    for version, batch in enumerate(batches):
        job.apply(create_df(spark, batch, job.baskets.schema), version)
        for user, movie in batch:
            baskets[user].append(movie)
        pairs_by_user = {
            user: list(combinations(sorted(basket), 2))
            for user, basket in baskets.items()
        }
        supports = Counter(
            pair for user_pairs in pairs_by_user.values() for pair in user_pairs
        )
        assert to_dict(job.result()) == {
            pair: n for pair, n in supports.items() if n >= 3
        }
    regular_user_counts = Counter(
        pair for user in range(100, 400) for pair in pairs_by_user[user]
    )
    assert to_dict(job.counts.read().where("support > 0")) == regular_user_counts
