"""Tests for correlations between selected movie pairs and the two stores that persist them."""

import math

import numpy as np
import pytest
from reelmine.plans.staging import materialize
from reelmine.queries import inputs, prediction, prediction_sql
from tests.support.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def split(spark, odd_dir):
    return inputs.holdout(spark, odd_dir)


def test_weights_refresh_with_heavy_users_matches_reference_sql(spark, odd_dir, shrink):
    shrink(TILE_WIDTH=8)
    expected = run_sql(prediction_sql.ITEM_WEIGHTS_REFRESH, odd_dir)
    assert_same_rows(prediction.item_weights_refresh(spark, odd_dir), expected)
