"""Reviewers' ratings against those of everyone else."""

import pytest

from rateflow.operators.profile import reviewer_rating_bias


def test_reviewers_against_the_others(spark):
    rows = spark.createDataFrame([(1, 5.0), (1, 5.0), (1, 2.0), (2, 1.0)], "customer_id long, star_rating double")
    got = {r.customer_id: tuple(r)[1:] for r in reviewer_rating_bias(rows).collect()}
    assert got[1] == pytest.approx((3, 4.0, 2 / 3, 3.25, 0.5, 0.0))
    assert got[2] == pytest.approx((1, 1.0, 0.0, 3.25, 0.5, 2 / 3))


def test_single_reviewer_has_no_others(spark):
    rows = spark.createDataFrame([(1, 4.0)], "customer_id long, star_rating double")
    assert reviewer_rating_bias(rows).first().positive_share_without is None
