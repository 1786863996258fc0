"""How much the jobs on friends send around, on made-up rows."""

from __future__ import annotations

import pytest

from circlekit.operators import mutual
from circlekit.plans import sql

#: Shuffles planned to parse the lines and compare the lists, shared ones counted at each use.
LIMIT = 12
LINES = [(1, "2,3,4"), (2, "1,3,4"), (3, "1,2,4"), (4, "1,2,3,5"), (5, "4,1")]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "user_id long, friends string")


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("job", [
    mutual.mutual_friend_counts, lambda df: mutual.mutual_friend_counts(df, include_zero=True),
    mutual.mutual_friend_lists, mutual.jaccard_friend_similarity])
def test_lists_are_gathered_once_and_only_the_shorter_ones_sent(spark, lines, job):
    assert _shuffles(job(lines)) <= LIMIT


def test_sql_form_sends_no_more(spark, lines):
    sql.register_views(friend_lists=lines)
    for include_zero in (False, True):
        assert _shuffles(sql.sql_mutual_friend_counts(spark, include_zero)) <= LIMIT


def test_pairs_without_a_fresh_member_are_left_out(spark):
    lists = spark.createDataFrame([(1, [2, 3, 4], False), (2, [1, 3], False), (3, [1, 2], False), (4, [1, 2], True)],
                                  "user_id long, friends array<long>, fresh boolean")
    assert [tuple(row) for row in mutual.compared_counts(lists).collect()] == [(1, 4, 5, 1)]
