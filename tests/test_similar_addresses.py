"""Which addresses are compared run by run, on made-up ones."""

from __future__ import annotations

from circlekit.operators.similar_addresses import candidate_pairs, similar_texts


def test_texts_that_share_a_few_rare_runs_only_are_not_compared(spark):
    texts = ["12zebraroadoakland,ca94618", "14zebraroadoakland,ca94618", "zebra77hillcourtmadison,wi53", "aaa", "aaaa"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    alike = [("12zebraroadoakland,ca94618", "14zebraroadoakland,ca94618"), ("aaa", "aaaa")]
    for found in (candidate_pairs(rows, 0.7), similar_texts(rows, 0.7)):
        assert sorted((row.text_a, row.text_b) for row in found.collect()) == alike


def test_pairs_are_merged_before_their_texts_are_compared(spark):
    rows = spark.createDataFrame([("12zebraroad",), ("14zebraroad",)], "text string")
    plan = similar_texts(rows, 0.7)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("array_intersect") < plan.index("Aggregate") and "array_intersect" not in plan[plan.index("Aggregate"):]
