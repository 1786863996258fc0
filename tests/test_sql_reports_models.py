"""SQL entry points, text reports, trained models and physical-plan checks."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from circlekit import jobs
from circlekit.operators import mutual, reviews
from circlekit.plans import reports, sql
from circlekit.sources import sinks, tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sql_forms_equal_dataframe_forms(spark, small_dir):
    sql.register_tables(spark, small_dir)
    fl = tables.friend_lists(spark, small_dir)
    pr = tables.profiles(spark, small_dir)
    rv = tables.reviews(spark, small_dir)
    bz = tables.businesses(spark, small_dir)
    assert _rows(sql.sql_mutual_friend_counts(spark)) == _rows(mutual.mutual_friend_counts(fl))
    assert _rows(sql.sql_mutual_friend_counts(spark, include_zero=True)) == _rows(
        mutual.mutual_friend_counts(fl, include_zero=True)
    )
    assert [tuple(r) for r in sql.sql_top_friend_pair_profiles(spark, k=5).collect()] == [
        tuple(r) for r in mutual.top_friend_pair_profiles(fl, pr, k=5).collect()
    ]
    assert [tuple(r) for r in sql.sql_top_reviewed_businesses(spark, k=7).collect()] == [
        tuple(r) for r in reviews.top_reviewed_businesses(rv, bz, k=7).collect()
    ]
    assert _rows(sql.sql_ratings_in_location(spark, "Palo Alto")) == _rows(
        reviews.ratings_in_location(rv, bz, "Palo Alto")
    )


def test_location_parameter_is_bound_not_spliced(spark, small_dir):
    sql.register_tables(spark, small_dir)
    # A quote in the parameter must not break or alter the statement.
    assert sql.sql_ratings_in_location(spark, "Palo Alto' OR '1'='1").count() == 0


def test_mutual_counts_report_lines(spark, small_dir, workdir):
    fl = tables.friend_lists(spark, small_dir)
    counts = mutual.mutual_friend_counts(fl)
    reports.write_mutual_counts(counts, f"{workdir}/r")
    lines = [r.value for r in spark.read.text(f"{workdir}/r").collect()]
    parsed = [(int(p.split(",")[0]), int(p.split(",")[1]), int(c)) for p, c in
              (x.split("\t") for x in lines)]
    assert parsed == sorted(parsed)
    assert sorted(parsed) == _rows(counts)


def test_single_file_reports(spark, small_dir, workdir):
    rv, bz = tables.reviews(spark, small_dir), tables.businesses(spark, small_dir)
    reports.write_ratings(reviews.ratings_in_location(rv, bz), f"{workdir}/ratings")
    assert len(glob.glob(f"{workdir}/ratings/part-*")) == 1
    top = reviews.top_reviewed_businesses(rv, bz, k=10)
    reports.write_top_reviewed(top, f"{workdir}/top")
    files = glob.glob(f"{workdir}/top/part-*")
    assert len(files) == 1
    counts = [int(line.rsplit(",", 1)[1]) for line in open(files[0]).read().splitlines()]
    assert counts == sorted(counts, reverse=True) and len(counts) == top.count()


def test_delimited_writer_keeps_values(spark, workdir):
    # Made-up row with a null, quotes and a leading zero.
    df = spark.createDataFrame([("b2", '"Annex" 2 Oak', None, "01001")], "a string, b string, c string, d string")
    sinks.write_delimited(df, f"{workdir}/d", sep="\t")
    assert [r.value for r in spark.read.text(f"{workdir}/d").collect()] == ['b2\t"Annex" 2 Oak\t\t01001']


def test_rating_model_is_no_worse_than_the_mean(spark, small_dir):
    for row in jobs.rating_matrix_factorization_holdout(spark, small_dir).collect():
        assert row.rmse <= row.baseline_rmse * (1.02 if row.source == "reviews" else 0.8)


def test_link_model_ranks_unseen_friendships(spark, small_dir):
    row = jobs.friend_link_prediction_holdout(spark, small_dir).first()
    assert row.positive_pairs and row.negative_pairs
    assert row.auc >= row.baseline_auc - 0.02 and row.auc > 0.6


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, small_dir):
    for name in ["mutual_friend_counts", "top_friend_pair_profiles", "triangle_count_total",
                 "top_reviewed_businesses", "ratings_in_location", "business_review_stats"]:
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_location_filter_reaches_the_scan(spark, small_dir):
    df = reviews.businesses_in_location(tables.businesses(spark, small_dir), "Palo Alto")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(full_address), StringContains(full_address,Palo Alto)]" in plan


def test_adjacency_table_reload_is_unchanged(spark, small_dir, workdir):
    from circlekit.operators import adjacency

    fl = tables.friend_lists(spark, small_dir)
    adjacency.write_adjacency(fl, f"{workdir}/a")
    adjacency.write_adjacency(fl.unionByName(fl).repartition(3), f"{workdir}/b")

    def rows(path):
        return sorted((r.user_id, tuple(r.friends)) for r in spark.read.parquet(path).collect())

    assert rows(f"{workdir}/a") == rows(f"{workdir}/b")
    adjacency.write_adjacency(fl, f"{workdir}/s", symmetric=True)
    sym = dict(rows(f"{workdir}/s"))
    assert all(u in sym[f] for u, fs in sym.items() for f in fs)


def test_reviews_written_with_quarantine(spark, small_dir, workdir):
    rv = tables.reviews(spark, small_dir)
    reviews.write_reviews(rv, f"{workdir}/v", f"{workdir}/q")
    assert spark.read.parquet(f"{workdir}/v").count() + spark.read.parquet(f"{workdir}/q").count() == rv.count()
    assert set(spark.read.parquet(f"{workdir}/q").columns) >= {"reason", "stars"}
