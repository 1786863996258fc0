"""Ready-to-run jobs: each takes a session and a folder of raw tables.

Every function here loads the tables it needs with their declared schemas
and returns the job's lazy DataFrame; nothing runs until the caller acts on
it.  The folder holds one ``<table>.parquet`` per raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlekit.operators import (
    adjacency,
    approx,
    betweenness,
    change_logs,
    cores,
    directory,
    iterative,
    learning,
    metrics,
    mutual,
    profiles,
    quality,
    review_patterns,
    reviews,
    similar_addresses,
)
from circlekit.plans import reports, sql
from circlekit.session import scratch_path
from circlekit.sources import tables, text_files
from circlekit.streaming import activity_streams, graph_streams, review_streams

#: Files that a stream over a whole table takes at a time.
FILES_PER_BATCH = 1000

# --- friendship graph: cleaning and structure ------------------------------


def read_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjacency.read_adjacency(tables.friend_lists(spark, base_dir))


def friend_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjacency.friend_edges(tables.friend_lists(spark, base_dir))


def friend_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjacency.friend_pairs(tables.friend_lists(spark, base_dir))


def symmetrized_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjacency.symmetrized_adjacency(tables.friend_lists(spark, base_dir))


def one_sided_friendships(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjacency.one_sided_friendships(tables.friend_lists(spark, base_dir))


def friendless_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjacency.friendless_users(tables.friend_lists(spark, base_dir))


def users_without_line(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjacency.users_without_line(tables.friend_lists(spark, base_dir))


def multi_line_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjacency.multi_line_users(tables.friend_lists(spark, base_dir))


def friend_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjacency.friend_degrees(tables.friend_lists(spark, base_dir))


def degree_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjacency.degree_distribution(tables.friend_lists(spark, base_dir))


# --- mutual friends --------------------------------------------------------


def mutual_friend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.mutual_friend_counts(tables.friend_lists(spark, base_dir))


def mutual_friend_counts_with_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.mutual_friend_counts(tables.friend_lists(spark, base_dir), include_zero=True)


def mutual_friend_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.mutual_friend_lists(tables.friend_lists(spark, base_dir))


def top_friend_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.top_friend_pairs(tables.friend_lists(spark, base_dir), k=10)


def top_friend_pair_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.top_friend_pair_profiles(
        tables.friend_lists(spark, base_dir), tables.profiles(spark, base_dir), k=10
    )


def friend_pair_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.friend_pair_profiles(
        tables.friend_lists(spark, base_dir), tables.profiles(spark, base_dir)
    )


def mutual_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.mutual_count_histogram(tables.friend_lists(spark, base_dir))


def best_friend_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.best_friend_per_user(tables.friend_lists(spark, base_dir))


def jaccard_friend_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return mutual.jaccard_friend_similarity(tables.friend_lists(spark, base_dir))


# --- graph measures --------------------------------------------------------


def triangle_count_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.triangle_count_total(tables.friend_lists(spark, base_dir))


def triangles_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.triangles_per_user(tables.friend_lists(spark, base_dir))


def local_clustering_coefficient(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.local_clustering_coefficient(tables.friend_lists(spark, base_dir))


def two_hop_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.two_hop_reach(tables.friend_lists(spark, base_dir))


def friend_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.friend_recommendations(tables.friend_lists(spark, base_dir), k=10)


def top_connected_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.top_connected_users(
        tables.friend_lists(spark, base_dir), tables.profiles(spark, base_dir), k=20
    )


def friend_pairs_missing_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.friend_pairs_missing_profiles(
        tables.friend_lists(spark, base_dir), tables.profiles(spark, base_dir)
    )


def same_city_friend_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.same_city_friend_pairs(
        tables.friend_lists(spark, base_dir), tables.profiles(spark, base_dir)
    )


# --- profiles --------------------------------------------------------------


def read_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.read_profiles(tables.profiles(spark, base_dir))


def profile_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.profile_quarantine(tables.profiles(spark, base_dir))


# --- reviews and the business directory ------------------------------------


def read_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.read_reviews(tables.reviews(spark, base_dir))


def review_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.review_quarantine(tables.reviews(spark, base_dir))


def read_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.read_businesses(tables.businesses(spark, base_dir))


def read_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.read_reviewers(tables.reviewers(spark, base_dir))


def review_counts_per_business(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.review_counts_per_business(tables.reviews(spark, base_dir))


def business_review_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.business_review_stats(tables.reviews(spark, base_dir))


def business_star_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.business_star_histogram(tables.reviews(spark, base_dir))


def top_reviewed_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.top_reviewed_businesses(
        tables.reviews(spark, base_dir), tables.businesses(spark, base_dir), k=10
    )


def top_businesses_by_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.top_businesses_by_reviewers(
        tables.reviews(spark, base_dir), tables.businesses(spark, base_dir), k=10
    )


def top_rated_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.top_rated_businesses(
        tables.reviews(spark, base_dir), tables.businesses(spark, base_dir), k=10, min_reviews=20
    )


def category_review_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.category_review_counts(
        tables.reviews(spark, base_dir), tables.businesses(spark, base_dir)
    )


def review_counts_by_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.review_counts_by_zip(
        tables.reviews(spark, base_dir), tables.businesses(spark, base_dir)
    )


def businesses_in_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.businesses_in_location(tables.businesses(spark, base_dir), "Palo Alto")


def ratings_in_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.ratings_in_location(
        tables.reviews(spark, base_dir), tables.businesses(spark, base_dir), "Palo Alto"
    )


def ratings_in_location_with_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.ratings_in_location_with_names(
        tables.reviews(spark, base_dir),
        tables.businesses(spark, base_dir),
        tables.reviewers(spark, base_dir),
        "Palo Alto",
    )


def rating_distribution_in_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.rating_distribution_in_location(
        tables.reviews(spark, base_dir), tables.businesses(spark, base_dir), "Palo Alto"
    )


def top_businesses_in_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.top_businesses_in_location(
        tables.reviews(spark, base_dir), tables.businesses(spark, base_dir), 10, "Palo Alto"
    )


def reviewer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.reviewer_activity(
        tables.reviews(spark, base_dir), tables.reviewers(spark, base_dir)
    )


def top_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.top_reviewers(
        tables.reviews(spark, base_dir), tables.reviewers(spark, base_dir), k=10
    )


def reviewer_mean_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.reviewer_mean_deviation(tables.reviews(spark, base_dir))


def repeat_reviews_same_business(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.repeat_reviews_same_business(tables.reviews(spark, base_dir))


def business_co_review_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.business_co_review_pairs(tables.reviews(spark, base_dir), k=100)


def business_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.business_recommendations(tables.reviews(spark, base_dir), k=10)


def duplicate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_reviews(tables.reviews(spark, base_dir))


def orphan_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_reviews(
        tables.reviews(spark, base_dir), tables.businesses(spark, base_dir)
    )


def unknown_reviewer_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unknown_reviewer_reviews(
        tables.reviews(spark, base_dir), tables.reviewers(spark, base_dir)
    )


def conflicting_business_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.conflicting_business_rows(tables.businesses(spark, base_dir))


def unreviewed_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unreviewed_businesses(
        tables.reviews(spark, base_dir), tables.businesses(spark, base_dir)
    )


def distinct_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.distinct_businesses(tables.businesses(spark, base_dir))


def review_data_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.review_data_quality_summary(
        tables.reviews(spark, base_dir),
        tables.businesses(spark, base_dir),
        tables.reviewers(spark, base_dir),
    )


# --- iterative graph algorithms --------------------------------------------


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return iterative.connected_components(tables.friend_lists(spark, base_dir))


def pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return iterative.pagerank(tables.friend_lists(spark, base_dir))


def k_core_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cores.k_core_numbers(tables.friend_lists(spark, base_dir))


def hop_distance_from_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return iterative.hop_distance(tables.friend_lists(spark, base_dir), source=7)


def label_propagation_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    return iterative.label_propagation(tables.friend_lists(spark, base_dir))


def community_cohesion(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.community_cohesion(
        label_propagation_communities(spark, base_dir), tables.friend_lists(spark, base_dir))


# --- approximate answers ---------------------------------------------------


def bridging_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return betweenness.bridging_members(tables.friend_lists(spark, base_dir))


def approx_triangle_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_triangle_count(tables.friend_lists(spark, base_dir))


def approx_degree_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_degree_quantiles(tables.friend_lists(spark, base_dir))


def approx_two_hop_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_two_hop_reach(tables.friend_lists(spark, base_dir))


def similar_users_by_friends(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.similar_users_by_friends(tables.friend_lists(spark, base_dir))


def approx_distinct_reviewers_per_business(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_reviewers_per_business(tables.reviews(spark, base_dir))


def approx_median_stars_per_business(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_median_stars_per_business(tables.reviews(spark, base_dir))


def heavy_hitter_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.heavy_hitter_businesses(tables.reviews(spark, base_dir))


# --- models ----------------------------------------------------------------


def rating_matrix_factorization(spark: SparkSession, base_dir: str) -> DataFrame:
    return learning.rating_matrix_factorization(tables.reviews(spark, base_dir))


def friend_link_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    return learning.friend_link_prediction(tables.friend_lists(spark, base_dir))


def friend_link_prediction_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the link model ranks friendships it has not seen."""
    return learning.friend_link_holdout(tables.friend_lists(spark, base_dir))


def rating_matrix_factorization_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out error of the rating model on the reviews and on the change log."""
    plain = reviews.valid_reviews(tables.reviews(spark, base_dir))
    log = change_logs.current_reviews(spark.read.parquet(tables.table_path(base_dir, "review_log")))
    found = [learning.rating_holdout(rows.withColumnRenamed("stars", "rating")).withColumn("source", F.lit(source))
             for source, rows in (("reviews", plain), ("review_log", log))]
    return found[0].unionByName(found[1]).select(
        "source", "training_count", "held_out_count", "baseline_rmse", "rmse")


# --- upserted tables -------------------------------------------------------


def business_directory_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the directory into a fresh keyed table, then read the table back."""
    table = scratch_path(spark, "business-directory")
    directory.merge_directory_batch(spark, table, tables.businesses(spark, base_dir), version=0)
    return directory.read_directory(spark, table)


def reviews_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert all review rows into a fresh table keyed by review_id, then read it."""
    table = scratch_path(spark, "review-table")
    directory.merge_reviews_batch(spark, table, tables.reviews(spark, base_dir), version=0)
    return directory.read_review_table(spark, table)


# --- streams, run over the whole table until caught up ---------------------


def streaming_review_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-review-counts")
    review_streams.run_review_counts(
        spark,
        table=f"{root}/table",
        quarantine=f"{root}/quarantine",
        checkpoint=f"{root}/checkpoint",
        files_per_batch=FILES_PER_BATCH,
        **tables.stream_files(spark, base_dir, "reviews"),
    )
    return review_streams.read_review_counts(spark, f"{root}/table")


def streaming_location_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-location-ratings")
    review_streams.run_location_ratings(
        spark,
        businesses=tables.businesses(spark, base_dir),
        output=f"{root}/out",
        checkpoint=f"{root}/checkpoint",
        files_per_batch=FILES_PER_BATCH,
        **tables.stream_files(spark, base_dir, "reviews"),
    )
    return spark.read.schema(review_streams.LOCATION_ROWS).parquet(f"{root}/out")


def streaming_top_reviewed_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-top-reviewed")
    review_streams.run_top_reviewed(
        spark,
        businesses=tables.businesses(spark, base_dir),
        table=f"{root}/table",
        checkpoint=f"{root}/checkpoint",
        k=10,
        files_per_batch=FILES_PER_BATCH,
        **tables.stream_files(spark, base_dir, "reviews"),
    )
    return review_streams.read_top_reviewed(spark, f"{root}/table")


def streaming_business_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-business-ratings")
    review_streams.run_business_ratings(
        spark,
        table=f"{root}/table",
        checkpoint=f"{root}/checkpoint",
        files_per_batch=FILES_PER_BATCH,
        **tables.stream_files(spark, base_dir, "review_log"),
    )
    return review_streams.read_business_ratings(spark, f"{root}/table")


def streaming_activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-sessions")
    activity_streams.run_activity_sessions(
        spark,
        table=f"{root}/table",
        checkpoint=f"{root}/checkpoint",
        files_per_batch=FILES_PER_BATCH,
        **tables.stream_files(spark, base_dir, "events"),
    )
    return activity_streams.read_activity_sessions(spark, f"{root}/table")


def incremental_mutual_friend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-mutual-counts")
    graph_streams.run_incremental_mutual_counts(
        spark,
        table=f"{root}/table",
        checkpoint=f"{root}/checkpoint",
        files_per_batch=FILES_PER_BATCH,
        **tables.stream_files(spark, base_dir, "friend_lists"),
    )
    return graph_streams.read_mutual_counts(spark, f"{root}/table")


# --- the core questions through Spark SQL -------------------------------------


def sql_mutual_friend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    sql.register_tables(spark, base_dir)
    return sql.sql_mutual_friend_counts(spark)


def sql_mutual_friend_counts_with_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    sql.register_tables(spark, base_dir)
    return sql.sql_mutual_friend_counts(spark, include_zero=True)


def sql_top_friend_pair_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    sql.register_tables(spark, base_dir)
    return sql.sql_top_friend_pair_profiles(spark, k=10)


def sql_top_reviewed_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    sql.register_tables(spark, base_dir)
    return sql.sql_top_reviewed_businesses(spark, k=10)


def sql_ratings_in_location(spark: SparkSession, base_dir: str) -> DataFrame:
    sql.register_tables(spark, base_dir)
    return sql.sql_ratings_in_location(spark, location="Palo Alto")


# --- text reports, written and read back -------------------------------------


def mutual_friend_counts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ``a,b<TAB>count`` report to a fresh folder and read its lines."""
    path = scratch_path(spark, "mutual-counts-report")
    reports.write_mutual_counts(mutual.mutual_friend_counts(tables.friend_lists(spark, base_dir)), path)
    return spark.read.text(path)


def ratings_in_location_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ``user_id,stars`` report as one file and read its lines."""
    path = scratch_path(spark, "ratings-report")
    reports.write_ratings(
        reviews.ratings_in_location(
            tables.reviews(spark, base_dir), tables.businesses(spark, base_dir), "Palo Alto"
        ),
        path,
    )
    return spark.read.text(path)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a report of a few rows, numbered from 1 in file order."""
    lines = spark.read.text(path, wholetext=True).select(F.posexplode(F.split("value", "\n")).alias("i", "line"))
    return lines.where("line <> ''").select((F.col("i") + 1).cast("bigint").alias("line_no"), "line")


def top_friend_pair_profiles_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the report of the ten closest pairs and their profiles, and read its lines."""
    path = scratch_path(spark, "top-pairs-report")
    reports.write_top_pair_profiles(top_friend_pair_profiles(spark, base_dir), path)
    return _numbered_lines(spark, path)


def mutual_friend_counts_with_zero_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ``a,b,count`` report of all friend pairs as one file and read its lines."""
    path = scratch_path(spark, "mutual-counts-with-zero-report")
    reports.write_mutual_counts_with_zero(mutual_friend_counts_with_zero(spark, base_dir), path)
    return spark.read.text(path)


def top_reviewed_businesses_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the report of the ten most-reviewed businesses and read its lines."""
    path = scratch_path(spark, "top-businesses-report")
    reports.write_top_reviewed(top_reviewed_businesses(spark, base_dir), path)
    return _numbered_lines(spark, path)


# --- from the lines of the raw text files ------------------------------------


def _source_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(base_dir, "source_lines"))


def _from_text(spark: SparkSession, base_dir: str, file: str) -> DataFrame:
    return text_files.typed_table(text_files.split_lines(_source_lines(spark, base_dir)), file)


def load_text_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of the text files with its fields, and why it is rejected if it is."""
    split = text_files.split_lines(_source_lines(spark, base_dir))
    return split.select("line_id", "file", "fields", "reason")


def mutual_friends_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text report of all friend pairs' mutual counts, from the adjacency text."""
    path = scratch_path(spark, "mutual-friends-from-text")
    counts = mutual.mutual_friend_counts(_from_text(spark, base_dir, "friends"), include_zero=True)
    reports.write_mutual_counts_with_zero(counts, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def top_friend_pairs_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text report of the ten closest pairs, from the adjacency and profile text."""
    path = scratch_path(spark, "top-pairs-from-text")
    top = mutual.top_friend_pair_profiles(
        _from_text(spark, base_dir, "friends"), _from_text(spark, base_dir, "profiles")
    )
    reports.write_top_pair_profiles(top, path)
    return _numbered_lines(spark, path)


def top_businesses_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text report of the ten most-reviewed businesses, from the review and business text."""
    path = scratch_path(spark, "top-businesses-from-text")
    top = reviews.top_reviewed_businesses(
        _from_text(spark, base_dir, "reviews"), _from_text(spark, base_dir, "businesses")
    )
    reports.write_top_reviewed(top, path)
    return _numbered_lines(spark, path)


def adjacency_token_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable entries of the friend lists, from the table and from the text file."""
    split = text_files.split_lines(_source_lines(spark, base_dir))
    lines = split.where("file = 'friends' and reason is null").select(
        F.get("fields", F.lit(0)).try_cast("bigint").alias("user_id"), F.get("fields", F.lit(1)).alias("friends")
    )
    found = [adjacency.rejected_tokens(lists).withColumn("source", F.lit(source)) for source, lists in
             (("friend_lists", tables.friend_lists(spark, base_dir)), ("source_lines", lines))]
    return found[0].unionByName(found[1]).select("source", "user_id", "token", "occurrences")


def profile_rows_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.rejected_profiles(tables.profiles(spark, base_dir))


def ratings_by_place_and_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.ratings_by_place_and_category(tables.reviews(spark, base_dir), tables.businesses(spark, base_dir))


def similar_business_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_addresses.similar_business_addresses(tables.businesses(spark, base_dir))


# --- dated changes -------------------------------------------------------------


def review_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the change log into a fresh history table, then read the table back."""
    table = scratch_path(spark, "review-history")
    changes = spark.read.parquet(tables.table_path(base_dir, "review_log"))
    change_logs.merge_review_changes(spark, table, changes, version=0)
    return change_logs.read_review_history(spark, table)


def business_rating_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_logs.business_rating_by_month(spark.read.parquet(tables.table_path(base_dir, "review_log")))


def friendship_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_logs.friendship_periods(spark.read.parquet(tables.table_path(base_dir, "friend_line_log")))


def mutual_friends_when_befriended(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_logs.mutual_friends_when_befriended(
        spark.read.parquet(tables.table_path(base_dir, "friend_line_log")))


def business_rating_turns(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_patterns.business_rating_turns(spark.read.parquet(tables.table_path(base_dir, "review_log")))


def reviewer_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_patterns.reviewer_rings(spark.read.parquet(tables.table_path(base_dir, "review_log")))


def review_ring_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_patterns.review_ring_evidence(spark.read.parquet(tables.table_path(base_dir, "review_log")))
