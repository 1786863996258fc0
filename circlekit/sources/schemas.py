"""Declared schemas of the raw tables and of the review log.  Nothing is ever inferred.

Values of the five raw tables arrive as the source files hold them, so star
ratings are text and only member ids are numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FRIEND_LISTS = StructType(
    [
        StructField("user_id", LongType(), True),
        StructField("friends", StringType(), True),
    ]
)

PROFILE_FIELDS = [
    "first_name",
    "last_name",
    "address",
    "city",
    "state",
    "zipcode",
    "country",
    "username",
    "date_of_birth",
]

PROFILES = StructType(
    [StructField("user_id", LongType(), True)]
    + [StructField(name, StringType(), True) for name in PROFILE_FIELDS]
)

BUSINESSES = StructType(
    [
        StructField("business_id", StringType(), True),
        StructField("full_address", StringType(), True),
        StructField("categories", StringType(), True),
    ]
)

REVIEWS = StructType(
    [
        StructField("review_id", StringType(), True),
        StructField("user_id", StringType(), True),
        StructField("business_id", StringType(), True),
        StructField("stars", StringType(), True),
    ]
)

REVIEWERS = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("name", StringType(), True),
        StructField("url", StringType(), True),
    ]
)

#: Ratings as they were written, altered and (without stars) withdrawn.
REVIEW_LOG = StructType(
    [
        StructField("change_id", LongType(), True),
        StructField("changed_at", TimestampType(), True),
        StructField("review_id", StringType(), True),
        StructField("user_id", StringType(), True),
        StructField("business_id", StringType(), True),
        StructField("stars", DoubleType(), True),
    ]
)

TABLES = {
    "friend_lists": FRIEND_LISTS,
    "profiles": PROFILES,
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "reviewers": REVIEWERS,
}
