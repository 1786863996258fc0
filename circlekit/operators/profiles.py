"""Member profiles: validation, quarantine and name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlekit.sources.schemas import PROFILE_FIELDS

REQUIRED = ["user_id", "first_name", "last_name", "address"]


def _usable(col_prefix: str = "") -> F.Column:
    cond = F.lit(True)
    for name in REQUIRED:
        cond = cond & F.col(col_prefix + name).isNotNull()
    return cond


def usable_profiles(profiles: DataFrame) -> DataFrame:
    """Profile rows with user_id, names and address all present."""
    return profiles.where(_usable())


def read_profiles(profiles: DataFrame) -> DataFrame:
    """Distinct usable profile rows, values exactly as stored."""
    return usable_profiles(profiles).select("user_id", *PROFILE_FIELDS).distinct()


def rejected_profiles(profiles: DataFrame) -> DataFrame:
    """Rows set aside by ``read_profiles``, and in ``missing`` the fields that they lack."""
    missing = F.filter(
        F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in REQUIRED]), lambda n: n.isNotNull()
    )
    return profiles.where(~_usable()).withColumn("missing", missing)


def profile_quarantine(profiles: DataFrame) -> DataFrame:
    """Members with a row missing names or address, or with conflicting rows."""
    complete = F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col(
        "address"
    ).isNotNull()
    variant = F.when(complete, F.struct("first_name", "last_name", "address"))
    per_member = profiles.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max((~complete).cast("int")).alias("missing"),
        F.count_distinct(variant).alias("variants"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return per_member.where((F.col("missing") == 1) | (F.col("variants") >= 2)).select(
        "user_id",
        (F.col("missing") == 1).alias("missing_fields"),
        (F.col("variants") >= 2).alias("conflicting"),
        "row_count",
    )


def member_names(profiles: DataFrame) -> DataFrame:
    """One (first_name, last_name) per member: the smallest pair, nulls last."""
    named = profiles.where(F.col("user_id").isNotNull())
    key = F.struct(
        F.col("first_name").isNull().alias("fn_null"),
        F.col("first_name").alias("first_name"),
        F.col("last_name").isNull().alias("ln_null"),
        F.col("last_name").alias("last_name"),
    )
    return named.groupBy("user_id").agg(F.min(key).alias("k")).select(
        "user_id", F.col("k.first_name").alias("first_name"), F.col("k.last_name").alias("last_name")
    )
