"""The core questions as parameterised Spark SQL over registered views.

``register_tables`` exposes the raw tables as temporary views; each
``sql_*`` function runs one statement with its parameters bound as named
markers (``:k``, ``:location``), so user input never becomes SQL text.
Catalyst plans these statements exactly like the DataFrame jobs: the
mutual-friend statement likewise takes the shorter list to the longer one, and the filters
on the directory and the reviews are pushed into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circlekit.sources import tables

_COMPARED_LISTS = r"""
tokens AS (
  SELECT user_id, token
  FROM friend_lists LATERAL VIEW explode(split(coalesce(friends, ''), ',')) x AS token
),
lists AS (
  SELECT user_id, array_sort(collect_set(nullif(
           CASE WHEN token RLIKE '\\A[0-9]+\\z' THEN try_cast(token AS BIGINT) END, user_id))) AS friends
  FROM tokens GROUP BY user_id
),
asked AS (SELECT user_id AS hi, size(friends) AS most, explode(friends) AS lo FROM lists),
sent AS (
  SELECT a.lo, a.hi, a.most, l.friends AS of_lo
  FROM asked a JOIN lists l ON l.user_id = a.lo
  WHERE (size(l.friends) < a.most OR (size(l.friends) = a.most AND a.lo < a.hi))
    AND array_contains(l.friends, a.hi)
),
usual AS (
  SELECT s.lo, s.hi, CAST(size(array_intersect(s.of_lo, h.friends)) AS BIGINT) AS mutual_count
  FROM sent s JOIN lists h ON h.user_id = s.hi
  WHERE s.most <= 5000 AND size(h.friends) <= 5000
),
popular AS (
  SELECT s.lo, s.hi, count(h.m) AS mutual_count
  FROM (SELECT lo, hi, explode(of_lo) AS m FROM sent WHERE most > 5000) s
  LEFT JOIN (SELECT user_id, explode(friends) AS m FROM lists WHERE size(friends) > 5000) h
    ON h.user_id = s.hi AND h.m = s.m
  GROUP BY s.lo, s.hi
),
compared AS (
  SELECT least(lo, hi) AS user_a, greatest(lo, hi) AS user_b, mutual_count
  FROM (SELECT * FROM usual UNION ALL SELECT * FROM popular)
),
mutual AS (SELECT * FROM compared WHERE mutual_count > 0)
"""

MUTUAL_FRIEND_COUNTS_SQL = (
    "WITH " + _COMPARED_LISTS.strip() + "\nSELECT user_a, user_b, mutual_count FROM mutual"
)

MUTUAL_FRIEND_COUNTS_WITH_ZERO_SQL = (
    "WITH "
    + _COMPARED_LISTS.strip()
    + """
SELECT user_a, user_b, mutual_count FROM compared"""
)

TOP_FRIEND_PAIR_PROFILES_SQL = (
    "WITH "
    + _COMPARED_LISTS.strip()
    + """,
top AS (
  SELECT user_a, user_b, mutual_count FROM mutual
  ORDER BY mutual_count DESC, user_a, user_b LIMIT :k
),
people AS (
  SELECT DISTINCT user_id, first_name, last_name, address FROM profiles
  WHERE user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND address IS NOT NULL
)
SELECT /*+ BROADCAST(t) */ t.user_a, t.user_b, t.mutual_count,
       a.first_name AS first_name_a, a.last_name AS last_name_a, a.address AS address_a,
       b.first_name AS first_name_b, b.last_name AS last_name_b, b.address AS address_b
FROM top t
JOIN people a ON a.user_id = t.user_a
JOIN people b ON b.user_id = t.user_b
ORDER BY t.mutual_count DESC, t.user_a, t.user_b"""
)

_VALID_REVIEWS = r"""
valid AS (
  SELECT review_id, user_id, business_id,
         try_cast(regexp_replace(stars, '^\\s+|\\s+$', '') AS DOUBLE) AS stars
  FROM reviews
  WHERE user_id IS NOT NULL AND user_id <> '' AND business_id IS NOT NULL AND business_id <> ''
    AND regexp_replace(stars, '^\\s+|\\s+$', '') RLIKE '^[0-9]+(\\.[0-9]+)?$'
    AND try_cast(regexp_replace(stars, '^\\s+|\\s+$', '') AS DOUBLE) BETWEEN 1 AND 5
)
"""

TOP_REVIEWED_BUSINESSES_SQL = (
    "WITH "
    + _VALID_REVIEWS.strip()
    + """
SELECT b.business_id, b.full_address, b.categories, n.number_rated
FROM (SELECT business_id, count(*) AS number_rated FROM valid GROUP BY business_id) n
JOIN (SELECT DISTINCT business_id, full_address, categories FROM businesses) b
  ON b.business_id = n.business_id
ORDER BY n.number_rated DESC, b.business_id ASC NULLS FIRST,
         b.full_address ASC NULLS FIRST, b.categories ASC NULLS FIRST
LIMIT :k"""
)

RATINGS_IN_LOCATION_SQL = (
    "WITH "
    + _VALID_REVIEWS.strip()
    + """
SELECT user_id, stars FROM (
  SELECT DISTINCT v.user_id, v.stars, v.business_id
  FROM valid v
  LEFT SEMI JOIN businesses b
    ON b.business_id = v.business_id AND contains(b.full_address, :location))"""
)


def register_tables(spark: SparkSession, base_dir: str) -> None:
    """Expose the five raw tables of ``base_dir`` as temporary views."""
    for name in ("friend_lists", "profiles", "businesses", "reviews", "reviewers"):
        tables.load_table(spark, base_dir, name).createOrReplaceTempView(name)


def register_views(**frames: DataFrame) -> None:
    """Expose DataFrames as temporary views under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def sql_mutual_friend_counts(spark: SparkSession, include_zero: bool = False) -> DataFrame:
    return spark.sql(MUTUAL_FRIEND_COUNTS_WITH_ZERO_SQL if include_zero else MUTUAL_FRIEND_COUNTS_SQL)


def sql_top_friend_pair_profiles(spark: SparkSession, k: int = 10) -> DataFrame:
    return spark.sql(TOP_FRIEND_PAIR_PROFILES_SQL, args={"k": int(k)})


def sql_top_reviewed_businesses(spark: SparkSession, k: int = 10) -> DataFrame:
    return spark.sql(TOP_REVIEWED_BUSINESSES_SQL, args={"k": int(k)})


def sql_ratings_in_location(spark: SparkSession, location: str = "Palo Alto") -> DataFrame:
    return spark.sql(RATINGS_IN_LOCATION_SQL, args={"location": location})
