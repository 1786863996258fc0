"""Reference SQL (DuckDB dialect) stating what the graph jobs return.

These are plain-join definitions over the raw ``friend_lists`` and
``profiles`` tables, kept deliberately independent of the Spark plans in
``adjacency``, ``mutual`` and ``metrics`` so the tests can compare the two.
Each constant is one self-contained statement.
"""

# Cleaning shared by every statement: tokens, distinct listed edges,
# confirmed pairs (a < b), confirmed edges in both directions, members.
_CLEAN = """
tokens AS (
  SELECT user_id, unnest(string_split(coalesce(friends, ''), ',')) AS token FROM friend_lists
),
edges AS (
  SELECT DISTINCT user_id, CAST(token AS BIGINT) AS friend_id
  FROM tokens
  WHERE regexp_full_match(token, '[0-9]+')
    AND TRY_CAST(token AS BIGINT) IS NOT NULL
    AND TRY_CAST(token AS BIGINT) <> user_id
),
members AS (SELECT DISTINCT user_id FROM friend_lists),
pairs AS (
  SELECT e.user_id AS user_a, e.friend_id AS user_b
  FROM edges e JOIN edges r ON r.user_id = e.friend_id AND r.friend_id = e.user_id
  WHERE e.user_id < e.friend_id
),
cedges AS (
  SELECT user_a AS user_id, user_b AS friend_id FROM pairs
  UNION ALL
  SELECT user_b AS user_id, user_a AS friend_id FROM pairs
),
mutual AS (
  SELECT p.user_a, p.user_b, count(*) AS mutual_count
  FROM pairs p
  JOIN edges x ON x.user_id = p.user_a
  JOIN edges y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
  GROUP BY p.user_a, p.user_b
),
mutual0 AS (
  SELECT p.user_a, p.user_b, coalesce(m.mutual_count, 0) AS mutual_count
  FROM pairs p LEFT JOIN mutual m USING (user_a, user_b)
),
degs AS (
  SELECT m.user_id, count(c.friend_id) AS degree
  FROM members m LEFT JOIN cedges c USING (user_id)
  GROUP BY m.user_id
),
triangles AS (
  SELECT p1.user_a AS a, p1.user_b AS b, p2.user_b AS c
  FROM pairs p1
  JOIN pairs p2 ON p2.user_a = p1.user_b
  JOIN pairs p3 ON p3.user_a = p1.user_a AND p3.user_b = p2.user_b
),
usable AS (
  SELECT * FROM profiles
  WHERE user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND address IS NOT NULL
)
"""


def _with(body: str) -> str:
    return "WITH " + _CLEAN.strip() + "\n" + body.strip() + "\n"


FRIEND_EDGES = _with("SELECT user_id, friend_id FROM edges")

READ_ADJACENCY = _with(
    """
SELECT m.user_id,
       coalesce(list_sort(list(e.friend_id) FILTER (WHERE e.friend_id IS NOT NULL)),
                CAST([] AS BIGINT[])) AS friends
FROM members m LEFT JOIN edges e USING (user_id)
GROUP BY m.user_id
"""
)

FRIEND_PAIRS = _with("SELECT user_a, user_b FROM pairs")

MUTUAL_FRIEND_COUNTS = _with("SELECT user_a, user_b, mutual_count FROM mutual")

MUTUAL_FRIEND_COUNTS_WITH_ZERO = _with("SELECT user_a, user_b, mutual_count FROM mutual0")

MUTUAL_FRIEND_LISTS = _with(
    """
SELECT p.user_a, p.user_b, list_sort(list(x.friend_id)) AS mutual_friends,
       count(*) AS mutual_count
FROM pairs p
JOIN edges x ON x.user_id = p.user_a
JOIN edges y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
GROUP BY p.user_a, p.user_b
"""
)

TOP_FRIEND_PAIRS = _with(
    """
SELECT row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS rank,
       user_a, user_b, mutual_count
FROM mutual
ORDER BY mutual_count DESC, user_a, user_b
LIMIT 10
"""
)

TOP_FRIEND_PAIR_PROFILES = _with(
    """
SELECT t.user_a, t.user_b, t.mutual_count,
       a.first_name AS first_name_a, a.last_name AS last_name_a, a.address AS address_a,
       b.first_name AS first_name_b, b.last_name AS last_name_b, b.address AS address_b
FROM (SELECT * FROM mutual ORDER BY mutual_count DESC, user_a, user_b LIMIT 10) t
JOIN (SELECT DISTINCT user_id, first_name, last_name, address FROM usable) a
  ON a.user_id = t.user_a
JOIN (SELECT DISTINCT user_id, first_name, last_name, address FROM usable) b
  ON b.user_id = t.user_b
"""
)

FRIEND_PAIR_PROFILES = _with(
    """
SELECT t.user_a, t.user_b, t.mutual_count,
       a.first_name AS first_name_a, a.last_name AS last_name_a,
       b.first_name AS first_name_b, b.last_name AS last_name_b
FROM mutual t
JOIN (SELECT DISTINCT user_id, first_name, last_name FROM usable) a ON a.user_id = t.user_a
JOIN (SELECT DISTINCT user_id, first_name, last_name FROM usable) b ON b.user_id = t.user_b
"""
)

SYMMETRIZED_ADJACENCY = _with(
    """
, sym AS (
  SELECT user_id, friend_id FROM edges
  UNION
  SELECT friend_id AS user_id, user_id AS friend_id FROM edges
), everyone AS (
  SELECT user_id FROM members UNION SELECT user_id FROM sym
)
SELECT v.user_id,
       coalesce(list_sort(list(s.friend_id) FILTER (WHERE s.friend_id IS NOT NULL)),
                CAST([] AS BIGINT[])) AS friends
FROM everyone v LEFT JOIN sym s USING (user_id)
GROUP BY v.user_id
"""
)

ONE_SIDED_FRIENDSHIPS = _with(
    """
SELECT e.user_id, e.friend_id, e.friend_id IN (SELECT user_id FROM members) AS friend_has_line
FROM edges e
WHERE NOT EXISTS (
  SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id
)
"""
)

FRIENDLESS_USERS = _with(
    "SELECT user_id FROM members WHERE user_id NOT IN (SELECT user_id FROM edges)"
)

USERS_WITHOUT_LINE = _with(
    """
SELECT friend_id AS user_id, count(*) AS listed_by
FROM edges
WHERE friend_id NOT IN (SELECT user_id FROM members)
GROUP BY friend_id
"""
)

MULTI_LINE_USERS = _with(
    """
SELECT l.user_id, l.line_count, l.distinct_line_count,
       (SELECT count(*) FROM edges e WHERE e.user_id = l.user_id) AS friend_count
FROM (
  SELECT user_id, count(*) AS line_count,
         count(DISTINCT coalesce(friends, chr(0) || 'null')) AS distinct_line_count
  FROM friend_lists GROUP BY user_id HAVING count(*) >= 2
) l
"""
)

FRIEND_DEGREES = _with(
    """
SELECT m.user_id,
       (SELECT count(*) FROM edges e WHERE e.user_id = m.user_id) AS listed_count,
       d.degree
FROM members m JOIN degs d USING (user_id)
"""
)

DEGREE_DISTRIBUTION = _with(
    "SELECT degree, count(*) AS member_count FROM degs GROUP BY degree"
)

TOP_CONNECTED_USERS = _with(
    """
, names AS (
  SELECT user_id, first_name, last_name,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY first_name NULLS LAST, last_name NULLS LAST) AS r
  FROM profiles
)
SELECT row_number() OVER (ORDER BY d.degree DESC, d.user_id) AS rank,
       d.user_id, d.degree, n.first_name, n.last_name
FROM degs d LEFT JOIN (SELECT * FROM names WHERE r = 1) n USING (user_id)
ORDER BY d.degree DESC, d.user_id
LIMIT 20
"""
)

MUTUAL_COUNT_HISTOGRAM = _with(
    "SELECT mutual_count, count(*) AS pair_count FROM mutual0 GROUP BY mutual_count"
)

FRIEND_PAIRS_MISSING_PROFILES = _with(
    """
, ends AS (SELECT user_a AS user_id FROM pairs UNION ALL SELECT user_b FROM pairs)
SELECT user_id, count(*) AS pair_count
FROM ends
WHERE user_id NOT IN (SELECT user_id FROM usable)
GROUP BY user_id
"""
)

SAME_CITY_FRIEND_PAIRS = _with(
    """
, cities AS (SELECT DISTINCT user_id, city FROM profiles WHERE city IS NOT NULL)
SELECT a.city, count(*) AS pair_count, avg(m.mutual_count) AS avg_mutual
FROM mutual0 m
JOIN cities a ON a.user_id = m.user_a
JOIN cities b ON b.user_id = m.user_b AND b.city = a.city
GROUP BY a.city
"""
)

BEST_FRIEND_PER_USER = _with(
    """
, both_ways AS (
  SELECT user_a AS user_id, user_b AS friend_id, mutual_count FROM mutual
  UNION ALL
  SELECT user_b AS user_id, user_a AS friend_id, mutual_count FROM mutual
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, friend_id) AS r
  FROM both_ways
)
SELECT user_id, friend_id, mutual_count FROM ranked WHERE r = 1
"""
)

JACCARD_FRIEND_SIMILARITY = _with(
    """
, listed AS (SELECT user_id, count(*) AS n FROM edges GROUP BY user_id)
SELECT m.user_a, m.user_b, m.mutual_count,
       la.n + lb.n - m.mutual_count AS union_count,
       m.mutual_count / (la.n + lb.n - m.mutual_count) AS jaccard
FROM mutual0 m
JOIN listed la ON la.user_id = m.user_a
JOIN listed lb ON lb.user_id = m.user_b
"""
)

TRIANGLE_COUNT_TOTAL = _with(
    "SELECT (SELECT count(*) FROM triangles) AS triangles, (SELECT count(*) FROM pairs) AS friendships"
)

TRIANGLES_PER_USER = _with(
    """
, credit AS (SELECT a AS user_id FROM triangles UNION ALL SELECT b FROM triangles
             UNION ALL SELECT c FROM triangles),
  active AS (SELECT DISTINCT user_id FROM cedges)
SELECT v.user_id, count(c.user_id) AS triangles
FROM active v LEFT JOIN credit c USING (user_id)
GROUP BY v.user_id
"""
)

LOCAL_CLUSTERING_COEFFICIENT = _with(
    """
, credit AS (SELECT a AS user_id FROM triangles UNION ALL SELECT b FROM triangles
             UNION ALL SELECT c FROM triangles),
  t AS (SELECT user_id, count(*) AS n FROM credit GROUP BY user_id)
SELECT d.user_id, d.degree, coalesce(t.n, 0) AS triangles,
       CASE WHEN d.degree > 1
            THEN 2.0 * coalesce(t.n, 0) / (d.degree * (d.degree - 1)) END AS coefficient
FROM degs d LEFT JOIN t USING (user_id)
WHERE d.degree >= 1
"""
)

TWO_HOP_REACH = _with(
    """
, reach AS (
  SELECT DISTINCT e1.user_id, e2.friend_id AS other
  FROM cedges e1 JOIN cedges e2 ON e2.user_id = e1.friend_id
  WHERE e2.friend_id <> e1.user_id
    AND NOT EXISTS (SELECT 1 FROM cedges f WHERE f.user_id = e1.user_id
                    AND f.friend_id = e2.friend_id)
), d AS (SELECT user_id, count(*) AS friends FROM cedges GROUP BY user_id)
SELECT d.user_id, d.friends, count(r.other) AS second_degree
FROM d LEFT JOIN reach r USING (user_id)
GROUP BY d.user_id, d.friends
"""
)

FRIEND_RECOMMENDATIONS = _with(
    """
, shared AS (
  SELECT e1.user_id, e2.friend_id AS candidate_id, count(*) AS shared
  FROM cedges e1 JOIN cedges e2 ON e2.user_id = e1.friend_id
  WHERE e2.friend_id <> e1.user_id
    AND NOT EXISTS (SELECT 1 FROM cedges f WHERE f.user_id = e1.user_id
                    AND f.friend_id = e2.friend_id)
  GROUP BY e1.user_id, e2.friend_id
), ranked AS (
  SELECT user_id, candidate_id, shared,
         row_number() OVER (PARTITION BY user_id ORDER BY shared DESC, candidate_id) AS rank
  FROM shared
)
SELECT user_id, rank, candidate_id, shared FROM ranked WHERE rank <= 10
"""
)

READ_PROFILES = """
SELECT DISTINCT * FROM profiles
WHERE user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND address IS NOT NULL
"""

PROFILE_QUARANTINE = """
WITH per AS (
  SELECT user_id,
         bool_or(first_name IS NULL OR last_name IS NULL OR address IS NULL) AS missing_fields,
         count(DISTINCT CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL
                              AND address IS NOT NULL
                             THEN [first_name, last_name, address] END) >= 2 AS conflicting,
         count(*) AS row_count
  FROM profiles WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT * FROM per WHERE missing_fields OR conflicting
"""
