r"""Reference SQL (DuckDB dialect) stating what the review-site jobs return.

Plain definitions over the raw ``reviews``, ``businesses`` and ``reviewers``
tables, independent of the Spark plans in ``reviews`` and ``quality``; the
tests compare both.  Each constant is one self-contained statement.
"""

_VALID = r"""
trimmed AS (
  SELECT *, regexp_replace(stars, '^\s+|\s+$', '', 'g') AS st FROM reviews
),
checked AS (
  SELECT *,
    CASE WHEN user_id IS NULL OR user_id = '' THEN 'empty_user'
         WHEN business_id IS NULL OR business_id = '' THEN 'empty_business'
         WHEN stars IS NULL OR st = '' THEN 'missing_stars'
         WHEN NOT regexp_full_match(st, '[0-9]+(\.[0-9]+)?') THEN 'bad_stars'
         WHEN TRY_CAST(st AS DOUBLE) < 1 OR TRY_CAST(st AS DOUBLE) > 5 THEN 'out_of_range'
    END AS reason
  FROM trimmed
),
vr AS (
  SELECT review_id, user_id, business_id, TRY_CAST(st AS DOUBLE) AS stars
  FROM checked WHERE reason IS NULL
),
matching AS (
  SELECT DISTINCT business_id FROM businesses WHERE contains(full_address, 'Palo Alto')
),
names AS (SELECT user_id, min(name) AS name FROM reviewers GROUP BY user_id)
"""


def _with(body: str) -> str:
    return "WITH " + _VALID.strip() + "\n" + body.strip() + "\n"


READ_REVIEWS = _with("SELECT review_id, user_id, business_id, stars FROM vr")

REVIEW_QUARANTINE = _with(
    "SELECT review_id, user_id, business_id, stars, reason FROM checked WHERE reason IS NOT NULL"
)

READ_BUSINESSES = "SELECT DISTINCT business_id, full_address, categories FROM businesses"

READ_REVIEWERS = "SELECT DISTINCT user_id, name, url FROM reviewers"

REVIEW_COUNTS_PER_BUSINESS = _with(
    """
SELECT business_id, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count
FROM vr GROUP BY business_id
"""
)

BUSINESS_REVIEW_STATS = _with(
    """
SELECT business_id, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       avg(stars) AS avg_stars, min(stars) AS min_stars, max(stars) AS max_stars
FROM vr GROUP BY business_id
"""
)

BUSINESS_STAR_HISTOGRAM = _with(
    "SELECT business_id, stars, count(*) AS review_count FROM vr GROUP BY business_id, stars"
)

TOP_REVIEWED_BUSINESSES = _with(
    """
SELECT b.business_id, b.full_address, b.categories, n.number_rated
FROM (SELECT business_id, count(*) AS number_rated FROM vr GROUP BY business_id) n
JOIN (SELECT DISTINCT business_id, full_address, categories FROM businesses) b USING (business_id)
ORDER BY n.number_rated DESC, b.business_id NULLS FIRST, b.full_address NULLS FIRST,
         b.categories NULLS FIRST
LIMIT 10
"""
)

TOP_BUSINESSES_BY_REVIEWERS = _with(
    """
SELECT b.business_id, b.full_address, b.categories, n.number_rated
FROM (SELECT business_id, count(DISTINCT user_id) AS number_rated FROM vr GROUP BY business_id) n
JOIN (SELECT DISTINCT business_id, full_address, categories FROM businesses) b USING (business_id)
ORDER BY n.number_rated DESC, b.business_id NULLS FIRST, b.full_address NULLS FIRST,
         b.categories NULLS FIRST
LIMIT 10
"""
)

TOP_RATED_BUSINESSES = _with(
    """
, stats AS (
  SELECT business_id, avg(stars) AS avg_stars, count(*) AS review_count
  FROM vr WHERE business_id IN (SELECT business_id FROM businesses)
  GROUP BY business_id HAVING count(*) >= 20
)
SELECT row_number() OVER (ORDER BY avg_stars DESC, review_count DESC, business_id) AS rank,
       business_id, avg_stars, review_count
FROM stats
ORDER BY avg_stars DESC, review_count DESC, business_id
LIMIT 10
"""
)

CATEGORY_REVIEW_COUNTS = _with(
    """
, cats AS (
  SELECT DISTINCT business_id, c AS category FROM (
    SELECT business_id,
           unnest(string_split(regexp_replace(regexp_replace(categories, '^List\\(', ''),
                                              '\\)$', ''), ', ')) AS c
    FROM businesses WHERE categories IS NOT NULL)
  WHERE c <> ''
), per AS (SELECT business_id, count(*) AS n, sum(stars) AS s FROM vr GROUP BY business_id)
SELECT c.category, count(*) AS business_count, coalesce(sum(p.n), 0) AS review_count,
       sum(p.s) / sum(p.n) AS avg_stars
FROM cats c LEFT JOIN per p USING (business_id)
GROUP BY c.category
"""
)

RATING_DISTRIBUTION_IN_LOCATION = _with(
    """
SELECT stars, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count
FROM vr WHERE business_id IN (SELECT business_id FROM matching)
GROUP BY stars
"""
)

REVIEW_COUNTS_BY_ZIP = _with(
    """
, places AS (
  SELECT DISTINCT business_id,
         regexp_extract(full_address, ', ([A-Z]{2}) ([0-9]{5})$', 1) AS state,
         regexp_extract(full_address, ', ([A-Z]{2}) ([0-9]{5})$', 2) AS zipcode
  FROM businesses WHERE regexp_matches(full_address, ', [A-Z]{2} [0-9]{5}$')
), per AS (SELECT business_id, count(*) AS n FROM vr GROUP BY business_id)
SELECT state, zipcode, count(*) AS business_count, coalesce(sum(p.n), 0) AS review_count
FROM places LEFT JOIN per p USING (business_id)
GROUP BY state, zipcode
"""
)

REVIEWER_ACTIVITY = _with(
    """
SELECT user_id, count(*) AS review_count, count(DISTINCT business_id) AS business_count,
       avg(stars) AS avg_stars, user_id IN (SELECT user_id FROM reviewers) AS known
FROM vr GROUP BY user_id
"""
)

TOP_REVIEWERS = _with(
    """
, c AS (SELECT user_id, count(*) AS review_count FROM vr GROUP BY user_id)
SELECT row_number() OVER (ORDER BY c.review_count DESC, c.user_id) AS rank,
       c.user_id, n.name, c.review_count
FROM c LEFT JOIN names n USING (user_id)
ORDER BY c.review_count DESC, c.user_id
LIMIT 10
"""
)

TOP_BUSINESSES_IN_LOCATION = _with(
    """
SELECT b.business_id, b.full_address, b.categories, n.number_rated
FROM (SELECT business_id, count(*) AS number_rated FROM vr GROUP BY business_id) n
JOIN (SELECT DISTINCT business_id, full_address, categories FROM businesses
      WHERE contains(full_address, 'Palo Alto')) b USING (business_id)
ORDER BY n.number_rated DESC, b.business_id NULLS FIRST, b.full_address NULLS FIRST,
         b.categories NULLS FIRST
LIMIT 10
"""
)

RATINGS_IN_LOCATION = _with(
    """
SELECT user_id, stars FROM (
  SELECT DISTINCT user_id, stars, business_id FROM vr
  WHERE business_id IN (SELECT business_id FROM matching))
"""
)

RATINGS_IN_LOCATION_WITH_NAMES = _with(
    """
SELECT r.user_id, r.business_id, r.stars, n.name
FROM (SELECT DISTINCT user_id, business_id, stars FROM vr
      WHERE business_id IN (SELECT business_id FROM matching)) r
LEFT JOIN names n USING (user_id)
"""
)

BUSINESSES_IN_LOCATION = """
SELECT DISTINCT business_id, full_address, categories FROM businesses
WHERE contains(full_address, 'Palo Alto')
"""

DUPLICATE_REVIEWS = """
SELECT review_id, count(*) AS row_count,
       count(DISTINCT [user_id, business_id, stars]) AS distinct_rows,
       count(DISTINCT [user_id, business_id, stars]) > 1 AS conflicting
FROM reviews GROUP BY review_id HAVING count(*) >= 2
"""

ORPHAN_REVIEWS = _with(
    """
SELECT business_id, count(*) AS review_count FROM vr
WHERE business_id NOT IN (SELECT business_id FROM businesses)
GROUP BY business_id
"""
)

UNKNOWN_REVIEWER_REVIEWS = _with(
    """
SELECT user_id, count(*) AS review_count FROM vr
WHERE user_id NOT IN (SELECT user_id FROM reviewers)
GROUP BY user_id
"""
)

CONFLICTING_BUSINESS_ROWS = """
WITH rows AS (SELECT DISTINCT business_id, full_address, categories FROM businesses),
     v AS (SELECT business_id, count(*) AS variant_count FROM rows GROUP BY business_id)
SELECT r.business_id, r.full_address, r.categories, v.variant_count
FROM rows r JOIN v USING (business_id) WHERE v.variant_count >= 2
"""

UNREVIEWED_BUSINESSES = _with(
    """
SELECT DISTINCT business_id FROM businesses
WHERE business_id NOT IN (SELECT business_id FROM vr)
"""
)

DISTINCT_BUSINESSES = """
SELECT business_id, count(*) AS row_count,
       count(DISTINCT [full_address, categories]) AS variant_count
FROM businesses GROUP BY business_id
"""

REVIEWER_MEAN_DEVIATION = _with(
    """
, means AS (SELECT business_id, avg(stars) AS mean FROM vr GROUP BY business_id)
SELECT v.user_id, count(*) AS review_count, avg(v.stars - m.mean) AS mean_deviation
FROM vr v JOIN means m USING (business_id)
GROUP BY v.user_id
"""
)

REPEAT_REVIEWS_SAME_BUSINESS = _with(
    """
SELECT user_id, business_id, count(DISTINCT review_id) AS review_count,
       count(DISTINCT stars) AS distinct_stars
FROM vr GROUP BY user_id, business_id HAVING count(DISTINCT review_id) >= 2
"""
)

REVIEW_DATA_QUALITY_SUMMARY = _with(
    """
SELECT 'total' AS "check", count(*) AS row_count FROM reviews
UNION ALL SELECT 'empty_user', count(*) FROM checked WHERE reason = 'empty_user'
UNION ALL SELECT 'empty_business', count(*) FROM checked WHERE reason = 'empty_business'
UNION ALL SELECT 'missing_stars', count(*) FROM checked WHERE reason = 'missing_stars'
UNION ALL SELECT 'bad_stars', count(*) FROM checked WHERE reason = 'bad_stars'
UNION ALL SELECT 'out_of_range', count(*) FROM checked WHERE reason = 'out_of_range'
UNION ALL SELECT 'valid', count(*) FROM checked WHERE reason IS NULL
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM reviews)
                                 - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews))
UNION ALL SELECT 'conflicting_review_id', count(*) FROM (
  SELECT review_id FROM (SELECT DISTINCT * FROM reviews) GROUP BY review_id HAVING count(*) >= 2)
UNION ALL SELECT 'unknown_business', count(*) FROM vr
  WHERE business_id NOT IN (SELECT business_id FROM businesses)
UNION ALL SELECT 'unknown_reviewer', count(*) FROM vr
  WHERE user_id NOT IN (SELECT user_id FROM reviewers)
"""
)

BUSINESS_CO_REVIEW_PAIRS = _with(
    """
, rated AS (SELECT DISTINCT user_id, business_id FROM vr),
  pairs AS (
  SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS shared_reviewers
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.business_id < b.business_id
  GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY shared_reviewers DESC, business_a, business_b) AS rank,
       business_a, business_b, shared_reviewers
FROM pairs
ORDER BY shared_reviewers DESC, business_a, business_b
LIMIT 100
"""
)

BUSINESS_RECOMMENDATIONS = _with(
    """
, rated AS (SELECT user_id, business_id, max(stars) >= 4 AS liked FROM vr GROUP BY 1, 2),
  likes AS (SELECT user_id, business_id FROM rated WHERE liked),
  fans AS (SELECT business_id, count(*) AS n FROM likes GROUP BY 1),
  shared AS (
  SELECT a.business_id AS liked_id, b.business_id, count(*) AS n
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.business_id <> b.business_id
  GROUP BY 1, 2
), similar_ids AS (
  SELECT s.liked_id, s.business_id, s.n / (a.n + b.n - s.n) AS score
  FROM shared s JOIN fans a ON a.business_id = s.liked_id JOIN fans b ON b.business_id = s.business_id
), candidates AS (
  SELECT l.user_id, s.business_id, s.score, s.liked_id,
         row_number() OVER (PARTITION BY l.user_id, s.business_id ORDER BY s.score DESC, s.liked_id) AS place
  FROM likes l JOIN similar_ids s ON s.liked_id = l.business_id
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = l.user_id AND r.business_id = s.business_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id) AS rank
  FROM candidates WHERE place = 1
)
SELECT user_id, rank, business_id, score, liked_id AS because_business_id FROM ranked WHERE rank <= 10
"""
)

RATINGS_BY_PLACE_AND_CATEGORY = _with(r"""
, per AS (SELECT business_id, count(*) AS n, sum(stars) AS s FROM vr GROUP BY 1),
areas AS (
  SELECT business_id, regexp_extract(full_address, ', ([A-Z]{2}) [0-9]{5}$', 1) AS state, right(full_address, 5) AS zipcode
  FROM businesses WHERE regexp_matches(full_address, ', [A-Z]{2} [0-9]{5}$')
),
places AS (
  SELECT business_id, state, zipcode FROM areas UNION SELECT business_id, state, NULL FROM areas
  UNION SELECT business_id, NULL, zipcode FROM areas UNION SELECT business_id, NULL, NULL FROM businesses
),
pieces AS (
  SELECT business_id, unnest(string_split(regexp_replace(regexp_replace(categories, '^List\(', ''), '\)$', ''), ', ')) AS category
  FROM businesses
),
kinds AS (
  SELECT business_id, category FROM pieces WHERE category <> '' UNION SELECT business_id, NULL FROM businesses
)
SELECT state, zipcode, category, count(*) AS business_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS review_count,
       sum(s) / sum(n) AS average_stars
FROM places JOIN kinds USING (business_id) LEFT JOIN per USING (business_id)
GROUP BY state, zipcode, category
""")

SIMILAR_BUSINESS_ADDRESSES = """
WITH addresses AS (
  SELECT DISTINCT business_id, full_address, lower(replace(full_address, ' ', '')) AS text FROM businesses
),
cut AS (
  SELECT business_id, full_address,
         list_distinct([substring(text, i, 3) for i in range(1, length(text) - 1)]) AS runs
  FROM addresses WHERE length(text) >= 3
),
compared AS (
  SELECT a.business_id AS business_a, b.business_id AS business_b, a.full_address AS address_a, b.full_address AS address_b,
         len(list_intersect(a.runs, b.runs)) AS common, len(a.runs) + len(b.runs) AS sizes
  FROM cut a JOIN cut b ON a.business_id < b.business_id
),
alike AS (SELECT *, common / (sizes - common) AS similarity FROM compared WHERE common / (sizes - common) >= 0.7)
SELECT business_a, business_b, similarity, address_a, address_b FROM alike
QUALIFY row_number() OVER (PARTITION BY business_a, business_b ORDER BY similarity DESC, address_a, address_b) = 1
"""

BUSINESS_RATING_TURNS = """
WITH last AS (
  SELECT review_id, min(changed_at) AS posted, max_by(business_id, (changed_at, change_id)) AS business_id,
         arg_max_null(stars, (changed_at, change_id)) AS stars
  FROM review_log GROUP BY review_id
),
counted AS (SELECT * FROM last WHERE stars IS NOT NULL),
sides AS (
  SELECT m.business_id, m.posted, count(*) FILTER (r.posted < m.posted) AS n0, count(*) FILTER (r.posted >= m.posted) AS n1,
         avg(r.stars) FILTER (r.posted < m.posted) AS a0, avg(r.stars) FILTER (r.posted >= m.posted) AS a1,
         coalesce(var_pop(r.stars) FILTER (r.posted < m.posted), 0) AS v0, var_pop(r.stars) FILTER (r.posted >= m.posted) AS v1
  FROM (SELECT DISTINCT business_id, posted FROM counted) m JOIN counted r USING (business_id)
  GROUP BY m.business_id, m.posted
)
SELECT business_id, posted AS turned_at, n0 AS reviews_before, a0 AS average_before, n1 AS reviews_after, a1 AS average_after
FROM sides WHERE n0 >= 10 AND n1 >= 10
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY round(n0 * v0 + n1 * v1, 7), posted) = 1
"""

REVIEW_RING_EVIDENCE = """
WITH RECURSIVE ratings AS (SELECT DISTINCT user_id, business_id, stars, changed_at AS at FROM review_log WHERE stars IS NOT NULL),
closest AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, business_id, stars, a.at AS at_a, b.at AS at_b,
         abs(epoch_us(a.at) - epoch_us(b.at)) AS apart
  FROM ratings a JOIN ratings b USING (business_id, stars)
  WHERE a.user_id < b.user_id AND abs(epoch_us(a.at) - epoch_us(b.at)) <= 604800000000
  QUALIFY row_number() OVER (PARTITION BY a.user_id, b.user_id, business_id, stars ORDER BY apart, a.at, b.at) = 1
),
agreed AS (
  SELECT * FROM closest
  QUALIFY min(business_id) OVER (PARTITION BY user_a, user_b) <> max(business_id) OVER (PARTITION BY user_a, user_b)
),
partners AS (SELECT user_a AS member, user_b AS other FROM agreed UNION SELECT user_b, user_a FROM agreed),
reached AS (
  SELECT member, member AS other FROM partners UNION
  SELECT r.member, p.other FROM reached r JOIN partners p ON r.other = p.member
),
rings AS (SELECT member AS user_a, min(other) AS ring_id FROM reached GROUP BY member)
SELECT ring_id, user_a, user_b, business_id, stars, at_a, at_b, apart / 1000000 AS seconds_apart
FROM agreed JOIN rings USING (user_a)
"""
