"""Hand-sized inputs with answers worked out by hand.

The member ids, names, businesses and reviews below are made up for the
tests.
"""

from __future__ import annotations

from collections import Counter

from circlekit.operators import adjacency, mutual, profiles, quality, reviews
from circlekit.sources import schemas

# Three members sharing friends; 3, 5 and 6 have no line of their own.
G0 = [(1, "2,3,4,5"), (2, "1,3,6,5"), (4, "1,3,6,5")]
# A well-formed graph; member 4's list started with an extra tab in its text form.
G1 = [(1, "2,3,4"), (2, "1,3,4"), (3, "1,2"), (4, "1,2,9"), (9, "4,10"), (10, "9")]
# A dirty graph: empty and null lists, one-sided listings, a self-loop,
# a repeated id and a trailing comma.
G2 = [(5, ""), (6, "7,8"), (7, None), (11, "11,12,12,"), (12, "11")]


def lines(spark, rows):
    return spark.createDataFrame(rows, schemas.FRIEND_LISTS)


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_readme_example_pairs_and_counts(spark):
    counts = mutual.mutual_friend_counts(lines(spark, G0))
    assert as_set(counts, "user_a", "user_b", "mutual_count") == {(1, 2, 2), (1, 4, 2)}
    lists = mutual.mutual_friend_lists(lines(spark, G0))
    assert as_set(lists, "user_a", "user_b") == {(1, 2), (1, 4)}
    assert all(list(r.mutual_friends) == [3, 5] for r in lists.collect())


def test_well_formed_graph(spark):
    g = lines(spark, G1)
    got = as_set(mutual.mutual_friend_counts(g), "user_a", "user_b", "mutual_count")
    assert got == {(1, 2, 2), (1, 3, 1), (1, 4, 1), (2, 3, 1), (2, 4, 1)}
    with_zero = as_set(
        mutual.mutual_friend_counts(g, include_zero=True), "user_a", "user_b", "mutual_count"
    )
    # Pairs compare as integers, so (9, 10) and not ("10", "9").
    assert with_zero == got | {(4, 9, 0), (9, 10, 0)}


def test_dirty_graph(spark):
    g = lines(spark, G2)
    assert as_set(adjacency.friendless_users(g), "user_id") == {(5,), (7,)}
    assert as_set(adjacency.friend_pairs(g), "user_a", "user_b") == {(11, 12)}
    assert mutual.mutual_friend_counts(g).count() == 0
    assert as_set(mutual.mutual_friend_counts(g, True), "user_a", "user_b", "mutual_count") == {
        (11, 12, 0)
    }
    one_sided = as_set(adjacency.one_sided_friendships(g), "user_id", "friend_id", "friend_has_line")
    assert one_sided == {(6, 7, True), (6, 8, False)}
    assert as_set(adjacency.users_without_line(g), "user_id", "listed_by") == {(8, 1)}
    adj = {r.user_id: list(r.friends) for r in adjacency.read_adjacency(g).collect()}
    assert adj == {5: [], 6: [7, 8], 7: [], 11: [12], 12: [11]}


def test_lines_split_and_repeated_change_nothing(spark):
    split = [(1, "2"), (1, "3,4"), (1, "3,4"), (2, "1,3"), (3, "1,2"), (4, "1")]
    whole = [(1, "2,3,4"), (2, "1,3"), (3, "1,2"), (4, "1")]
    a = as_set(mutual.mutual_friend_counts(lines(spark, split)), "user_a", "user_b", "mutual_count")
    b = as_set(mutual.mutual_friend_counts(lines(spark, whole)), "user_a", "user_b", "mutual_count")
    assert a == b == {(1, 2, 1), (1, 3, 1), (2, 3, 1)}
    multi = as_set(
        adjacency.multi_line_users(lines(spark, split)),
        "user_id", "line_count", "distinct_line_count", "friend_count",
    )
    assert multi == {(1, 3, 2, 3)}


def test_bad_tokens_are_set_aside(spark):
    g = lines(spark, [(1, "2,x9,3"), (2, "1, 3 ,3\r,3\n,"), (3, "1,2,99999999999999999999"), (4, None)])
    assert as_set(adjacency.rejected_tokens(g), "user_id", "token") == {
        (1, "x9"), (2, " 3 "), (2, "3\r"), (2, "3\n"), (3, "99999999999999999999")
    }
    # No job takes for an id what the list of unusable tokens has.
    assert as_set(adjacency.friend_edges(g), "user_id", "friend_id") == {
        (1, 2), (1, 3), (2, 1), (3, 1), (3, 2)
    }
    assert {r.user_id: r.friends for r in adjacency.read_adjacency(g).collect()} == {1: [2, 3], 2: [1], 3: [1, 2], 4: []}


# Profiles of G1's members 1-3; member 4 has none.
N1 = [
    (1, "Ada", "Ames", "1 First Street", "Springfield", "Ohio", "01001", "US", "ada1", "1/2/1990"),
    (2, "Ben", "Boyd", "2 Second Street", "Springfield", "Ohio", "01002", "US", "ben2", "3/4/1991"),
    (3, "Cal", "Cole", "3 Third Street", "Springfield", "Ohio", "01003", "US", "cal3", "5/6/1992"),
]


def test_top_pairs_lose_a_pair_without_profile(spark):
    g = lines(spark, G1)
    p = spark.createDataFrame(N1, schemas.PROFILES)
    top = mutual.top_friend_pair_profiles(g, p, k=3).collect()
    assert [(r.first_name_a, r.first_name_b, r.mutual_count) for r in top] == [
        ("Ada", "Ben", 2),
        ("Ada", "Cal", 1),
    ]
    ranked = mutual.top_friend_pairs(g, k=3).collect()
    assert [(r.rank, r.user_a, r.user_b) for r in ranked] == [(1, 1, 2), (2, 1, 3), (3, 1, 4)]
    assert {r.zipcode for r in profiles.read_profiles(p).collect()} == {"01001", "01002", "01003"}


# A small directory with a repeated row, quotes, brackets and case variants.
B1 = [
    ("b1", "1 Elm StPalo Alto, CA 94301", "List(Food, Bakeries)"),
    ("b1", "1 Elm StPalo Alto, CA 94301", "List(Food, Bakeries)"),
    ("b2", '"Annex" 2 Oak AveBerkeley, CA 94704', "List(American (New), Restaurants)"),
    ("b3", "3 Palo Alto AveMountain View, CA 94041", "List()"),
    ("b4", "4 Pine St [rear]palo alto, CA 94301", "List(Food)"),
    ("b5", "5 Ash StPalo Alto, CA 94304", "List(Food)"),
]
R1 = [
    ("r1", "u1", "b1", "4.0"), ("r2", "u1", "b1", "4.0"), ("r3", "u1", "b1", "5.0"),
    ("r4", "u2", "b2", "3.0"), ("r5", "u3", "b2", "2.0"), ("r6", "u1", "b3", "4.0"),
    ("r7", "u2", "b4", "1.0"), ("r8", "u1", "b9", "5.0"), ("r9", "u2", "b9", "5.0"),
    ("r10", "u3", "b9", "5.0"), ("r11", "u4", "b9", "5.0"),
    # Malformed rows: no business, and stars spelled out.
    ("r12", "u1", None, None), ("r13", "u1", "b1", "five"),
]


def _site(spark):
    return (
        spark.createDataFrame(R1, schemas.REVIEWS),
        spark.createDataFrame(B1, schemas.BUSINESSES),
    )


def test_top_reviewed_businesses(spark):
    r, b = _site(spark)
    top = reviews.top_reviewed_businesses(r, b, k=10).collect()
    assert [(x.business_id, x.number_rated) for x in top] == [
        ("b1", 3), ("b2", 2), ("b3", 1), ("b4", 1)
    ]
    assert [x.business_id for x in reviews.top_reviewed_businesses(r, b, k=1).collect()] == ["b1"]
    users = reviews.top_reviewed_businesses(r, b, k=10, count="users").collect()
    assert [(x.business_id, x.number_rated) for x in users] == [
        ("b2", 2), ("b1", 1), ("b3", 1), ("b4", 1)
    ]
    assert top[1].full_address.startswith('"Annex"')


def test_ratings_in_location(spark):
    r, b = _site(spark)
    got = Counter(tuple(x) for x in reviews.ratings_in_location(r, b, "Palo Alto").collect())
    assert got == Counter({("u1", 4.0): 2, ("u1", 5.0): 1})


def test_review_quarantine_reasons(spark):
    r, _ = _site(spark)
    bad = as_set(reviews.review_quarantine(r), "review_id", "reason")
    assert bad == {("r12", "empty_business"), ("r13", "bad_stars")}
    odd = spark.createDataFrame(
        [("a", "", "b", "4"), ("b", "u", "b", " "), ("c", "u", "b", "4.0.0"),
         ("d", "u", "b", "6.0"), ("e", "u", "b", " 4"), ("f", "u", "b", "NaN"),
         ("g", "u", "b", "0.0"), ("h", "u", "b", "4.50")],
        schemas.REVIEWS,
    )
    reasons = dict(as_set(reviews.review_quarantine(odd), "review_id", "reason"))
    assert reasons == {
        "a": "empty_user", "b": "missing_stars", "c": "bad_stars", "d": "out_of_range",
        "f": "bad_stars", "g": "out_of_range",
    }
    valid = dict(as_set(reviews.valid_reviews(odd), "review_id", "stars"))
    assert valid == {"e": 4.0, "h": 4.5}


def test_directory_reports(spark):
    r, b = _site(spark)
    assert as_set(quality.orphan_reviews(r, b), "business_id", "review_count") == {("b9", 4)}
    assert as_set(quality.unreviewed_businesses(r, b), "business_id") == {("b5",)}
    rows = reviews.businesses_in_location(b, "Palo Alto")
    assert as_set(rows, "business_id") == {("b1",), ("b3",), ("b5",)}
    cats = {x.category: (x.business_count, x.review_count) for x in
            reviews.category_review_counts(r, b).collect()}
    assert cats["Food"] == (3, 4) and "List()" not in cats and "" not in cats


def test_mutual_friends_with_and_without_popular_members(spark, monkeypatch):
    """Pairs of popular members and of others, of a made-up graph, count alike."""
    friends = {u: {v for v in range(40) if v != u and (u * v % 7 < 3 or 0 in (u, v))} for u in range(40)}
    lines = spark.createDataFrame([(u, ",".join(map(str, f))) for u, f in friends.items()], "user_id long, friends string")
    expected = {(a, b): sorted(friends[a] & friends[b]) for a in friends for b in friends[a] if a < b}
    expected = {pair: shared for pair, shared in expected.items() if shared}
    for popular in (5_000, 20, 0):
        monkeypatch.setattr(mutual, "POPULAR", popular)
        lists = mutual.mutual_friend_lists(lines).collect()
        assert {(r.user_a, r.user_b): r.mutual_friends for r in lists} == expected and len(lists) == len(expected)
        counts = mutual.mutual_friend_counts(lines).collect()
        assert {(r.user_a, r.user_b): r.mutual_count for r in counts} == {p: len(s) for p, s in expected.items()}
        assert len(counts) == len(expected)
