"""Column expressions that clean and parse raw values.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer token of a friend list, with nothing around it.
DECIMAL_TOKEN = r"\A[0-9]+\z"
# A star rating: digits with an optional decimal fraction, as '4', '4.0', '4.50'.
STAR_TEXT = r"^[0-9]+(\.[0-9]+)?$"
# Leading or trailing white space.
OUTER_SPACE = r"^\s+|\s+$"
# The end of a well-formed business address: ', ST 12345'.
STATE_ZIP_TAIL = r", ([A-Z]{2}) ([0-9]{5})\z"

# Reasons a review row is rejected, in the order they are tested.
REVIEW_REASONS = ["empty_user", "empty_business", "missing_stars", "bad_stars", "out_of_range"]


def strip_space(col: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(col, OUTER_SPACE, "")


def friend_tokens(friends: Column) -> Column:
    """What stands between the commas of a friend list, unchanged; null gives one empty token.

    A token is a member id if :func:`is_decimal_token` holds and is set aside
    otherwise, so white space beside digits makes it unusable.
    """
    return F.split(F.coalesce(friends, F.lit("")), ",")


def is_decimal_token(token: Column) -> Column:
    return token.rlike(DECIMAL_TOKEN) & token.try_cast("bigint").isNotNull()


def stars_text(stars: Column) -> Column:
    return strip_space(stars)


def review_reason(user_id: Column, business_id: Column, stars: Column) -> Column:
    """The first failing validity test of a review row, or null when valid."""
    text = stars_text(stars)
    value = text.try_cast("double")
    return (
        F.when(user_id.isNull() | (user_id == ""), F.lit("empty_user"))
        .when(business_id.isNull() | (business_id == ""), F.lit("empty_business"))
        .when(stars.isNull() | (text == ""), F.lit("missing_stars"))
        .when(~text.rlike(STAR_TEXT), F.lit("bad_stars"))
        .when((value < 1.0) | (value > 5.0), F.lit("out_of_range"))
    )


def star_value(stars: Column) -> Column:
    """Stars as a number, or null when the text is not a valid rating."""
    text = stars_text(stars)
    value = text.try_cast("double")
    return F.when(text.rlike(STAR_TEXT) & (value >= 1.0) & (value <= 5.0), value)


def category_names(categories: Column) -> Column:
    """Split ``List(a, b)`` into its names on ', ', dropping empty pieces."""
    inner = F.regexp_replace(F.regexp_replace(categories, r"^List\(", ""), r"\)$", "")
    return F.filter(F.split(inner, ", "), lambda c: c != "")


def address_state(full_address: Column) -> Column:
    return F.when(
        full_address.rlike(STATE_ZIP_TAIL), F.regexp_extract(full_address, STATE_ZIP_TAIL, 1)
    )


def address_zipcode(full_address: Column) -> Column:
    return F.when(
        full_address.rlike(STATE_ZIP_TAIL), F.regexp_extract(full_address, STATE_ZIP_TAIL, 2)
    )
