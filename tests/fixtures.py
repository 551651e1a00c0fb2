"""Small hand-built inputs with known answers."""

from revsight.sources.schemas import REVIEWS, USERS


def review_row(review_id, user_id, stars, useful, text, date="2019-01-01 10:00:00"):
    return (review_id, user_id, "b1", stars, useful, 0, 0, text, date)


def user_row(user_id, since, review_count, average_stars, fans=1, counter=1):
    values = {"user_id": user_id, "name": "n", "review_count": review_count,
              "yelping_since": since, "useful": counter, "funny": counter, "cool": counter,
              "elite": "", "friends": "None", "fans": fans, "average_stars": average_stars}
    return tuple(values.get(f.name, counter) for f in USERS.fields)


def small_case(spark):
    """Six reviews by three known authors and one unknown author."""
    users = spark.createDataFrame([
        user_row("u1", "2013-05-06 07:08:09", 10, 4.5),
        user_row("u2", "2018-01-01 00:00:00", 3, 2.0),
        user_row("u3", None, None, 3.0),
    ], USERS)
    reviews = spark.createDataFrame([
        review_row("r1", "u1", 5.0, 0, "Good food"),
        review_row("r2", "u1", 4.0, 1, "good  good "),
        review_row("r3", "u2", 3.0, 2, "Bad\nfood"),
        review_row("r4", "u3", None, 4, "food, good!"),
        review_row("r5", "u9", 1.0, 5, ""),
        review_row("r6", "u2", 4.9, 100, "good"),
    ], REVIEWS)
    return reviews, users
