from pyspark.sql import functions as F

from revsight.operators import language
from revsight.sources import ReviewTables


def test_stop_word_vote_accuracy(spark, mid_root):
    t = ReviewTables(spark, mid_root)
    det = language.with_language(t.reviews().select("review_id", "text"))
    labelled = det.join(t.review_langs().withColumnRenamed("lang", "truth"), "review_id")
    acc = labelled.agg(F.avg((F.col("lang") == F.col("truth")).cast("double"))).first()[0]
    assert acc >= 0.95


def test_undetermined_and_equal_texts(spark):
    df = spark.createDataFrame([("a", None), ("b", ""), ("c", "12345 !!"),
                                ("d", "the food and the service"), ("e", "the food and the service"),
                                ("f", "le service et la\nnourriture")], "review_id string, text string")
    got = {r["review_id"]: r["lang"] for r in language.with_language(df).collect()}
    assert got["a"] == got["b"] == got["c"] == "und"
    assert got["d"] == got["e"] == "en" and got["f"] == "fr"
    counts = language.language_counts(df).collect()
    assert sum(r["reviews"] for r in counts) == 6


def test_trained_detector_held_out(spark, mid_root):
    t = ReviewTables(spark, mid_root)
    out = language.train_language_detector(t.reviews(), t.review_langs())
    assert out.count() == t.reviews().count()
    held = out.where("held_out").join(t.review_langs().withColumnRenamed("lang", "truth"), "review_id")
    acc = held.agg(F.avg((F.col("lang") == F.col("truth")).cast("double"))).first()[0]
    assert held.count() > 0 and acc >= 0.95


def test_languages_beyond_the_common_five(spark):
    texts = {"pt": "não gostei da comida, mas o serviço foi muito bom para nós", "nl": "het eten was niet goed maar wij zijn met de bediening blij",
             "sv": "maten var inte god men vi är nöjda med det som vi fick", "ru": "еда была не очень, но мы были рады",
             "el": "πολύ καλό φαγητό", "ja": "とても美味しい料理", "zh": "非常好吃", "ko": "정말 맛있어요"}
    df = spark.createDataFrame(list(texts.items()), "truth string, text string")
    assert {r["truth"]: r["lang"] for r in language.with_language(df).collect()} == {c: c for c in texts}
