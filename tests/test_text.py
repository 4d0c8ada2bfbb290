"""Text cleaning, tokenising and folding on hand-made posts."""

import pytest
from pyspark.sql import functions as F

from postgrain.functions import stopwords
from postgrain.functions import text as X

CLEAN_CASES = [
    ("RT @Bob: Loving the #Cats show!! https://t.co/Ab3x", "loving show"),
    ("Más café &amp; té, ¿sí?", "mas cafe amp si"),
    (".@Bob (#Cats) rock", "@ bob # cats rock"),
    ("I'm gonna win 2day", "gon na win"),
    ("It’s “great”", "great"),
    ("would could cannot", "would could"),
    ("Straße big_cat big", "strasse big cat big"),
    ("@a #b 123", ""),
    (None, ""),
    ("soft­hyphen zero​width", "soft hyphen zero width"),
    ("tab\tnbsp line\nend", "tab nbsp line end"),
    ("wanna lemme gimme gotta", "wan na lem gim got ta"),
    ("cats 😾 ✨ more…", "cats more..."),
]


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr(F.col("t")).alias("x")).first()["x"]


@pytest.mark.parametrize("text,expected", CLEAN_CASES)
def test_clean_text(spark, text, expected):
    assert _one(spark, X.clean_text, text) == expected


def test_tokenize_keeps_case_folded_and_symbols(spark):
    assert _one(spark, X.tokenize_text, ".@Bob it’s x-ray") == ["@", "bob", "it", "’", "s", "x", "ray"]


def test_fold_ascii(spark):
    assert _one(spark, X.fold_ascii, "Ærøskøbing Straße naïve ĳ façade “q”") == 'AEroskobing Strasse naive ij facade "q"'


def test_stop_lists():
    assert len(stopwords.ENGLISH_STOP_WORDS) == 153
    assert len(set(stopwords.ENGLISH_STOP_WORDS)) == 153
    spanish = stopwords.spanish_stop_words()
    assert len(spanish) == 313 and "más" in spanish and "de" in spanish
    assert "would" not in stopwords.ENGLISH_STOP_WORDS and "wouldn" in stopwords.ENGLISH_STOP_WORDS


def test_spanish_stop_words_are_sparks_own(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert set(stopwords.spanish_stop_words()) == set(StopWordsRemover.loadDefaultStopWords("spanish"))


def test_word_runs_and_bigrams(spark):
    df = spark.createDataFrame([("Red red-hen ß_x a ÉCOLE",), ("",), (None,)], "t string")
    out = df.select(X.unigrams_and_bigrams(X.word_runs("t")).alias("x")).collect()
    assert out[0]["x"] == ["red", "red", "hen", "ß_x", "école", "red red", "red hen", "hen ß_x", "ß_x école"]
    assert out[1]["x"] == [] and out[2]["x"] == []


def test_cleaning_reads_each_text_once(spark):
    posts = spark.createDataFrame([("a",)], "t string")
    plan = posts.select(X.clean_text("t").alias("clean"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lower(") == 1


def test_every_folded_character(spark):
    """Characters are looked up in the table at their code point; all others stay."""
    characters = [chr(cp) for cp in (*range(0x21, 0x3000), 0x65E5, *range(0xFA00, 0xFFFF))]
    df = spark.createDataFrame([(c,) for c in characters], "c string").select("c", X.fold_ascii("c").alias("folded"))
    folded = dict(df.collect())
    assert folded["é"] == "e" and folded["Щ"] == "Shch" and folded["ψ"] == "ps" and folded["ﬃ"] == "ffi" and folded["Ａ"] == "A"
    assert folded["日"] == "日" and folded["ا"] == "ا" and folded["✨"] == "" and folded["ъ"] == ""
    assert all(folded[chr(cp)] == chr(cp) for cp in range(0x21, 0x7F))
