from pyspark.sql import functions as F

from newsprism.functions import text
from newsprism.functions.tokens import java_split_whitespace


def _one(spark, col_fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col_fn(F.col("v"))).collect()]


def test_clean_text_boilerplate_and_entities(spark):
    out = _one(spark, text.clean_text, ["<p>A&nbsp;B</p> [x] (Ảnh: y) Xem thêm: z"])
    assert out == ["A B"]


def test_clean_text_ordering_cases(spark):
    values = ["&amp;lt;b&amp;gt;", "a\rb", "e\u0301", "Äpfel", None, "x\u200by\ufeff", "Ä'i Æ°a Æ¡b"]
    assert _one(spark, text.clean_text, values) == ["<b>", "ab", "\u00e9", "đpfel", None, "xy", "đi ưa ơb"]


def test_clean_text_without_repair_keeps_german(spark):
    assert _one(spark, lambda c: text.clean_text(c, repair=False), ["Äpfel"]) == ["Äpfel"]


def test_split_sentences(spark):
    out = _one(spark, text.split_sentences, ["Short. This one is long enough! 0123456789?", None])
    assert out == [["This one is long enough"], []]


def test_has_vietnamese_chars(spark):
    # Decomposed "e" + combining acute does not hold a precomposed letter.
    out = _one(spark, text.has_vietnamese_chars, ["Hà Nội", "ĐÀ NẴNG", "Paris", "été", "é", None])
    assert out == [True, True, False, True, False, False]


def test_word_count(spark):
    assert _one(spark, text.word_count, ["a  b\tc", " lead", "", "x"]) == [3, 1, 0, 1]


def test_java_split_whitespace(spark):
    out = _one(spark, java_split_whitespace, ["a b ", " a", "   ", "", None])
    assert out == [["a", "b"], ["", "a"], [], [""], None]


def test_embedding_input(spark):
    df = spark.createDataFrame([("T", "D", "C" * 2500), ("T", "", "C"), ("T", None, "C"), ("T", " ", "C")],
                               "title string, description string, content string")
    out = [r[0] for r in df.select(text.embedding_input()).collect()]
    assert out[0] == "T D " + "C" * 2000
    assert out[1:] == ["T C", "T C", "T   C"]
