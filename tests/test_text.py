from pyspark.sql import functions as F

from threadlens.functions.text import STOP_WORDS, strip_tags, tokenize


def one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("x")).first()["x"]


def test_tokens_split_on_digits_apostrophes_and_accents(spark):
    assert one(spark, tokenize, "Don't S3 k8s café ETL") == ["don", "caf", "etl"]


def test_tags_are_deleted_across_lines(spark):
    assert one(spark, strip_tags, "a < b\nc > d") == "a  d"


def test_tag_deletion_joins_words(spark):
    assert one(spark, tokenize, "<p>air<b>flow</b></p>") == ["airflow"]


def test_full_unicode_lower_case(spark):
    # The dotted capital I lower-cases to "i" plus a combining dot, which ends a token.
    assert one(spark, tokenize, "İnsert KELVIN") == ["nsert", "kelvin"]


def test_stop_list_has_85_distinct_entries():
    assert len(STOP_WORDS) == 85
    assert len(set(STOP_WORDS)) == 85
