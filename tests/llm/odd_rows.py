"""Made-up documents with the odd cases that every operator has to take."""

from pyspark.sql import DataFrame, SparkSession

LONG = "one two three four five six seven " * 3000
TEXTS = [None, "", "   \n\t", "word", "a b", "The same text stands here twice.", "The same text stands here twice.", LONG, "!!! ??? 12", "\u00e9\u00df \u65e5\u672c\u8a9e"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, place long, keys string"


def odd_documents(spark: SparkSession, texts: list[str | None] = TEXTS) -> DataFrame:
    """Nulls in every column, empty, repeated and long texts, and columns named like the operators' own."""
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "s", None if t is None else len(t), 0.5, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
