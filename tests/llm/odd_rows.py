"""Made-up rows that every operator must take: nulls, empty and long texts, repeated rows."""

from pyspark.sql import DataFrame, SparkSession

LONG = "\n".join(f"line {i} of a very long text with words {i * 7} and {i * 13}" for i in range(6_000))
ROWS = [
    (1, "one two three\nfour five six\nseven eight nine\nten", "a", 7, 0.5),
    (1, "one two three\nfour five six\nseven eight nine\nten", "a", 7, 0.5),
    (1, "the same id with another text", None, None, None),
    (None, "a row without an id", "b", 1, 0.1),
    (None, "another row without an id", "b", 1, 0.1),
    (None, None, None, None, None),
    (2, None, "c", 2, 0.2),
    (3, "", "c", 2, 0.2),
    (4, " \n\t\n \n ", "c", 2, 0.2),
    (5, LONG, "d", 3, 0.3),
    (6, "x" + LONG, "d", 3, 0.3),
    (7, "\u00e9\u4e2d\U0001f600 $1 \\ %s", "d", 3, 0.3),
]
# the last columns have names that operators give to their own results
SCHEMA = "doc_id bigint, text string, source string, key bigint, score double"


def odd_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ROWS, SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
