from pyspark.sql import functions as F

from tallyline.llm.common import keyed
from tallyline.llm.exact_dedup import equal_texts


def test_texts_with_equal_short_hashes_stay_apart(spark):
    """Rows without an id whose texts differ, but not in their 32-bit hashes."""
    docs = spark.createDataFrame([(None, "text 213859"), (None, "text 265270")], "doc_id bigint, text string")
    assert docs.select(F.hash("text")).distinct().count() == 1
    assert keyed(docs).select("key").distinct().count() == 2
    assert [r["group_size"] for r in equal_texts(docs).collect()] == [1, 1]
