import corpus_pipeline
from odd_rows import no_documents, odd_documents
from tallyline.sources.tables import read_table


def test_stages(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    total, good, lines, distinct, clean = counts
    assert total > good == lines > distinct > clean > 0.6 * total
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == clean


def test_odd_rows(spark, sf001):
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd_documents(spark), sf001).count()
        assert stage(spark, no_documents(spark), sf001).count() == 0


def test_unrelated_documents_with_equal_or_no_ids_stay(spark, sf001):
    rows = corpus_pipeline.drop_near_duplicates(spark, odd_documents(spark), sf001).collect()
    assert sorted((r["text"] or "").strip()[:15] for r in rows) == [
        "", "a row without a", "another row wit", "line 0 of a ver", "one two three\nf", "the same id wit", "\u00e9\u4e2d\U0001f600 $1 \\ %s",
    ]
