import random

from pyspark.sql import functions as F

from odd_rows import no_documents, odd_documents
from tallyline.llm.line_dedup import remove_repeated_lines


def by_hand(docs, width=3):
    first, marks = {}, {d: set() for d in docs}
    for d in sorted(docs):
        lines = [x.strip(" ") for x in docs[d].split("\n")]
        for i in range(len(lines) - width + 1):
            run = tuple(lines[i : i + width])
            if not any(run):
                continue
            e, j = first.setdefault(run, (d, i))
            if (e, j) != (d, i) and (e != d or i >= j + width):
                marks[d].update(range(i, i + width))
    return {d: "\n".join(x for i, x in enumerate(docs[d].split("\n")) if i not in marks[d]) for d in docs}


def test_equals_plain_search(spark):
    pick = random.Random(5)
    docs = {d: "\n".join(pick.choice(["a", "b", "c ", "", "d"]) for _ in range(pick.randrange(14))) for d in range(120)}
    out = remove_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"))
    assert {r[0]: r[1] for r in out.select("row.doc_id", "cleaned").collect()} == by_hand(docs)


def test_first_occurrence_stays_whole(spark):
    rows = [(2, "x\na\nb\nc\nd\ny"), (1, "a\nb\nc\nd"), (3, "r\nr\nr\nr\nr\nr\nr")]
    out = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r[0]: tuple(r[1:]) for r in out.select("row.doc_id", "cleaned", "n_removed").collect()} == {
        1: ("a\nb\nc\nd", 0), 2: ("x\ny", 4), 3: ("r\nr\nr", 4),
    }


def test_odd_rows(spark):
    out = remove_repeated_lines(odd_documents(spark))
    assert out.count() == 12
    assert out.where(F.col("row.key") == 7).select("cleaned").distinct().count() == 1
    assert out.where(F.col("row.doc_id") == 6).first()["n_removed"] == 5_999  # all but the line that differs
    assert remove_repeated_lines(no_documents(spark)).count() == 0
