import re
from collections import Counter

import numpy as np

from odd_rows import no_documents, odd_documents
from tallyline.llm.line_rules import clean_lines, judge_documents
from tallyline.sources.tables import read_table

WORD = re.compile("[^\x20\x09-\x0D]+")


def plainly_counted(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    n, lines = Counter(windows), [x for x in (text or "").split("\n") if WORD.search(x)]
    repeated = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def check_counts(rows):
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plainly_counted(r["row"]["text"])
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_counts_and_labels(spark, sf001):
    rows = clean_lines(read_table(spark, sf001, "documents")).collect()
    check_counts(rows)
    kept = {r["row"]["doc_id"]: r["kept"] for r in rows if not r["base_failed"]}
    labels = {r["doc_id"]: r["quality"] for r in read_table(spark, sf001, "labels").collect() if r["doc_id"] in kept}
    assert np.mean([kept[i] for i, q in labels.items() if q == 1]) > 0.98
    assert np.mean([kept[i] for i, q in labels.items() if q == 0]) < 0.05


def test_lines_go_by_their_own_rules(spark):
    prose = "This is a line of plain prose, with a comma and an end."
    lines = [
        (prose, True), ("", True), ("สวัสดีชาวโลก", True), ("(So it is.)", True),
        ("Home | News | Contact.", False), ("BUY!!! NOW!!! IT!!! IS!!! CHEAP!!!", False), ("no end in sight", False), ("We use cookies.", False), ("ALLE RECHTE VORBEHALTEN.", False),
    ]
    text = "\n".join(line for line, _ in lines)
    row = clean_lines(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert row["cleaned"].split("\n") == [line for line, good in lines if good]
    assert row["n_lost_words"] == sum(len(line.split()) for line, good in lines if not good)


def test_documents_that_lose_most_go(spark):
    texts = [(n, "\n".join(f"Line {i} has {i}{'.' if i < n else ''}" for i in range(8))) for n in (2, 6)]
    assert {r["row"]["doc_id"]: r["kept"] for r in clean_lines(spark.createDataFrame(texts, "doc_id int, text string")).collect()} == {2: False, 6: True}


def test_odd_rows(spark):
    rows = clean_lines(odd_documents(spark)).collect()
    assert len(rows) == 12
    check_counts(rows)
    assert clean_lines(no_documents(spark)).count() == 0
