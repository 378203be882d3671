import random
from itertools import combinations

from odd_rows import no_documents, odd_documents
from tallyline.llm.decontamination import find_leaks


def test_finds_passages_with_replaced_words(spark):
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(pick.randrange(15, 50)))) for i in range(20)]
    docs, expected = [], set()
    for d in range(200):
        text = [word() for _ in range(40)]
        if d % 4 == 0:
            i = d // 4 % 20
            passage = items[i][1].split()
            for k in pick.sample(range(len(passage)), len(passage) * (d % 3) // 10):
                passage[k] = word()
            text[17:17] = passage
            expected.add((d, i))
        docs.append((d, ", ".join(text).upper()))
    out = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["key"]["doc_id"], r["item_id"]) for r in out} == expected
    assert all(17 <= r["start_word"] < 67 and r["similarity"] >= 0.8 for r in out)


def test_finds_short_items_and_scripts_without_spaces(spark):
    """Made-up questions and pages."""
    items = [(1, "What is the capital of Peru?"), (2, "\u6c34\u5728\u4e00\u767e\u5ea6\u65f6\u4f1a\u6cb8\u817e\u53d8\u6210\u84b8\u6c14"), (3, "Name two primes")]
    docs = [
        (1, "Quiz: what is the capital of PERU? Lima."), (2, "What is the capital city of Peru?"), (3, "Two primes"),
        (4, f"\u6211\u4eec\u77e5\u9053{items[1][1]}\u3002"), (5, "name two primes, name two primes"),
    ]
    out = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r["key"]["doc_id"], *r[1:]) for r in out.collect()) == [(1, 1, 1, 6, 1.0), (4, 2, 4, 13, 1.0), (5, 3, 0, 3, 1.0), (5, 3, 3, 3, 1.0)]


def test_any_fifth_of_the_words_may_be_replaced(spark):
    """Every item of 8 to 16 words, with every choice of replaced words."""
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in range(8, 17)]
    docs, expected = [], set()
    for n, text in items:
        for places in combinations(range(n), n // 5):
            words = [f"new{k}" if k in places else w for k, w in enumerate(text.split())]
            expected.add((len(docs), n))
            docs.append((len(docs), f"before {' '.join(words)} after it"))
    out = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r["key"]["doc_id"], r["item_id"]) for r in out.collect()} == expected


def test_a_common_word_is_no_leak(spark):
    items = [(n, " ".join(f"w{k}" for k in range(n))) for n in range(1, 31)]
    docs = [(n, f"and {text} again") for n, text in items] + [(100 + n, text) for n, text in items[:2]]
    out = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    found = {(r["key"]["doc_id"], r["item_id"]) for r in out.collect()}
    assert {(n, n) for n in range(3, 31)} | {(101, 1), (102, 2)} <= found
    assert not any(i < 3 for d, i in found if d < 100)


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "line 3 of a very long text with words 21 and 39"), (2, None), (None, "too short"), (1, "")], "item_id bigint, text string")
    out = find_leaks(odd_documents(spark), items)
    assert {r["key"]["doc_id"] for r in out.collect()} == {5, 6}
    assert find_leaks(no_documents(spark), items).count() == 0
    assert find_leaks(odd_documents(spark), items.limit(0)).count() == 0
