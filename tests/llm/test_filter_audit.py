import re
from itertools import permutations

from odd_rows import no_documents, odd_documents
from tallyline.llm.filter_audit import Node, audit_filters, insert
from tallyline.sources.tables import read_table


def plainly_audited(docs, labels):
    """(doc_id, text, source) rows through all orders of the filters, one document after another."""
    rank = lambda i: float("inf") if i is None else i
    least = {}
    for i, text, _ in docs:
        least[text or ""] = min(rank(i), least.get(text or "", float("inf")))
    rows = []
    for i, text, source in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": rank(i) > least[text],
        }
        rows.append((source or "", {k for k, bad in fails.items() if bad}, *labels.get(i, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        here, total = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            for i, x in enumerate(order):
                gone = [r for r in here if r[1] & set(order[:i])]
                removed = [r for r in here if x in r[1] and not r[1] & set(order[:i])]
                total[x] += len(removed)
                out[part, order, i + 1] = (
                    len(here) - len(gone) - len(removed), len(removed), sum(x in r[1] for r in gone), sum(r[1] == {x} for r in here),
                    sum(r[2] == 1 for r in removed), sum(r[3] == 1 for r in removed),
                )
        for order in map("".join, permutations("ABCDE")):
            for i, x in enumerate(order):
                out[part, order, i + 1] += (total[x],)
    return out


def found(df):
    rows = df.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").collect()
    out = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(out) == len(rows)
    return out


def test_trie_finds_equal_texts():
    root, texts = Node(), [b"", b"a", b"abc", b"abd", b"ab", b"abc", b"b", b"", b"abcabc", b"ab"]
    ends = [insert(root, t, i) for i, t in enumerate(texts)]
    assert [texts.index(t) for t in texts] == [end.least for end in ends]
    assert len(set(map(id, ends))) == len(set(texts))


def test_equals_plain_audit(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    known = {r["doc_id"]: (r["quality"], r["toxic"]) for r in labels.collect()}
    expected = plainly_audited([(r["doc_id"], r["text"], r["source"]) for r in docs.collect()], known)
    assert found(audit_filters(docs, labels)) == expected
    # small tries make the prefix grow and cut the texts into many ranges
    assert found(audit_filters(docs.repartition(7), labels, trie_bytes=20_000)) == expected


def test_odd_rows(spark):
    docs = odd_documents(spark)
    copies = [(8, "twin", None), (9, "twin", None), (7, "twin", "a"), (None, "twin", "a"), (None, "alone", "a"), (None, "alone", "a")]
    docs = docs.unionByName(spark.createDataFrame(copies, "doc_id bigint, text string, source string"), allowMissingColumns=True).selectExpr("*", "1 as mask", "2 as n", "'x' as part")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (9, 1, None), (None, 1, 1), (99, 1, 1)], "doc_id bigint, quality int, toxic int")
    expected = plainly_audited([(r["doc_id"], r["text"], r["source"]) for r in docs.collect()], {1: (1, 1), 9: (1, 0)})
    assert found(audit_filters(docs, labels)) == expected
    assert audit_filters(no_documents(spark), labels).count() == 0
