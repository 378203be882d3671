import re
from collections import Counter, defaultdict

from odd_rows import no_documents, odd_documents
from tallyline.llm.divergence import compare_sources
from tallyline.sources.tables import read_table


def plainly_compared(rows, least=3, top=200):
    """The same report from whole vectors in exact numbers, one pair of groups after another."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        of = {g[1]: counts[g] for g in groups if g[0] == lang}
        share = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept} for s, c in of.items()}
        whole = Counter({t: sum(c[t] for c in of.values()) for t in kept})
        whole = {t: 1 + 10**9 * (whole[t] + 1) // (sum(whole.values()) + len(kept)) for t in kept}
        far = lambda p, q: (p - q) ** 2 // q
        for s in of:
            pairs = [(o, sum(far(share[s][t], share[o][t]) for t in kept)) for o in of if o != s]
            terms = [(t, far(share[s][t], whole[t])) for t in kept if of[s][t] and share[s][t] > whole[t]]
            for part, found, last in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found[:last])}
    return out


def test_equals_whole_vectors(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents").select("text", "lang", "source", "doc_id")
    found = [tuple(r) for r in compare_sources(docs, top=20).collect()]
    assert len(found) == len(set(found)) and set(found) == plainly_compared([r[:3] for r in docs.collect()], top=20)


def test_odd_rows(spark):
    rows = [
        ("a a B É", "x", "1"), ("A b été", "x", "1"), ("a b", "x", "2"), ("b", "x", "2"), ("b", "x", "2"), (None, "x", "3"), (" 1 ", "x", None),
        ("one", None, "1"), ("two", None, "2"), (None, None, None), ("\U0001f600" * 3, "y", "1"), ("\U0001f600" * 3, "y", "1"), ("\U0001f600" * 3, "y", "1"),
    ]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    extra = docs.selectExpr("*", "1 as n", "'z' as term", "2 as id", "0 as value")  # names that the operator gives too
    assert {tuple(r) for r in compare_sources(extra).collect()} == plainly_compared(rows)
    odd = odd_documents(spark).selectExpr("*", "cast(null as string) as lang")
    assert {tuple(r) for r in compare_sources(odd).collect()} == plainly_compared([(r["text"], None, r["source"]) for r in odd.collect()])
    assert compare_sources(no_documents(spark).selectExpr("*", "'x' as lang")).count() == 0
