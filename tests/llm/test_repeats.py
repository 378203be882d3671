import random
from collections import Counter

import pytest

from odd_rows import LONG, no_documents, odd_documents
from tallyline.llm.repeats import remove_repeats


def by_hand(docs, length):
    data = {d: t.encode() for d, t in docs.items()}
    seen = Counter(b[i : i + length] for b in data.values() for i in range(len(b) - length + 1))
    out = {}
    for d, b in data.items():
        gone = [any(seen[b[i : i + length]] > 1 for i in range(max(0, k - length + 1), min(k, len(b) - length) + 1)) for k in range(len(b))]
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[d] = (bytes(x for x, g in zip(b, gone) if not g), len(b), sum(gone), runs)
    return out


@pytest.mark.parametrize("crowd,block", [(4096, 1 << 20), (2, 1 << 20), (4096, 9)])
def test_equals_plain_search(spark, crowd, block):
    pick = random.Random(8)
    text = lambda n: "".join(pick.choice("abcdefg\u00e9") for _ in range(n))
    passages = [text(n) for n in (11, 12, 13, 25, 40)]
    docs = {d: "".join(pick.choice([text(pick.randrange(20)), pick.choice(passages)]) for _ in range(pick.randrange(6))) for d in range(150)}
    docs |= {900: "ab" * 30, 901: "b" * 30, 902: docs[3]}
    out = remove_repeats(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"), 12, crowd, block)
    assert {r[0]: (bytes(r[1]), *r[2:]) for r in out.select("row.doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()} == by_hand(docs, 12)


def test_odd_rows(spark):
    rows = remove_repeats(odd_documents(spark)).collect()
    assert len(rows) == 12
    kept = {r["row"]["doc_id"]: bytes(r["kept"]) for r in rows}
    assert kept[5] == b"" and kept[6] == b"x" and len(LONG) > 300_000
    assert remove_repeats(no_documents(spark)).count() == 0
