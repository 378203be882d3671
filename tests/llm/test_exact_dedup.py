import hashlib
import random

import pytest

from odd_rows import no_documents, odd_documents
from tallyline.llm.exact_dedup import POLYNOMIALS, equal_texts


@pytest.mark.parametrize("polynomials,chunk", [(POLYNOMIALS, 4), (((3, 2),), 5)])
def test_equals_plain_grouping(spark, polynomials, chunk):
    """Also with a prime so small that different texts share their fingerprint."""
    pick = random.Random(2)
    docs = {d: "".join(pick.choice("ab\u00e9") for _ in range(pick.randrange(9))) for d in range(150)}
    out = equal_texts(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"), polynomials, chunk)
    groups = {}
    for d, t in docs.items():
        groups.setdefault(t, []).append(d)
    expected = {
        (d, max(groups[t]), len(groups[t]), d == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for d, t in docs.items()
    }
    rows = [tuple(r) for r in out.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()]
    assert len(rows) == len(docs) and set(rows) == expected


def test_odd_rows(spark):
    rows = equal_texts(odd_documents(spark)).collect()
    assert len(rows) == 11  # the repeated row counts once
    empty = [r for r in rows if r["text_sha256"] == hashlib.sha256(b"").hexdigest()]
    assert len(empty) == 3 and {r["keep_id"] for r in empty} == {3} and {r["group_size"] for r in empty} == {3}
    assert sum(r["kept"] for r in rows) == 9
    assert equal_texts(no_documents(spark)).count() == 0
