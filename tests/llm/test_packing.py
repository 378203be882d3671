import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import tokenizers

from odd_rows import ROWS, no_documents, odd_documents
from tallyline.llm.packing import VOCABULARY, best_fit, pack


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def one_by_one(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
            gaps.append(min(fits) - n)
        else:
            gaps.append(capacity - n)
    return sorted(gaps)


def test_best_fit_equals_placing_one_by_one():
    pick = random.Random(3)
    for capacity in (7, 20, 64):
        for n in (0, 1, 30, 400):
            lengths = [min(capacity, int(pick.expovariate(4 / capacity)) + 1) for _ in range(n)]
            filled, ranks = defaultdict(list), defaultdict(list)
            for length, first, last, sequence, each, offset in best_fit(Counter(lengths), capacity):
                for r in range(first, last + 1):
                    ranks[length].append(r)
                    filled[sequence + (r - first) // each].append((offset + (r - first) % each * length, length))
            assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(v)) for k, v in Counter(lengths).items()}
            for items in filled.values():
                ends = [a + b for a, b in sorted(items)]
                assert [a for a, _ in sorted(items)] == [0, *ends[:-1]] and ends[-1] <= capacity
            assert sorted(capacity - sum(b for _, b in v) for v in filled.values()) == one_by_one(lengths, capacity)


def test_pieces_hold_the_documents_ids(spark):
    """Against the ids that the vocabulary's other library gives."""
    reader = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(odd_documents(spark), vocabulary(), capacity=50).collect()
    expected = Counter()
    for doc_id, text, *_ in ROWS:
        ids = [*reader.encode(text or "", add_special_tokens=False).ids, 2]
        head = len(ids) % 50 or 50
        cut = [0, *range(head, len(ids) + 1, 50)]
        for i, (a, b) in enumerate(zip(cut, cut[1:])):
            expected[doc_id, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter((r["key"]["doc_id"], *r[1:5]) for r in rows) == expected
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for items in places.values():
        ends = [a + b for a, b in sorted(items)]
        assert [a for a, _ in sorted(items)] == [0, *ends[:-1]] and ends[-1] <= 50
    assert len(places) == len(one_by_one([r["length"] for r in rows], 50))
    assert pack(no_documents(spark), vocabulary()).count() == 0


def test_runs_of_any_length_are_packed(spark):
    """Millions of spaces, line breaks or letters, which no real text has."""
    reader = tokenizers.Tokenizer.from_file(f"{vocabulary()}.json")
    texts = [" " * 3_000_000 + "a", "\n" * 3_000_000 + "a", "b" * 3_000_000]
    rows = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), vocabulary(), capacity=10_000_000).collect()
    crc = lambda text: zlib.crc32(np.array([*reader.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes())
    assert {r["key"]["doc_id"]: r["ids_crc32"] for r in rows} == {i: crc(t) for i, t in enumerate(texts)}
