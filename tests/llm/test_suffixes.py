"""Repeated byte strings against a search through all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from taskspark.llm import suffixes


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, shared strings, self-repeats, odd characters, empty, null and long ones."""
    rng = random.Random(3)
    make = lambda n: "".join(rng.choice("ab é\n") for _ in range(n))
    shared = [make(60), make(25)]
    found = [None, "", "a", "a" * 500, "ab" * 90, make(20_000), make(19), make(20), "\U0001F600" * 12]
    found += [make(rng.randint(0, 50)) + rng.choice(shared)[i % 4:] + make(rng.randint(0, 50)) for i in range(60)]
    found += [make(rng.randint(1, 300)) for _ in range(40)]
    return found + found[3:25]


def expected(texts, window):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - window + 1):
            if count[d[i:i + window]] > 1:
                gone[i:i + window] = True
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        yield bytes(b for b, g in zip(d, gone) if not g), len(d), int(gone.sum()), spans


@pytest.mark.parametrize("window,block_bytes", [(20, 10**9), (20, 2_000), (33, 500), (200, 5_000)])
def test_repeated_bytes(spark, texts, window, block_bytes):
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string, n_bytes bigint").repartition(3)
    got = {r.doc_id: r for r in suffixes.remove_repeated_bytes(docs, window, ("score",), block_bytes).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(expected(texts, window)):
        assert (bytes(got[i].kept), got[i].n_bytes, got[i].n_removed, got[i].n_spans) == want
        assert got[i].score == "x"


def test_rows_without_id_and_empty_tables(spark):
    text = "".join(map(str, range(100)))
    schema = "doc_id bigint, text string"
    docs = spark.createDataFrame([(None, text), (None, text), (4, None), (4, text[:99])], schema)
    assert sorted(r.n_removed for r in suffixes.remove_repeated_bytes(docs, 50).collect()) == [0, 99, 190, 190]
    assert suffixes.remove_repeated_bytes(docs.limit(0)).count() == 0


def test_multikey_order_sorts_rows():
    keys = np.random.default_rng(1).integers(0, 3, (500, 4)).astype(np.uint64)
    assert keys[suffixes.multikey_order(keys)].tolist() == sorted(keys.tolist())
