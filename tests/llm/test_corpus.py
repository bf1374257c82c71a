"""Corpus operators against brute-force versions, over small rows with odd ones among them."""

import base64
import hashlib
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from taskspark.llm import (contamination, jobs, packing, passages, shards, simhash, token_files, tokens, toxicity,
                           url_rules, vectors, warc)
from taskspark.plans.components import connected_components
from taskspark.session import run_dir

DOCS = "doc_id bigint, text string, score string, n_words string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, shared passages, odd white space, empty, null and long ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 6)))
    make = lambda n: " ".join(word() for _ in range(n))
    shared = make(40)
    found = [None, "", " ", "one", "a  b\n\n c\t d ", "　x y\x1cz don't", make(9000)]
    found += [f"{make(rng.randint(0, 30))} {shared[i % 3:]} {make(rng.randint(0, 30))}" for i in range(25)]
    found += [make(rng.randint(1, 120)) for _ in range(40)]
    return found + found[5:20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 7 % 1009, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_encoder_equals_whole_text_encoding(texts):
    from tokenizers import Tokenizer
    path = tokens.default_tokenizer()
    whole = Tokenizer.from_file(path)
    for text, ids in zip(texts, tokens.encode_texts(texts, path, 7)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [7]


def test_packing_places_each_id_once(docs, empty, texts):
    pieces = packing.pack_documents(docs, sequence_tokens=64).collect()
    want = {i * 7 % 1009: ids for i, ids in enumerate(tokens.encode_texts(texts, tokens.default_tokenizer(), packing.END_ID))}
    got, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        got[p.doc_id] = got.get(p.doc_id, b"") + bytes(p.token_ids)
        assert len(p.token_ids) == 4 * p.length and p.doc_tokens == len(want[p.doc_id]) // 4
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert got == want
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(empty).count() == 0


def test_tightest_window_is_taken():
    windows = packing.OpenWindows(10)
    for room, name in ((9, 1), (4, 2), (6, 3)):
        windows.add(room, name)
    assert [windows.take(5), windows.take(5), windows.take(5), windows.take(1)] == [(6, 3), (9, 1), None, (4, 2)]


def test_repeated_passages(docs, empty, texts):
    words = {i * 7 % 1009: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in enumerate(texts)}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    for block_bytes in (500, 10**9):
        got = by_id(passages.remove_repeated_passages(docs, keep=("score",), block_bytes=block_bytes))
        assert len(got) == len(texts)
        for i, w in words.items():
            gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
            assert (got[i].n_words, got[i].n_removed, got[i].score) == (len(w), len(gone), "x")
            assert (got[i].text or "").split() == [x for k, x in enumerate(w) if k not in gone] or not gone
    assert passages.remove_repeated_passages(empty).count() == 0


def test_passages_with_equal_hashes_are_told_apart():
    """Only the second half of the digests differs once the first is reduced to three values."""
    texts = pa.table({"doc_id": [1, 2, 3], "text": ["a b c d e f g h i j k l m n", "x b c d e f g h i j k l m n",
                                                    "o p q r s t u v w x y z 1 2 3 4"]})
    block = passages.Block(texts, 13)
    block.hashes %= np.uint64(3)
    for earlier in (np.zeros((0, 2), np.uint64), np.array([[0, 5], [1, 5], [2, 5]], np.uint64)):
        assert block.repeated(earlier).tolist() == [False] * 15 + [True] * 13 + [False] * 16


def test_passages_without_doc_id_stay(spark):
    text = " ".join(map(str, range(20)))
    found = passages.remove_repeated_passages(spark.createDataFrame([(None, text), (None, text), (3, text)], "doc_id bigint, text string"))
    assert [r.n_removed for r in found.collect()] == [0, 0, 0]


def test_benchmark_passages(spark, docs, empty, texts, monkeypatch):
    benchmark = [(1, " ".join((texts[8] or "").split()[:25])), (2, "one"), (3, None), (4, ""), (None, texts[40]), (1, texts[41])]
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in benchmark:
        w = plain(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item)
    items = spark.createDataFrame(benchmark, "item_id bigint, text string")
    for block in (contamination.BLOCK_CHARS, 50):  # all items at once, and in several blocks
        monkeypatch.setattr(contamination, "BLOCK_CHARS", block)
        got = by_id(contamination.find_benchmark_passages(docs, items))
        for i, text in enumerate(texts):
            w, hit, ids = plain(text), set(), set()
            for size in {len(x) for x in windows}:
                for k in range(len(w) - size + 1):
                    if found := windows.get(tuple(w[k:k + size])):
                        hit |= set(range(k, k + size))
                        ids |= found - {None}
            row = got[i * 7 % 1009]
            assert {k for h in row.hits for k in range(h.start, h.end)} == hit
            assert (row["items"], row.n_words, row.score) == (sorted(ids), len(w), "x")
    only_ids = by_id(contamination.find_benchmark_passages(docs, items, keep=["doc_id"]))  # still in several blocks
    assert {i: tuple(r) for i, r in only_ids.items()} == {i: (i, r.n_words, r.hits, r["items"]) for i, r in got.items()}
    assert contamination.find_benchmark_passages(empty, items).count() == 0
    assert contamination.find_benchmark_passages(docs, items.limit(0)).where("size(hits) > 0").count() == 0


def test_simhash_groups(spark, docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in rows} == root
    assert simhash.near_duplicates(empty).count() == 0


def test_close_fingerprints_in_crowded_buckets(spark, monkeypatch):
    """Random bits flipped around a few centres; small buckets force chunks to meet in pairs."""
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(120)})
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frame = spark.createDataFrame([(i, signed(x)) for i, x in enumerate(prints)], "node bigint, fingerprint bigint")
    root = np.arange(len(prints))
    pairs = [(i, j) for i, x in enumerate(prints) for j in range(i) if (x ^ prints[j]).bit_count() <= 4]
    from taskspark.llm.components import merge_roots
    root = merge_roots(root, *map(np.array, zip(*pairs)))
    for rows in (simhash.BUCKET_ROWS, 8):
        monkeypatch.setattr(simhash, "BUCKET_ROWS", rows)
        found = dict(connected_components(simhash.close_fingerprints(frame)).collect())
        assert [found.get(i, i) for i in range(len(prints))] == root.tolist()


def test_toxicity_on_made_up_words(spark):
    """Invented insults stand for toxic words; some are written with look-alikes or digits."""
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in ("mar", "tol", "fen", "sil") for b in ("ka", "ro", "vi", "du", "pe")]
    def text(toxic):
        words = [rng.choice(plain) for _ in range(rng.randint(20, 60))]
        for _ in range(3 * toxic):
            words.insert(rng.randint(0, 20), rng.choice(["grumbok", "snarfel", "grumbokish"]))
        return " ".join(words)
    labelled = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(None, 0), ("", None)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(labelled, "text string, toxic int"))
    assert {"grumbok", "snarfel"} <= set(lexicon.terms)
    new = [(i, text(i % 2), "old", "") for i in range(60)] + [(60, "tolka GRUMB0K marro snаrfel fenvi", "", ""), (61, None, "", ""), (62, "", "", "")]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(new, DOCS), lexicon).collect()}
    assert [scores[i] >= 0.7 for i in range(63)] == [i % 2 == 1 for i in range(60)] + [True, False, False]
    nothing = toxicity.learn_lexicon(spark.createDataFrame([("a", 1)], "text string, toxic int"))
    assert {r.score for r in toxicity.score_toxicity(spark.createDataFrame(new, DOCS), nothing).collect()} == {0.0}


def test_exception_phrases():
    lexicon = toxicity.Lexicon({"trash": 5.0}, ["trash can"], 1.0, 0.0)
    found = lambda t: len(toxicity._term_hits(toxicity.fold(t), lexicon.automaton()))
    assert [found("the trash can"), found("you trash, can you"), found("trash"), found("trash trash can")] == [0, 0, 1, 1]


def test_vector_links(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal((6, 16))
    data = [(i, (centre[i % 6] + rng.standard_normal(16) * 0.05).tolist(), i % 2) for i in range(300)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, data[0][1], None),
           (None, data[0][1], 0), (905, [1.0, 2.0], 1), (906, [2.0, 4.0], 1)]
    frame = spark.createDataFrame(data + odd, "vec_id bigint, embedding array<double>, label int")
    x = np.array([d[1] for d in data])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([d[2] for d in data])
    links = (x @ x.T >= 0.98) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    for rows in (vectors.MAX_LEAF_ROWS, 20):
        monkeypatch.setattr(vectors, "MAX_LEAF_ROWS", rows)
        monkeypatch.setattr(vectors, "LEAF_ROWS", rows // 2)
        got = {r.vec_id: r for r in vectors.link_vectors(frame).collect()}
        assert [got[i].n_links for i in range(300)] == links.sum(axis=1).tolist()
        assert [got[i].n_links for i in (900, 901, 902, 903, 904, None, 905, 906)] == [0] * 6 + [1, 1]
        assert got[906].component_id == 905 and not got[906].kept and got[900].kept
    assert vectors.link_vectors(frame.limit(0)).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("a.org", "", "block"), ("a.org", "/ok/", "allow"), ("org", "/x", "allow"), (None, "", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://A.ORG/", "https://www.a.org/ok/1?q#f", "http://ba.org/x?y", "http://b.org/", None, "a.org/", "http://a.org?x/ok/", ""]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(8)] == [
        ("a.org", "/", "a.org/", "block"), ("www.a.org", "/ok/1", "a.org/ok/", "allow"), ("ba.org", "/x", "org/x", "allow"),
        ("b.org", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "", "a.org/", "block"),
        ("", "", None, "allow")]
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 8


def test_url_rules_against_direct_search(spark, monkeypatch):
    """Made-up rules and URLs; the filter is sent to all tasks, then joined."""
    rng = random.Random(11)
    host = lambda: ".".join(rng.choice("abc") for _ in range(rng.randint(1, 4)))
    path = lambda: "".join(rng.choice(["/", "x", "y"]) for _ in range(rng.randint(0, 4)))
    listed = {(host(), "/" + path() if rng.random() < 0.7 else ""): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [f"http://{host()}/{path()}" for _ in range(400)]
    rules = spark.createDataFrame([(h, p, v) for (h, p), v in listed.items()], "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    for words in (url_rules.BROADCAST_WORDS, 0):
        monkeypatch.setattr(url_rules, "BROADCAST_WORDS", words)
        got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules, default="none").collect()}
        for i, url in enumerate(urls):
            h, _, p = url[7:].partition("/")
            fits = [(-len(a + (b or "/")), -len(a), v, a + (b or "/")) for (a, b), v in listed.items()
                    if (h == a or h.endswith("." + a)) and ("/" + p).startswith(b)]
            assert got[i] == ((min(fits)[3], min(fits)[2]) if fits else (None, "none")), url


def test_warc_round_trip(spark):
    pages = [(1, "http://a/\r\nx", "héllo\r\n\r\nWARC/1.1"), (2, None, "same"), (5, "http://b", "same"), (3, "", "same"),
             (4, "http://c", None), (6, "http://d", ""), (None, "http://e", "same")]
    path = run_dir(spark, "warc-test")
    warc.write_warc(spark.createDataFrame(pages, "record_id bigint, url string, payload string"), path)
    got = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    for i, _, payload in pages:
        data = (payload or "").encode()
        latest = {"same": 5, "": 6}.get(payload or "")
        revisit = latest not in (None, i)
        assert (got[i].payload_bytes, got[i].record_type, got[i].refers_to) == (
            len(data), "revisit" if revisit else "response", latest if revisit else None)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert bytes(got[i].payload) == (b"" if revisit else data)
    revisits = warc.read_warc(spark, path, payload=False, headers={"WARC-Type": ["revisit"]})
    assert sorted((r.record_id or 0) for r in revisits.collect()) == [0, 2, 3, 4]


def test_archived_pages_tell_what_is_stored(spark, tmp_path, monkeypatch):
    pages = [(1, "http://a", "sound"), (2, "http://b", "spoilt"), (3, "http://c", "twice"), (4, "http://d", "twice")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    write = warc.write_warc

    def write_and_damage(rows, path):  # the damage is made up for the test
        write(rows, path)
        for file in Path(path.removeprefix("file:")).glob("part-*"):
            file.write_bytes(file.read_bytes().replace(b"spoilt", b"sp\0ilt"))

    monkeypatch.setattr(warc, "write_warc", write_and_damage)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type) for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    stored = {1: b"sound", 2: b"sp\0ilt", 3: b"twice", 4: b"twice"}
    assert got == {i: (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if i == 3 else "response")
                   for i, data in stored.items()}


def test_shards_fit_their_limit(docs, empty):
    rows = shards.assign_shards(docs, 2_000).collect()
    assert len(rows) == docs.count()
    held = {}
    for r in rows:
        held.setdefault(r.shard, []).append(r)
    for name, members in held.items():
        total = sum(r.bytes for r in members)
        assert total == members[0].shard_bytes and (total <= 2_000 or len(members) == 1)
        assert not any(other != name and other.startswith(name) for other in held)
    assert shards.assign_shards(empty).count() == 0


def test_ids_of_any_width_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1023, 1024, 3000):
        ids = rng.integers(0, 2**63, n, dtype=np.uint64) >> rng.integers(0, 63, n, dtype=np.uint64)
        words, blocks, escaped = token_files.encode_ids(ids)
        assert (token_files.decode_ids(words, escaped) == ids).all()
        if n == 3000:
            part = token_files.decode_ids(words[blocks[1]:blocks[2]], ids[1024:2048][ids[1024:2048] >> np.uint64(60) != 0])
            assert (part == ids[1024:2048]).all()


def test_token_files_round_trip(spark, docs, texts):
    path = run_dir(spark, "tokens-test")
    token_files.write_token_files(docs, path)
    got, at = by_id(token_files.read_token_files(spark, path)), 0
    order = sorted((i * 7 % 1009, t) for i, t in enumerate(texts))
    for (i, _), ids in zip(order, tokens.encode_texts((t for _, t in order), tokens.default_tokenizer(), token_files.END_ID)):
        assert (got[i].start, zlib.crc32(got[i].token_ids)) == (at, zlib.crc32(ids))
        at += len(ids) // 4


def test_components_of_a_long_path(spark):
    path = spark.range(1, 3000).selectExpr("id * 7919 % 3001 a", "(id + 1) * 7919 % 3001 b")
    found = connected_components(path.union(spark.createDataFrame([(5000, 5001), (5001, 5000)], "a bigint, b bigint")))
    assert found.count() == 3000 and set(r.component for r in found.select("component").distinct().collect()) == {1, 5000}
