"""Each stage of the corpus pipeline, on made-up documents whose columns have the operators' own names."""

import random

import pytest

import corpus_pipeline
from taskspark.llm import jobs, token_files, vectors

CLASHING = ("score", "n_words", "n_removed", "hits", "items", "fingerprint", "component_id", "block", "kept")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in CLASHING)


def words(seed, n):
    rng = random.Random(seed)
    return [("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(4))) for _ in range(n)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Folder of tables: clean, toxic (with an invented slur), copied, repeating and contaminated documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    clean = {i: words(i, 60) for i in range(60)}
    toxic = {i: words(i, 30) + ["zzgrumbak", "qqvolprit"] * 3 + words(-i, 10) for i in range(100, 140)}
    special = {200: clean[1], 201: words(201, 20) + clean[2][10:40] + words(202, 20), 202: words(203, 30) + words(999, 12), 203: clean[3][20:50]}
    texts = {i: " ".join(w) for i, w in {**clean, **toxic, **special}.items()} | {300: None, 301: ""}
    rows = [(i, t, "xx", "s", len(t or ""), *CLASHING) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i in [*range(0, 60, 2), *range(100, 140, 2)]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words(999, 12)))], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("stage,gone,changed", [
    ("toxicity", set(range(100, 140)), set()), ("near duplicates", {200, 301}, set()),
    ("repeated passages", {200, 203}, {201}), ("benchmark contamination", {202}, set())])
def test_stage(spark, root, stage, gone, changed):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, root)
    before, after = ({r.doc_id: r for r in d.collect()} for d in (docs, found))
    assert found.columns == docs.columns
    assert before.keys() - after.keys() == gone
    assert {i for i, r in after.items() if r != before[i]} == changed
    for i in changed:
        assert after[i].text.split() == words(201, 20) + words(202, 20) and after[i].n_chars == len(after[i].text)


def test_packing_stage_and_whole_run(spark, root):
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*range(60), 201, 300}


def test_empty_tables(spark, root, tmp_path):
    for name, columns in (("documents", SCHEMA), ("pages", "page_id bigint, url string, html string"),
                          ("labels", "doc_id bigint, toxic int"), ("embeddings", "vec_id bigint, embedding array<float>, label string")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.archived_pages, jobs.page_verdicts, jobs.toxicity_scores, jobs.token_file_index, jobs.documents_manifest,
                jobs.documents_without_repeated_bytes, jobs.embedding_clusters, jobs.embedding_links):
        assert job(spark, str(tmp_path)).count() == 0


def test_token_files_are_ordered_by_number(spark, tmp_path):
    """Spark gives files beyond the first 100,000 longer names, which sort before shorter ones."""
    docs = spark.createDataFrame([(1, "one two three"), (2, "four five")], "doc_id bigint, text string")
    for i, name in ((1, "part-10001-x"), (2, "part-100000-x")):
        token_files.write_token_files(docs.where(f"doc_id = {i}"), f"{tmp_path}/{i}")
        file = next(p for p in (tmp_path / str(i)).glob("part-*") if p.stat().st_size)
        (tmp_path / "all").mkdir(exist_ok=True)
        (tmp_path / "all" / name).write_bytes(file.read_bytes())
    found = {r.doc_id: r.start for r in token_files.read_token_files(spark, f"{tmp_path}/all").collect()}
    assert found[1] == 0 < found[2]


def test_copies_of_vectors_count_as_links(spark):
    rows = [(i, [1.0, 0.0] if i % 3 else [0.999, 0.01], "a") for i in range(30)] + [(40, [0.0, 1.0], "a"), (41, [1.0, 0.0], "b"), (42, [1.0, 0.0], "b")]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label string")).collect()}
    assert found == {**{i: (29, 0) for i in range(30)}, 40: (0, 40), 41: (1, 41), 42: (1, 41)}
