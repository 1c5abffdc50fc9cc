"""The cleaning stages as a whole, over small tables that the test writes. All texts are made up."""

import random

import corpus_pipeline
from lakeloom.workspace import new_lake_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _row string, kept string, n_bytes int, others string"
WORDS = "river stone light garden window paper morning bridge letter music winter silver forest market dinner corner".split()


def _text(seed, words=120):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "", "", ",", ".\n"]) for _ in range(words))


def _tables(spark, docs, labels, benchmark):
    folder = new_lake_root(spark, "pipeline-test")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents_whole(spark):
    passage = _text(500, 60)
    texts = {i: _text(i) for i in range(40)} | {i: "BUY!! $$$ " * 80 + str(i) for i in range(40, 80)}
    texts |= {80: texts[3], 81: _text(81) + passage, 82: passage + _text(82), 83: _text(900), 84: None, 85: ""}
    docs = [(i, t, None, "s", len(t or ""), f"r{i}", "k", i, "o") for i, t in texts.items()]
    folder = _tables(spark, docs, [(i, int(i < 40)) for i in range(80)], [(1, texts[83]), (2, None)])
    seen, columns = {}, [name.split()[0] for name in DOCS.split(", ")]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "pipeline-test")
        assert docs.columns == columns
        seen[name] = {r["doc_id"]: r for r in docs.collect()}
    good, single, cut, clean = seen.values()
    assert set(range(40)) <= set(good) and not set(range(40, 80)) & set(good)
    assert 3 in single and 80 not in single
    assert sum(passage in (cut[i]["text"] or "") for i in (81, 82)) == 1
    assert 83 in cut and 83 not in clean and set(range(40)) <= set(clean)
    for i, row in clean.items():
        assert (row["_row"], row["kept"], row["n_bytes"], row["others"]) == (f"r{i}", "k", i, "o")
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, _tables(spark, [], [], [])).count() == 0
