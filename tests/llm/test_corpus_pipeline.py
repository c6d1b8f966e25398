"""All stages of the pipeline on small made-up documents."""

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, leaks string, measures long, broken string"


@pytest.fixture
def folder(spark, tmp_path):
    spark.sql("SELECT 1L AS item_id, 'Which river runs through the old town of the seven bridges and the long quay' AS text").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.sql("SELECT 1L AS doc_id, 1 AS quality, 0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def run(spark, folder, rows):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "mine", "mine", 7, "mine") for i, t in rows], COLUMNS)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        results.append(docs)
    return results


def test_each_stage_keeps_clean_documents_and_all_columns(spark, folder):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(6)]
    item = "Which river runs through the old town of the seven bridges and the long quay"
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(10, texts[0]), (11, texts[1] + " " + item), (12, "short"), (13, None), (14, ""), (2, texts[2])]
    rows += [(15, " ".join(rng.choices(words, k=60)) + " write to joe@host.org " + " ".join(rng.choices(words, k=60)))]  # a made-up address
    good, single, clean, redacted, encoded = run(spark, folder, rows)
    ids = lambda df: sorted(r["doc_id"] for r in df.collect())
    assert ids(good) == [0, 1, 2, 2, 3, 4, 5, 10, 11, 15]
    assert 10 not in ids(single) and {0, 2, 3, 4, 5, 15} <= set(ids(single))
    assert 11 not in ids(clean) and {0, 3, 4, 5, 15} <= set(ids(clean))
    for df in (good, single, clean, redacted):
        assert df.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        assert {(r["kept"], r["leaks"], r["measures"], r["broken"]) for r in df.collect()} == {("mine", "mine", 7, "mine")}
    changed = {r["doc_id"]: r for r in redacted.collect()}[15]
    assert "[EMAIL]" in changed["text"] and "joe@" not in changed["text"] and changed["n_chars"] == len(changed["text"])
    assert all(r["round_trip"] and r["n_tokens"] > 0 for r in encoded.collect()) and ids(encoded) == ids(redacted)


def test_an_empty_table_stays_empty(spark, folder):
    assert os.environ["TOKENIZER_DIR"]
    assert [df.count() for df in run(spark, folder, [(1, None)])] == [0] * 5


def test_only_possible_copies_move_when_copies_are_dropped(spark, folder, capsys):
    words = [f"word{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join(words)), (3, "another text"), (None, " ".join(words)), (4, None)]
    docs = corpus_pipeline.materialize(spark.createDataFrame(rows, "doc_id long, text string"), "docs")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        single = corpus_pipeline.keep_one_of_each(spark, docs, folder)
        assert sorted((r["doc_id"] or 0, r["text"]) for r in single.collect() if r["text"]) == [(0, rows[0][1]), (1, rows[0][1]), (3, "another text")]
        assert single.count() == 4
        single.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_rows_with_equal_ids_are_judged_each_by_its_own_text(spark, folder):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(1, "en", good), (1, "en", "short"), (None, "en", good), (None, None, "short"), (2, None, good), (2, "en", None), (3, "en", good), (3, "en", good)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_good(spark, docs, folder).collect()]
    assert sorted(kept, key=str) == sorted([r for r in rows if r[2] == good], key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_good, corpus_pipeline.redact_personal_data])
def test_texts_are_not_copied_within_a_stage(spark, folder, monkeypatch, stage):
    written, write = {}, corpus_pipeline.materialize

    def noted(df, name):
        written[name] = df.schema.simpleString()
        return write(df, name)

    monkeypatch.setattr(corpus_pipeline, "materialize", noted)
    text = " ".join(f"word{i}" for i in range(60)) + " write to joe@host.org"  # a made-up address
    docs = spark.createDataFrame([(1, "en", text)], "doc_id long, lang string, text string")
    assert stage(spark, docs, folder).count() == 1
    assert written and not any("text:" in schema for schema in written.values())
