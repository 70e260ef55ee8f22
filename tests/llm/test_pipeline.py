"""The corpus pipeline, stage by stage. All texts are made up; "grob" stands for an insult."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from thermoflow.llm import byte_bpe
from thermoflow.llm.files import vocabulary
from thermoflow.session import scratch_path, write_stage

# Beside the usual columns there are some that the stages use as names of their own.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, slots string, component_id string"


def write_corpus(spark, rows, labels):
    folder = scratch_path(spark, "corpus-test")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_acts_on_what_the_one_before_kept(spark):
    rng, words = random.Random(6), [f"w{i}" for i in range(300)]
    toxic = {i for i in range(300) if i % 5 == 0}
    texts = {i: " ".join(rng.choices(words, k=60) + ["grob", "grobian"] * (i in toxic)) for i in range(300)}
    texts |= {1000: texts[1], 1001: None, 1002: texts[2] + " Ask a.b@example.com now " + texts[3][::-1]}
    rows = [(i, t, "en", "abc"[i % 3], len(t or ""), 7, "s", "c") for i, t in texts.items()]
    rows.append(rows[1])  # a row that is there twice
    folder = write_corpus(spark, rows, [(i, None, int(i in toxic)) for i in range(300)])

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = write_stage(stage(spark, docs, folder), scratch_path(spark, "stage"))
        kept.append(docs.collect())
        assert docs.columns == columns or stage is corpus_pipeline.tokenize, name
    clean, distinct, masked, mixed, tokens = kept

    assert Counter(r.doc_id for r in clean if r.doc_id not in toxic) == Counter(r[0] for r in rows if r[0] not in toxic)
    assert sum(r.doc_id in toxic for r in clean) < len(toxic) / 10
    assert Counter(r.doc_id for r in distinct) == Counter({r.doc_id for r in clean} - {1000})
    changed = {r.doc_id: r.text for r in masked if r.text != texts[r.doc_id]}
    assert changed == {1002: texts[1002].replace("a.b@example.com", "<EMAIL>")}
    assert all(r.n_chars == len(r.text) for r in masked if r.text is not None)
    # Sources weigh 3, 1 and 2; a document without words stays once.
    had, has = (Counter(r.source for r in some) for some in (masked, mixed))
    assert has["a"] / had["a"] > has["c"] / had["c"] > has["b"] / had["b"] and {r.doc_id for r in mixed} >= {1001}
    bpe = byte_bpe.ByteBpe(vocabulary("byte_bpe_multi_50k.tiktoken"))
    decoded = Counter(b"".join(bpe.tokens[i] for i in r.ids).decode() for r in tokens)
    assert decoded == Counter(r.text or "" for r in mixed)


def test_empty_tables_give_no_tokens(spark):
    assert corpus_pipeline.run(spark, write_corpus(spark, [], [])).count() == 0
