"""The text jobs over whole tables, and the pipeline's stages one after another."""

import corpus_pipeline
from starling.llm import queries
from starling.sources.tables import read_table


def test_pipeline_stages_keep_the_columns_of_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, small_dir).cache()
        assert docs.columns == corpus_pipeline.COLUMNS and 0 < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_stages_neither_double_nor_mix_up_rows(spark):
    texts = [" ".join(f"{word}{n}" for n in range(60)) for word in ("red", "green", "blue")]
    rows = [(1, texts[0], "en", "a"), (1, texts[1], "de", "b"), (2, texts[2], "en", None), (2, texts[2], "en", None), (3, texts[2], "en", "a")]
    docs = spark.createDataFrame([(*row, len(row[1])) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")
    lines = corpus_pipeline.drop_site_lines(spark, docs, "")
    assert sorted(map(tuple, lines.collect()), key=repr) == sorted(map(tuple, docs.collect()), key=repr)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(1, texts[1]), (1, texts[0]), (2, texts[2])]
    passages = corpus_pipeline.drop_repeated_passages(spark, kept, "")
    assert sorted(map(tuple, passages.collect()), key=repr) == sorted(map(tuple, kept.collect()), key=repr)


def test_held_out_languages(spark, sf_dir):
    found = {r["doc_id"]: r for r in queries.document_languages(spark, sf_dir).collect()}
    known = [r for r in read_table(spark, sf_dir, "documents").filter("lang is not null").collect() if found[r["doc_id"]]["held_out"]]
    assert sum(found[r["doc_id"]]["lang_pred"] == r["lang"] for r in known) > 0.95 * len(known)
