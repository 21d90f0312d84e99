"""Each stage of the corpus pipeline on odd rows, an empty table and columns with clashing names."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tidepool.llm.contamination import words_of

from .conftest import SCHEMA, invented_words

CLASHING = ["*", "'a' statistics", "'b' score", "1 hits", "2 items", "'c' spans", "4 kept", "'d' n_words", "5 fingerprint", "'e' `a.b`"]


@pytest.fixture(scope="module")
def data_dir(spark, odd_rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(len(t or "") > 100), 0) for i, t, *_ in odd_rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").dropDuplicates(["doc_id"]).write.parquet(os.path.join(folder, "labels.parquet"))
    text = next(t for _, t, *_ in odd_rows if t and 40 < len(t.split()) < 60)
    spark.createDataFrame([("item", text)], "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_columns_and_odd_rows(spark, odd_docs, no_docs, data_dir, name, stage):
    if stage is corpus_pipeline.add_token_ids and not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = odd_docs.selectExpr(*CLASHING)
    out = stage(spark, docs, data_dir)
    assert out.columns[: len(docs.columns)] == docs.columns
    assert [f.dataType for f in out.schema][: len(docs.columns)] == [f.dataType for f in docs.schema]
    rows = out.collect()
    assert rows and all((r.statistics, r.score, r.hits, r.spans, r.kept, r["a.b"]) == ("a", "b", 1, "c", 4, "e") for r in rows)
    before = {(r.doc_id, r.lang, r.source) for r in docs.collect()}
    assert {(r.doc_id, r.lang, r.source) for r in rows} <= before
    assert stage(spark, no_docs, data_dir).count() == 0


def test_what_stages_remove(spark, data_dir):
    import random

    rng = random.Random(5)
    new = lambda n: invented_words(rng, n)
    item = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")).first().text
    passage, copy = new(60), new(80)
    texts = [None, "", copy, copy, f"{new(50)} {passage} {new(50)}", f"{new(30)} {passage} {new(70)}", f"{new(20)} {item}", f"{new(3000)} {item}", new(100)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)
    kept = lambda stage: {r.doc_id: r.text for r in stage(spark, docs, data_dir).collect()}
    assert set(kept(corpus_pipeline.drop_near_duplicates)) == {0, 2, 4, 5, 6, 7, 8}
    cut = kept(corpus_pipeline.cut_repeated_strings)
    assert set(cut) == {4, 5, 6, 7, 8} and cut[8] == texts[8]
    assert all(passage not in cut[i] and len(cut[i]) < len(texts[i]) - len(passage) + 20 for i in (4, 5))
    clean = kept(corpus_pipeline.drop_contaminated)
    assert set(clean) == ({0, 1, 2, 3, 4, 5, 7, 8} if 20 * len(words_of(item)) < len(words_of(texts[7])) else {0, 1, 2, 3, 4, 5, 8})
