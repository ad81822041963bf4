"""The pipeline drops junk, copies and benchmark texts, masks personal data and keeps clean documents. All texts are made up."""

import numpy as np
import pytest

import corpus_pipeline
from sheetlake.llm import byte_bpe
from sheetlake.session import fresh_folder
from tests.llm.samples import prose


@pytest.fixture(scope="module")
def tables(spark):
    junk = {i: " ".join(w + "%%%" for w in prose(i, 100).split()) for i in range(150, 300)}
    texts = {i: prose(i, 100) for i in range(150)} | junk
    texts[3] = texts[2] + " end"
    texts[4] = f"{prose(4, 50)} {prose(999, 20)} {prose(5000, 50)}"
    texts[5] = texts[5] + " write to someone@mail.example.com"
    rows = [(i, t, "en", "made-up", len(t)) for i, t in texts.items()] + [(2, texts[2], "en", "made-up", 1)]
    folder = fresh_folder(spark, "corpus")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 150), 0) for i in range(0, 300, 2)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(999, 20))], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_decision_takes_effect(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    ids = sorted(r.doc_id for r in rows)
    assert len(ids) == len(set(ids))
    assert 2 in ids
    assert not {3, 4} & set(ids)
    assert sum(i >= 150 for i in ids) <= 5
    assert sum(i < 150 for i in ids) >= 143
    assert all(r.lossless for r in rows)
    tokens = byte_bpe.Vocabulary(byte_bpe.read_ranks()).tokens
    text = b"".join(tokens[t] for r in rows if r.doc_id == 5 for t in np.frombuffer(r.tokens, "<u4").tolist()).decode()
    assert text.endswith("write to [EMAIL]")


def test_stages_keep_the_columns_of_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns


def test_stages_stand_odd_rows(spark, tables):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    odd = [(1, None, None, None, None), (1, None, None, None, None), (None, "", "en", None, 0), (None, None, None, None, None), (7, "same words", None, None, 1), (7, "same words", None, None, 1), (None, "same words", None, None, 2)]
    for rows in (odd, []):
        docs = spark.createDataFrame(rows, schema)
        for name, stage in corpus_pipeline.STAGES[1:]:
            found = stage(spark, docs, tables).count()
            assert found == (len(rows) - 2 if rows and name == "near_duplicates" else len(rows))


def test_different_texts_stay_whatever_their_ids(spark, tables):
    texts = [(None, prose(1, 60)), (None, prose(2, 60)), (None, prose(2, 60)), (8, prose(3, 60)), (8, prose(4, 60)), (9, prose(4, 60))]
    docs = spark.createDataFrame([(i, t, "en", "made-up", len(t)) for i, t in texts], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tables).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(prose(1, 60), None), (prose(2, 60), None), (prose(3, 60), 8), (prose(4, 60), 8)])
