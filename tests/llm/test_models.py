"""Models are held against rows that they have not learned from."""

import random

import pytest

from regulens.llm.language_id import codewords, fit_languages, predict_languages
from regulens.llm.quality import fit_quality, score_quality

from . import corpora


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet").cache()


def test_languages_of_held_out_documents(spark, documents):
    known = documents.selectExpr("doc_id as id", "text", "lang")
    model = fit_languages(known.where("id % 5 != 0"), per_language=200)
    got = predict_languages(documents, model).join(documents.select("doc_id", "lang"), "doc_id").where("doc_id % 5 = 0 and not ambiguous")
    assert got.where("lang = lang_pred").count() >= 0.95 * got.count()
    odd = predict_languages(corpora.table(spark, [*corpora.odd_texts(random.Random(1)), "123 + 4", "Ж", "½ ²"]), model).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {0, 1, 2, 8, 10}
    assert all(0 <= r.score <= 1 for r in odd)
    assert predict_languages(corpora.empty(spark), model).count() == 0


def test_languages_without_or_with_one_label(spark, documents):
    known = documents.selectExpr("doc_id as id", "text", "lang")
    for rows, name in ((known.where("false"), "und"), (known.where("lang = 'de'"), "de")):
        got = predict_languages(documents.limit(20), fit_languages(rows)).select("lang_pred").distinct().collect()
        assert [r.lang_pred for r in got] == [name]


@pytest.mark.parametrize("classes", [2, 3, 4, 5, 9, 40])
def test_codewords_differ(classes):
    codes = codewords(classes)
    assert min((a != b).sum() for k, a in enumerate(codes) for b in codes[:k]) >= (1 if classes < 3 else 2)


def test_quality_of_held_out_documents(spark, documents, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").selectExpr("doc_id as id", "quality")
    model = fit_quality(documents.selectExpr("doc_id as id", "text"), labels.where("id % 3 != 1"))
    held_out = labels.where("id % 3 = 1").withColumnRenamed("id", "doc_id")
    got = score_quality(documents, model).join(held_out, "doc_id")
    assert got.where("(quality_score >= 0.5) = (quality = 1)").count() >= 0.95 * got.count()
    odd = score_quality(corpora.table(spark, corpora.odd_texts(random.Random(1))), model).collect()
    assert all(0 <= r.quality_score <= 1 for r in odd)
    assert score_quality(corpora.empty(spark), model).count() == 0


def test_quality_with_one_kind_of_label(spark, documents):
    texts = documents.selectExpr("doc_id as id", "text")
    for quality, good in ((1, True), (0, False)):
        model = fit_quality(texts, texts.selectExpr("id", f"{quality} as quality"))
        assert {r.quality_score >= 0.5 for r in score_quality(documents, model).collect()} == {good}
