"""Empty tables, and the whole pipeline over a small made-up corpus with unusual rows."""

import pytest

import corpus_pipeline
from spendlens.llm.benchmark_overlap import with_benchmark_overlap
from spendlens.llm.language import fit_languages, with_language
from spendlens.llm.personal_data import with_personal_data
from spendlens.llm.prefix_fingerprints import edit_fingerprints
from spendlens.llm.quality import fit_quality, with_quality
from spendlens.llm.token_files import token_index, write_tokens


def test_empty_tables(spark, make_documents, texts, tmp_path):
    documents = make_documents(texts)
    none = documents.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert edit_fingerprints(none).count() == 0
    assert with_personal_data(none).count() == 0
    assert with_language(none, fit_languages(none)).count() == 0
    assert {row.score for row in with_quality(documents, fit_quality(documents, labels)).collect()} == {0.5}
    assert all(row.overlap.n_hit == 0 for row in with_benchmark_overlap(documents, benchmark).collect())
    write_tokens(none, str(tmp_path / "tokens"))
    assert token_index(spark, str(tmp_path / "tokens")).count() == 0


@pytest.fixture
def corpus(spark, make_documents, texts, tmp_path):
    """Every fifth document of the made-up corpus is labelled bad and shouted; one holds a benchmark item."""
    spoiled = {key: text.upper().replace(" ", "!! ") if text and key < 130 and key % 5 == 0 else text for key, text in texts.items()}
    item = " ".join(f"question{x}" for x in range(15))
    spoiled[301] = item + " and its answer"
    make_documents(spoiled).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(key, int(key % 5 > 0)) for key in range(130)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_stages_keep_what_they_should(spark, corpus, tmp_path):
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = [{row.doc_id for row in documents.collect()}]
    for place, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, documents, corpus)
        if place < 4:
            assert result.columns == documents.columns, name
        result.write.parquet(str(tmp_path / str(place)))
        documents = spark.read.parquet(str(tmp_path / str(place)))
        kept.append({row.doc_id for row in documents.collect()})
        assert kept[-1] <= kept[-2], name
    bad = {key for key in kept[0] if key < 130 and key % 5 == 0}
    assert not kept[1] & bad and len(kept[0] - kept[1] - bad) < 5
    assert len(kept[1] - kept[2]) > 20  # most of the 40 copies of documents 0 to 6
    assert kept[2] - kept[3] == {301}
    assert kept[5] == kept[4]


def test_pipeline_keeps_columns_of_any_name(spark, corpus):
    names = ["score", "Doubled", "overlap", "mixed", "copies", "_copies", "col"]
    documents = spark.read.parquet(f"{corpus}/documents.parquet").selectExpr("*", *[f"doc_id as {name}" for name in names])
    for _, stage in corpus_pipeline.STAGES[:4]:
        result = stage(spark, documents, corpus)
        assert result.columns == documents.columns
        assert result.where("score != doc_id or doubled != doc_id or overlap != doc_id or mixed != doc_id or copies != doc_id").count() == 0


def test_pipeline_of_no_documents(spark, corpus):
    documents = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, corpus).count() == 0
