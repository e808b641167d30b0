"""Stages of the corpus pipeline on documents made up for the tests."""

import numpy as np
import pytest

import corpus_pipeline
from farebox.llm import simhash
from farebox.llm.sampling import share_package


def test_one_of_each_group_stays_when_files_are_split_anew(spark, tmp_path, monkeypatch):
    share_package(spark)
    random = np.random.default_rng(6)
    texts = [" ".join(random.choice(list("abcdefghijklmnop"), 40)) for _ in range(60)]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string") \
        .repartition(12).write.parquet(str(tmp_path / "documents"))
    setting, find = "spark.sql.files.maxPartitionBytes", simhash.near_duplicates
    before = spark.conf.get(setting)

    def find_and_split_anew(*args, **settings):
        found = find(*args, **settings)
        spark.conf.set(setting, "1k")
        return found

    monkeypatch.setattr(simhash, "near_duplicates", find_and_split_anew)
    try:
        spark.conf.set(setting, "1g")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(str(tmp_path / "documents")), "").collect()
    finally:
        spark.conf.set(setting, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(r.text for r in kept) == sorted(texts)


KIND = "doc_id long, text string, lang string, source string, n_chars long, `meta.url` string, number string, quality string, row string"


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up documents in two languages: good, bad and odd ones, copies and a key, with columns of clashing names."""
    share_package(spark)
    random = np.random.default_rng(8)
    words = {"aa": ["lorem", "ipsum", "dolor", "amet", "elit", "sed", "tempor"], "bb": ["zwyx", "kwok", "jukk", "vexx", "quhz", "hjjk", "wqz"]}
    texts = [(lang, " ".join(random.choice(pool, 60)) + ".") for _ in range(60) for lang, pool in words.items()]
    texts += [("aa", "!!! 1 $$ " * 30 + str(i)) for i in range(40)] + [("aa", texts[0][1]), ("bb", None), (None, ""), ("aa", " 12 ")]
    texts += [("aa", texts[2][1][:200] + " password: hunter2hunter2 " + texts[4][1])]
    rows = [(i, t, lang, "s", 0, "u", "n", "q", "r") for i, (lang, t) in enumerate(texts)]
    spark.createDataFrame(rows, KIND).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(not (t or "").startswith("!")), 0) for i, (_, t) in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_the_pipeline_keeps_good_documents_and_every_column(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns, name
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    good = set(range(120))
    assert good <= kept["language"] and not kept["language"] & {161, 162, 163}
    assert good <= kept["quality"] and not kept["quality"] & set(range(120, 160))
    assert kept["near-duplicates"] == kept["quality"] - {160} or kept["near-duplicates"] == kept["quality"] - {0}
    assert "hunter2" not in docs.where("doc_id = 164").first().text and docs.where("n_chars != length(text)").count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept["near-duplicates"]


def test_without_labels_or_languages_no_document_is_rejected(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{folder}/none/labels.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, f"{folder}/none").count() == docs.count()
    unnamed = docs.withColumn("lang", docs.lang.substr(9, 1)).replace("", None, ["lang"])
    assert corpus_pipeline.keep_known_languages(spark, unnamed, folder).count() == docs.count()


def test_no_stage_fails_on_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
