"""The stages of the corpus pipeline over invented documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operators use for columns of their own.
CLASHING = ("score", "overlap", "spans", "rest", "component_id", "kept", "n_tokens", "epoch")


def prose(rng, size):
    return " ".join("".join(rng.choices("aeinorstlm", k=rng.randint(2, 9))) for _ in range(size)).capitalize() + "."


@pytest.fixture()
def tables(spark, scratch):
    """Made up: 60 good and 30 bad documents, then a near copy, one that repeats a long
    passage, one that holds a benchmark item, and odd ones."""
    rng = random.Random(21)
    good = [prose(rng, 120) for _ in range(60)]
    bad = ["$$$ BUY NOW !!! ### " * 40 + str(n) for n in range(30)]
    item = prose(rng, 30)
    extra = [good[3] + " End.", prose(rng, 200) + " " + good[4][:400], prose(rng, 80) + " " + item, None, ""]
    rows = [(n, text, "en", f"src{n % 3}", len(text or "")) for n, text in enumerate(good + bad + extra)]
    rows.append((None, prose(rng, 90), None, None, None))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(n, int(n < 60)) for n in range(90)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, docs


def test_each_stage_takes_what_it_should(spark, tables):
    folder, docs = tables
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        left[name] = {row.doc_id: row.text for row in docs.collect()}
    assert set(range(60)) <= left["quality classifier"].keys() and not left["quality classifier"].keys() & set(range(60, 90))
    assert 90 not in left["near-duplicates"] and {3, 4, 91, 92} <= left["near-duplicates"].keys()
    assert left["repeated passages"][4] and len(left["near-duplicates"][91]) - len(left["repeated passages"][91]) >= 400
    assert left["repeated passages"].keys() - left["benchmark decontamination"].keys() == {92}
    drawn = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    assert drawn and drawn <= left["benchmark decontamination"].keys()


def test_stages_keep_columns_of_any_name_and_take_empty_tables(spark, tables):
    folder, docs = tables
    docs = docs.selectExpr("*", *(f"doc_id AS {name}" for name in CLASHING))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert all(row[column] == row.doc_id for row in kept.collect() for column in CLASHING), name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
