"""The corpus pipeline on a small made-up corpus, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def _folder(spark, path, documents, labels, schema=SCHEMA) -> str:
    spark.createDataFrame(documents, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def _prose(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(["river", "stone", "light", "garden", "winter", "letter", "music", "window"]) + draw.choice(["", "s", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(7)
    good = [(i, _prose(draw, 90), "en", draw.choice(["a", "b", None])) for i in range(60)]
    junk = [(100 + i, " ".join(draw.choice(["$$$", "!!", "click", "xx9"]) for _ in range(60)), "en", "a") for i in range(30)]
    shared = _prose(draw, 70)
    odd = [
        (200, good[0][1], "en", "b"), (201, f"{shared}\n{_prose(draw, 80)}", "en", "a"), (202, f"{shared}\n{_prose(draw, 80)}", "en", "a"),
        (203, shared, "en", "a"), (None, _prose(draw, 80), None, None), good[5], (5, _prose(draw, 85), "en", "a"),
    ]
    return good + junk + odd


def test_stages_in_turn(spark, documents, tmp_path):
    labels = [(i, 1) for i in range(40)] + [(100 + i, 0) for i in range(20)]
    folder = _folder(spark, tmp_path, documents, labels)
    kept, texts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in pipeline.STAGES[:3]:
        kept = spark.createDataFrame(stage(spark, kept, folder).collect(), SCHEMA)
        texts.append([(r.doc_id, r.text) for r in kept.collect()])
    good, cleaned, single = texts
    assert not any(i and 100 <= i < 200 for i, _ in good) and len(good) == len(documents) - 30
    # 203 was nothing but a passage that others have too; 202 lost that passage.
    assert 203 not in dict(cleaned) and "\n" in dict(cleaned)[201] and "\n" not in dict(cleaned)[202]
    # Of two equal documents one stays, as does the one without an ID; both texts of ID 5 stay, once each.
    ids = [i for i, _ in single]
    assert 200 not in ids and 0 in ids and None in ids and ids.count(5) == 2
    packed = pipeline.run(spark, folder)
    assert packed.count() > 0 and packed.where("length > 4096").count() == 0


def test_empty_tables(spark, tmp_path):
    assert pipeline.run(spark, _folder(spark, tmp_path, [], [], SCHEMA + ", n_chars long")).count() == 0
