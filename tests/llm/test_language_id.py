"""Language identification on made-up texts whose languages differ in their letters and endings."""

from __future__ import annotations

import random

import pytest

from tidemark.llm.language_id import find_languages, train_centroids

SOUNDS = {"north": ["skå", "ned", "blør", "hvit", "gjen"], "south": ["ama", "elo", "ina", "ora", "che"], "east": ["дом", "ров", "ный", "пел", "ска"]}


def _texts(language, count, seed):
    rng = random.Random(seed)
    return [(" ".join("".join(rng.choices(SOUNDS[language], k=2)) for _ in range(rng.randrange(3, 60))), language) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [row for language in SOUNDS for row in _texts(language, 80, 1)]
    rows += [(None, "north"), ("ama elo", None), ("", "south"), ("123", "east")]
    return train_centroids(spark.createDataFrame(rows, "text string, lang string"), sample=60)


def test_held_out_texts(spark, model):
    rows = [row for language in SOUNDS for row in _texts(language, 50, 2)]
    found = find_languages(spark.createDataFrame(rows, "text string, lang string"), model, must_choose=True).collect()
    assert len(found) == len(rows)
    assert all(r.language == r.lang and 0 < r.similarity <= 1 for r in found)
    assert sum(r.rejected for r in found) <= 0.1 * len(rows)


def test_odd_texts(spark, model):
    long = "Ama ELO ina " * 200_000
    # further columns have the names that the operator uses itself
    rows = [(1, None, "a"), (2, "", "b"), (3, "12 + 3 = 15 ...", "c"), (4, long, "d"), (5, "ζήτω ελευθερία", "e"), (5, "ζήτω ελευθερία", "e")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, near string")
    found = {r.doc_id: (r.language, r.rejected) for r in find_languages(docs, model).collect()}
    assert found == {1: ("und", True), 2: ("und", True), 3: ("und", True), 4: ("south", False), 5: ("und", True)}
    forced = {r.doc_id: r for r in find_languages(docs, model, must_choose=True).collect()}
    assert forced[5].language in SOUNDS and forced[5].rejected and forced[3].language == "und" and forced[3].similarity == 0


def test_nothing_to_learn_from(spark):
    empty = train_centroids(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([("ama elo",)], "text string")
    assert [tuple(r) for r in find_languages(docs, empty, must_choose=True).select("language", "similarity").collect()] == [("und", 0.0)]
    assert find_languages(docs.limit(0), empty).count() == 0
