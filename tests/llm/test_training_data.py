"""Classifiers, conversations and embeddings on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardscreen.llm import conversations, embedding_dedup, language_id, quality, toxicity
from wardscreen.sources.tables import read_table

SYLLABLES = {"en": ["the", "ing", "and", "ly", "wh", "er"], "de": ["sch", "ung", "ein", "ß", "pf", "ich"]}


def _text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang, rng.randint(3, 200)), lang) for i in range(300) for lang in [("en", "de")[i % 2]]]
    odd = [(1000, None, "en"), (1001, "", None), (1002, "12 .. !", "de"), (1003, "Ж", None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 150 or doc_id >= 1000"))
    got = {r.doc_id: r for r in language_id.predict_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[150:])
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3 and got[1003].lang_pred in ("en", "de")
    least = language_id.least_margins(docs.where("doc_id >= 150"), model)
    kept = language_id.documents_in_known_languages(docs, model, least)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(300), 1003}
    none = language_id.fit_languages(docs.where("false"))
    assert {r.lang_pred for r in language_id.predict_languages(docs, none).collect()} == {"und"}


def test_margins_come_from_all_labelled_texts(spark):
    rng = random.Random(3)
    learnt = [(i, _text(rng, lang, 40), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    columns = "doc_id long, text string, lang string"
    model = language_id.fit_languages(spark.createDataFrame(learnt, columns))
    ids = [r.id for r in spark.range(1000, 2000).orderBy(F.xxhash64("id")).collect()]
    # Made up for the test: texts whose ids have high hashes are partly in the other language.
    rows = [(i, _text(rng, "en", 40) if n < 700 else _text(rng, "en", 24) + " " + _text(rng, "de", 16), "en")
            for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, columns)
    kept = language_id.documents_in_known_languages(docs, model, language_id.least_margins(docs, model))
    assert kept.count() >= 980


def test_languages_are_learnt_from_all_labelled_texts(spark):
    rng = random.Random(4)
    ids = [r.id for r in spark.range(0, 1600).orderBy(F.xxhash64("id")).collect()]
    # Made up for the test: German texts whose ids have high hashes are written with other syllables.
    rows = [(i, "".join(rng.choice(["ä", "ö", "qu", "zz"]) for _ in range(60)) if n % 2 and n >= 1300
             else _text(rng, ("en", "de")[n % 2], 30), ("en", "de")[n % 2]) for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.predict_languages(docs, language_id.fit_languages(docs)).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() == 1600
    assert found.where("text rlike 'zz'").agg(F.min("score")).first()[0] > 0.9


def test_texts_in_unlearnt_languages_go(spark, tables_dir):
    # Sentences made up for the test; the corpus is labelled with English, French, German and Spanish.
    unlearnt = [
        "Сегодня утром жители города собрались на площади, чтобы обсудить новые правила движения.",
        "Dzisiaj rano mieszkańcy miasta zebrali się na rynku, aby omówić nowe zasady ruchu drogowego.",
        "Tänä aamuna kaupungin asukkaat kokoontuivat torille keskustelemaan uusista liikennesäännöistä.",
        "今天早上，市民们聚集在广场上，讨论新的交通规则，并提出了自己的意见。",
        "Bu sabah şehir sakinleri yeni trafik kurallarını tartışmak için meydanda toplandı."]
    short = ["Yes.", "Good morning", "Guten Tag", "Bonjour", "Gracias"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    added = spark.createDataFrame([(-1 - i, None, t) for i, t in enumerate([*unlearnt, *short])], docs.schema)
    kept = corpus_pipeline.known_language(spark, docs.unionByName(added), tables_dir)
    assert {r.text for r in kept.where("doc_id < 0").collect()} == set(short)
    assert kept.where("doc_id >= 0").count() >= 0.99 * docs.where(r"text rlike '\\p{L}'").count()


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = _text(rng, "en", rng.randint(20, 150))
        rows.append((i, words if i % 2 else words.upper().replace(" ", "!! "), i % 2))
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, q) for i, _, q in rows[:200]), (5000, 1), (900, 0), (None, 1), (3, None)],
                                   "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == q for i, _, q in rows[200:]]) > 0.95
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels.where("false"))).collect()} == {0.5}


def test_counterfactuals_free_neutral_mentions(spark):
    """Made-up sentences in which one group is named mostly in toxic ones."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = _text(rng, "en", 12).split()
        if toxic:
            words.append(rng.choice(["zorgish", "vlemmy"]))
        words.append("muslims" if rng.random() < (0.8 if toxic else 0.1) else "christians")
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    mentions = [(1000, "muslims the and"), (1001, "christians the and"), (1002, None), (1003, "vlemmy")]
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), *mentions], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows[:400]], "doc_id long, toxic int")

    def scores(weight: float) -> dict:
        model = toxicity.fit_toxicity(docs, labels, counterfactual=weight)
        return {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}

    plain, fair = scores(0.0), scores(10.0)
    assert np.mean([(fair[i] >= 0.5) == bool(x) for i, _, x in rows[400:]]) > 0.97
    assert abs(fair[1000] - fair[1001]) < 0.3 * abs(plain[1000] - plain[1001])
    assert fair[1000] < 0.5 < fair[1003] and 0 <= fair[1002] <= 1


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns.
    talk = [("user", "hello"), ("assistant", "hi"), ("user", "why?"), ("assistant", None)]
    rows = [(c, t, *talk[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1), (5, 3)) for t in range(n)]
    rows += [(6, 0, "user", "hello"), (6, 1, "assistant", "other"), (6, 1, "assistant", "other"), (None, 0, "user", "x")]
    got = {r.conv_id: r for r in conversations.maximal_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {i: (r.n_turns, r.copies) for i, r in got.items()} == {2: (4, 2), 6: (2, 1)}
    assert got[6].text == "<|user|>\nhello\n<|end|>\n<|assistant|>\nother\n<|end|>"


def test_long_conversations_are_compared_and_rendered_in_parts(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PART_TURNS", 4)
    # Made-up chat turns. The second log begins the first, the third leaves it at turn 6, the fourth has no numbers.
    rows = [(c, t, "user", f"turn {t}" if c != 3 or t < 6 else "else") for c, n in ((1, 11), (2, 9), (3, 8)) for t in range(n)]
    rows += [(4, None, None, None), (4, None, "user", "a"), (4, 0, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.part): r for r in conversations.maximal_conversations(turns).collect()}
    assert {k: r.n_turns for k, r in got.items()} == {(1, 0): 11, (1, 1): 11, (1, 2): 11, (3, 0): 8, (3, 1): 8, (4, 0): 3}
    assert [line for k in range(3) for line in got[1, k].text.split("\n") if line.startswith("turn")] == [
        f"turn {t}" for t in range(11)]
    assert conversations.maximal_conversations(turns.limit(0)).count() == 0


def test_codes_of_wide_vectors_are_learned(spark):
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(256, 256)) * np.linspace(1, 0.05, 256)
    centres = rng.normal(size=(300, 256))
    vectors = np.array([c + rng.normal(size=256) * rng.uniform(0, 0.4) for c in centres for _ in range(4)]) @ spread.T
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    learned, start = (np.abs(unit @ embedding_dedup.learn_rotation(unit, n)).sum() for n in (30, 0))
    assert learned > 1.01 * start
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")).collect()}
    found = np.array([got[i] for i in range(len(unit))])
    assert (found <= links).all() and links.sum() > 1_000 and found.sum() >= 0.98 * links.sum()


@pytest.mark.parametrize("tile", [4_096, 20])
def test_near_vectors_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 32))
    vectors = [c + rng.normal(size=32) * rng.uniform(0, 0.3) for c in centres for _ in range(rng.integers(1, 9))]
    vectors += [centres[0] + rng.normal(size=32) * 0.05 for _ in range(80)]
    rows = [(3 * i, v.tolist()) for i, v in enumerate(vectors)] + [(3 * len(vectors), (vectors[0] * 1e-200).tolist())]
    odd = [(9001, None), (9002, []), (9003, [0.0] * 32), (9004, [None] + [1.0] * 31), (9005, [float("nan")] * 32)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows]) / np.abs([v for _, v in rows]).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i, _ in rows])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    assert embedding_dedup.near_duplicates(spark.createDataFrame(odd[:2], "vec_id long, embedding array<double>")).count() == 2


def test_equal_vectors_are_compared_as_one(spark):
    """Made-up vectors: 30,000 copies of one and 3 of a near one; all pairs would be hundreds of millions."""
    base = np.random.default_rng(2).normal(size=16)
    near = base + 0.05
    rows = [(i, (near if i % 10_001 == 5 else base).tolist()) for i in range(30_003)]
    rows += [(40_000, [1.0, 2.0]), (40_001, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = embedding_dedup.near_duplicates(vectors).groupBy("n_links", "component_id").count().collect()
    assert {tuple(r) for r in got} == {(30_002, 0, 30_003), (0, 40_000, 1), (0, 40_001, 1)}


def test_repeated_vector_ids_and_clashing_columns_do_not_matter(spark):
    rows = [(1, [1.0, 0.0], 5), (1, [0.0, 1.0], 6), (2, [0.1, 1.0], 7), (3, [1.0, 0.1], 8), (None, [1.0, 0.1], 9)]
    for order in (rows, rows[::-1]):
        vectors = spark.createDataFrame(order, "vec_id long, embedding array<float>, copies long")
        got = embedding_dedup.near_duplicates(vectors).orderBy("vec_id").collect()
        assert [tuple(r) for r in got] == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
