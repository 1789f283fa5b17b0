"""Interview search against the BM25 formula over plain word lists."""

from __future__ import annotations

import collections
import math
import os
import unicodedata

import pandas as pd
import pytest

from conftest import data_root
from wardscreen.operators.search import index_interviews, search_interviews
from wardscreen.plans import interviews as plans


def _words(text) -> list[str]:
    text = unicodedata.normalize("NFC", text).lower() if isinstance(text, str) else ""
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return kept.split(" ")


def plain_search(rows, terms) -> list[tuple]:
    words = collections.defaultdict(collections.Counter)
    for interview, text in rows:
        words[interview].update(w for w in _words(text) if w)
    terms = {unicodedata.normalize("NFC", t).lower() for t in terms}
    mean = sum(c.total() for c in words.values()) / max(1, len(words))
    scores = []
    for interview, count in words.items():
        matched = sorted(t for t in terms if count[t])
        score = 0.0
        for t in matched:
            n = sum(1 for c in words.values() if c[t])
            score += (math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * count[t]
                      / (count[t] + 1.2 * (0.25 + 0.75 * count.total() / mean)))
        if matched:
            scores.append((-round(score, 6), interview, matched))
    return [(rank, interview, -score, matched) for rank, (score, interview, matched) in enumerate(sorted(scores), start=1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_interviews(spark, folder):
    folder = os.path.join(data_root(), folder)
    if not os.path.exists(folder):
        pytest.skip("no such tables")
    table = pd.read_parquet(os.path.join(folder, "utterances.parquet"))
    found = [tuple(r) for r in plans.interview_search(spark, folder).orderBy("search_rank").collect()]
    assert found == plain_search(zip(table["interview_id"], table["text"]), ["chest", "dizzy", "febre"])
    assert found


def test_accents_case_and_word_ends(spark, tmp_path):
    """Made-up turns: accents typed either way, words inside others, nulls and repeated rows."""
    rows = [(1, "Dor no peito, FÉBRE!"), (2, "fébre febre"), (3, "febres e febrefebre"), (4, None), (5, "febre2 febre"),
            (5, "febre2 febre"), (6, ""), (7, "febre-alta")]
    index_interviews(spark.createDataFrame(rows, "interview_id long, text string"), str(tmp_path / "some"))
    for terms in (["Fébre"], ["febre", "FEBRE", "peito"], ["fébre", "febre2"], ["absent"], []):
        found = [tuple(r) for r in search_interviews(spark, str(tmp_path / "some"), terms).orderBy("search_rank").collect()]
        assert found == plain_search(rows, terms)
    index_interviews(spark.createDataFrame([], "interview_id long, text string"), str(tmp_path / "none"))
    assert search_interviews(spark, str(tmp_path / "none"), ["febre"]).count() == 0
