"""Interview jobs: transcripts against DuckDB; response recovery and normalisation on built rows."""

from __future__ import annotations

import json

import pandas as pd
import pyarrow as pa
import pytest
from wardscreen.operators import interviews as iv
from wardscreen.plans import interviews as plans

from conftest import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_transcript_assembly(spark, sf):
    folder = sf_dir(sf)
    assert_same_rows(plans.transcript_assembly(spark, folder), duck(folder), iv.TRANSCRIPT_ASSEMBLY_SQL)


def test_transcript_lines_fixture(spark):
    rows = [(1, 1, "Doctor", "hi"), (1, 2, "Patient", "  \t "), (1, 3, None, " ok\n")]
    df = spark.createDataFrame(rows, "interview_id long, turn long, speaker string, text string")
    row = iv.transcript_assembly(df).first()
    assert row.transcript == "Doctor: hi\nSpeaker: ok" and row.line_count == 2


# Made-up model responses for the recovery rules.
RECOVERED = [
    ('```json\n{"notes": "x"}\n```', {"notes": "x"}),
    ('Here: {"notes":"x"} bye', {"notes": "x"}),
    ('{"red_flags":["a"', {"red_flags": ["a"]}),
    ('{"a": 1, "a": 2}', {"a": 2}),
]
FAILED = ['{"notes":"cut', '{"a":1,}', "", None]
NOT_OBJECT = [("[1]", [1]), ('1. {"a":1}', 1)]


def _responses(spark, texts):
    rows = [(i, f"2150-01-01 00:00:{i:02d}", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "interview_id long, received_at string, response string")
    return df.selectExpr("interview_id", "CAST(received_at AS TIMESTAMP_NTZ) AS received_at", "response")


def test_normalization_and_conditions(spark):
    doc = {"chief_complaint": "  ", "symptoms_reported": [" a ", None, True, 3, ""],
           "relevant_history": "not a list", "red_flags": ["x"], "notes": None, "extra": 1,
           "possible_conditions": ["flu", {"condition": "x", "confidence": " HIGH "}, {}, 3,
                                   {"rationale": "r", "confidence": "certain"}]}
    rec = iv.response_recovery(_responses(spark, [json.dumps(doc), "[1]", "oops"]))
    norm = iv.analysis_normalization(rec).collect()
    assert len(norm) == 1
    row = norm[0]
    assert row.chief_complaint is None and row.recommendation is None and row.notes == ""
    assert row.symptoms_reported == ["a", "true", "3"]
    assert row.relevant_history == [] and row.red_flags == ["x"]
    conds = [(c.condition, c.rationale, c.confidence) for c in row.possible_conditions]
    assert conds == [("flu", "", "low"), ("x", "", "high"), ("", "r", "low")]
    bad = {r.interview_id: r for r in iv.unparsed_responses(rec).collect()}
    assert bad[1].reason == "not_object" and bad[2].reason == "not_json" and bad[2].raw_response == "oops"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_results_one_per_interview(spark, sf):
    folder = sf_dir(sf)
    res = plans.analysis_records(spark, folder)
    con = duck(folder)
    expected = con.sql("SELECT count(DISTINCT interview_id) FROM model_responses").fetchall()[0][0]
    assert res.count() == expected
    assert res.where("parsed AND raw_response IS NOT NULL").count() == 0
    assert res.where("NOT parsed AND chief_complaint IS NOT NULL").count() == 0


def test_redaction_masks_identifiers_and_keeps_clinical_text(spark):
    # Identifiers below are made up for the test.
    rows = [(1, 1, "Doctor", "Call me at (11) 98765-4321 or +1 555-123-4567, mail ana.silva@example.org"),
            (1, 2, "Patient", "Born 03/07/1961, SSN 123-45-6789, card 4111 1111 1111 1111"),
            (1, 3, "Patient", "Account GB82 WEST 1234 5698 7654 32 please"),
            (1, 4, "Doctor", "Blood pressure 120/80, took 500 mg at 08:30, temperature 38.5"),
            (1, 5, None, None)]
    df = spark.createDataFrame(rows, "interview_id long, turn long, speaker string, text string")
    got = {r.turn: r for r in iv.transcript_redaction(df).collect()}
    for secret in ["98765-4321", "555-123-4567", "ana.silva@example.org", "03/07/1961", "123-45-6789",
                   "4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32"]:
        assert all(secret not in (r.text or "") for r in got.values())
    assert got[4].text == rows[3][3]
    assert (got[1].phone_count, got[1].email_count) == (2, 1)
    assert (got[2].birth_date_count, got[2].ssn_count, got[2].banking_count) == (1, 1, 1)
    assert got[5].text is None and got[5].phone_count == 0


def test_redaction_of_written_dates_and_spaced_numbers(spark):
    """Identifiers made up for the test, in the forms that people say them, and clinical numbers that look alike."""
    secrets = ["3/4/80", "March 3, 1980", "3rd of March 1980", "1980/03/04", "1980-03-04", "3 de março de 1980", "12 out. 1975",
               "Sept. 9 1961", "03.04.1980", "123 45 6789", "123-45-6789"]
    clinical = ["pressure 120/80", "120/80/95", "pain 8/10, then 5/10", "took 1/2 of 500 mg", "at 08:30 and 14.15", "38.5 degrees",
                "doses of 10-20 mg", "in March 2020 and May 1980", "3 times in 2019", "room 12/3", "pulse 80 90 110"]
    rows = [(1, i, "Patient", f"It is {t}, I think") for i, t in enumerate(secrets + clinical)]
    got = {r.turn: r for r in iv.transcript_redaction(
        spark.createDataFrame(rows, "interview_id long, turn long, speaker string, text string")).collect()}
    for i, secret in enumerate(secrets):
        assert got[i].text == "It is ####, I think", secret
        assert got[i].birth_date_count + got[i].ssn_count == 1
    assert [got[len(secrets) + i].text for i in range(len(clinical))] == [f"It is {t}, I think" for t in clinical]


def test_redaction_leaves_no_long_number(spark):
    """No masked text keeps five digits in a row or a phone's area code, whatever the patterns say."""
    import re

    df = spark.read.parquet(sf_dir("sf0.1") + "/utterances.parquet")
    rows = iv.transcript_redaction(df).collect()
    left = re.compile(r"\d{5}|\+\d|\(\d{3}\)|\d{3}[ .-]#")
    assert [r.text for r in rows if r.text and left.search(r.text)] == []
    # Each turn of the table holds one identifier at most.
    assert {sum(r[f"{k}_count"] for k in iv.REDACTION_PATTERNS) for r in rows} == {0, 1}


def test_redaction_leaves_no_pattern_in_whole_table(spark):
    import re

    df = spark.read.parquet(sf_dir("sf0.01") + "/utterances.parquet")
    out = iv.transcript_redaction(df)
    patterns = [re.compile(p) for p in iv.REDACTION_PATTERNS.values()]
    rows = out.collect()
    originals = {}
    for r in df.collect():
        originals.setdefault((r.interview_id, r.turn), set()).add(r.text)
    assert len(rows) == df.count()
    for r in rows:
        text = r.text or ""
        assert not any(p.search(text) for p in patterns), text
        if sum(r[f"{k}_count"] for k in iv.REDACTION_PATTERNS) == 0:
            assert r.text in originals[(r.interview_id, r.turn)]
