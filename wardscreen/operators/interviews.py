"""Interview jobs: transcripts from diarised turns, redaction, model requests and recovered analyses.

The model call itself is outside Spark: ``analysis_requests`` writes one request per interview and
the response table comes back from the batch-inference service. Only JSON recovery runs in
Python; normalising the recovered value into the seven analysis fields uses Spark's VARIANT
functions, so it stays JVM-side.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from wardscreen.functions.exprs import STRIP_PATTERN, strip_unicode
from wardscreen.functions.json_recovery import recover_series
from wardscreen.session import ship_package

DEFAULT_SPEAKER = "Speaker"
ANALYSIS_FIELDS = ["chief_complaint", "symptoms_reported", "relevant_history", "possible_conditions", "red_flags",
                   "recommendation", "notes"]
LIST_FIELDS = ["symptoms_reported", "relevant_history", "red_flags"]
CONFIDENCES = ["low", "medium", "high"]
DISCLAIMER = ("Automated summary to support professional review. It is not a diagnosis and must be checked "
              "by a qualified clinician.")
FALLBACK_NOTE = "The model response could not be read as an analysis object."
TEMPERATURE = 0.0
MAX_OUTPUT_TOKENS = 4096
PROMPT_HEAD = (
    "You are assisting a clinician. Read the consultation transcript below and answer with one JSON object "
    "with exactly these fields: chief_complaint (string), symptoms_reported (list of strings), "
    "relevant_history (list of strings), possible_conditions (list of objects with condition, rationale and "
    "confidence, one of low, medium or high), red_flags (list of strings), recommendation (string) and "
    "notes (string). Do not diagnose; list possibilities for professional review.\n\nTranscript:\n")
PROMPT_TAIL = "\n\nAnswer with the JSON object only."

CONDITION_TYPE = "array<struct<condition:string,rationale:string,confidence:string>>"

# Month names and their short forms, English and Portuguese.
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november",
          "december", "jan", "feb", "mar", "apr", "jun", "jul", "aug", "sept", "sep", "oct", "nov", "dec",
          "janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho", "agosto", "setembro", "outubro", "novembro",
          "dezembro", "fev", "abr", "mai", "ago", "set", "out", "dez"]
_MONTH, _YEAR = rf"(?:{'|'.join(MONTHS)})\b\.?", r"(?:19|20)\d{2}"
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
# A date with a two-digit year needs slashes and numbers that can be a day and a month, so that readings such as
# 120/80 and ratings such as 8/10 stay.
DATES = [rf"\d{{1,2}}[/.-]\d{{1,2}}[/.-]{_YEAR}", rf"{_YEAR}([/.-])\d{{1,2}}\1\d{{1,2}}", rf"{_DAY}/{_DAY}/\d{{2}}",
         rf"{_MONTH} {_DAY}(?:st|nd|rd|th)?,? {_YEAR}", rf"{_DAY}(?:st|nd|rd|th|º)?(?: of| de)? {_MONTH},?(?: de)? {_YEAR}"]

# Identifier patterns masked by the redaction job (Java regex), in this order: each looks at what the
# ones before it have left. Names and places are not covered.
REDACTION_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "ssn": r"\b\d{3}([- ])\d{2}\1\d{4}\b",
    "birth_date": rf"(?iu)(?<![\w/])(?:{'|'.join(DATES)})(?![\w/])",
    "banking": r"\b(?:[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|\d{4}(?:[ -]\d{4}){2,4}|\d{8,19})\b",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:(?:\(\d{2,4}\)|\b\d{2,4})[ .-]?){0,2}\b\d{3,5}[ .-]\d{4}\b",
}
MASK = "#"


# ---------------------------------------------------------------- transcripts

def _speaker(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(DEFAULT_SPEAKER)).otherwise(c)


def _line(template: str, clean: Column) -> Column:
    """The speaker-labelled line of a turn's stripped text; null when that text is empty."""
    if template == "colon":
        line = F.concat(_speaker(F.col("speaker")), F.lit(": "), clean)
    else:
        line = F.concat(F.lit("["), _speaker(F.col("speaker")), F.lit("] "), clean)
    return F.when(clean != "", line)


def transcript_lines(utterances: DataFrame, template: str = "colon") -> DataFrame:
    """One row per kept turn: stripped, non-empty text with its speaker label."""
    lines = utterances.select("interview_id", "turn", _line(template, strip_unicode("text")).alias("line"))
    return lines.where(F.col("line").isNotNull())


def _ordered_lines(lines: DataFrame) -> DataFrame:
    """Lines gathered per interview in turn order (one transcript is one document)."""
    return lines.groupBy("interview_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("turn", "line"))), lambda s: s["line"]).alias("lines"))


def transcript_assembly(utterances: DataFrame) -> DataFrame:
    """Each interview's turns as ``speaker: text`` lines; an interview with no lines gives ''.

    One aggregation over all turns: blank turns contribute a null, which the list skips, so an
    interview whose turns are all blank still gets its (empty) row.
    """
    rows = utterances.select("interview_id", F.struct("turn", _line("colon", strip_unicode("text")).alias("line"))
                             .alias("t"))
    per = rows.groupBy("interview_id").agg(
        F.collect_list(F.when(F.col("t.line").isNotNull(), F.col("t"))).alias("turns"))
    arr = F.transform(F.array_sort("turns"), lambda s: s["line"])
    return per.select("interview_id", F.array_join(arr, "\n").alias("transcript"),
                      F.size(arr).cast("int").alias("line_count"))


def transcript_redaction(utterances: DataFrame) -> DataFrame:
    """Utterances with identifiers masked, and how many of each kind were masked."""
    masked = utterances.select("interview_id", "turn", "speaker", "text")
    for kind, pattern in REDACTION_PATTERNS.items():
        masked = masked.withColumns({
            f"{kind}_count": F.coalesce(F.regexp_count("text", F.lit(pattern)), F.lit(0)).cast("int"),
            "text": F.regexp_replace("text", pattern, MASK * 4)})
    return masked


def analysis_requests(transcripts: DataFrame) -> DataFrame:
    """One model request per interview with the transcript substituted once, verbatim."""
    return transcripts.select(
        "interview_id", "transcript",
        F.concat(F.lit(PROMPT_HEAD), F.col("transcript"), F.lit(PROMPT_TAIL)).alias("prompt"),
        F.lit(TEMPERATURE).alias("temperature"), F.lit(MAX_OUTPUT_TOKENS).cast("int").alias("max_output_tokens"),
        F.array(*[F.lit(f) for f in ANALYSIS_FIELDS]).alias("response_fields"))


# ---------------------------------------------------------------- responses

def _recover_batch(texts: pd.Series) -> pd.DataFrame:
    return recover_series(texts)


# Declared non-deterministic only so that Spark evaluates it once per row: otherwise a filter on
# its result is pushed below the projection and the parser runs a second time.
_recover = pandas_udf(_recover_batch, T.StructType([T.StructField("recovered", T.StringType()),
                                                    T.StructField("is_object", T.BooleanType())])
                      ).asNondeterministic()


def response_recovery(responses: DataFrame) -> DataFrame:
    """Recovered JSON text per response and whether it is an object."""
    ship_package(responses.sparkSession)
    rec = responses.withColumn("_r", _recover(F.col("response")))
    return rec.select("interview_id", "received_at", "response", F.col("_r.recovered").alias("recovered"),
                      F.col("_r.is_object").alias("is_object"))


def _text_of(x: Column) -> Column:
    """A variant as text: strings stripped, other values as JSON text; JSON null as SQL NULL."""
    kind = F.schema_of_variant(x)
    return (F.when(x.isNull() | F.is_variant_null(x), F.lit(None).cast("string"))
            .when(kind == "STRING", strip_unicode(F.variant_get(x, "$", "string")))
            .otherwise(F.to_json(x)))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _string_list(v: Column, name: str) -> Column:
    arr = F.try_variant_get(v, f"$.{name}", "array<variant>")
    items = F.filter(F.transform(arr, _text_of), lambda s: s.isNotNull() & (s != ""))
    return F.coalesce(items, F.array().cast("array<string>"))


def _conditions(v: Column) -> Column:
    arr = F.try_variant_get(v, "$.possible_conditions", "array<variant>")

    def one(x: Column) -> Column:
        kind = F.schema_of_variant(x)
        is_obj = kind.startswith("OBJECT")
        cond_text = F.coalesce(_text_of(F.try_variant_get(x, "$.condition", "variant")), F.lit(""))
        rat_text = F.coalesce(_text_of(F.try_variant_get(x, "$.rationale", "variant")), F.lit(""))
        conf = F.lower(F.coalesce(_text_of(F.try_variant_get(x, "$.confidence", "variant")), F.lit("")))
        conf = F.when(conf.isin(CONFIDENCES), conf).otherwise(F.lit("low"))
        as_string = strip_unicode(F.variant_get(x, "$", "string"))
        return (F.when(kind == "STRING", F.struct(as_string.alias("condition"), F.lit("").alias("rationale"),
                                                  F.lit("low").alias("confidence")))
                .when(is_obj, F.struct(cond_text.alias("condition"), rat_text.alias("rationale"),
                                       conf.alias("confidence"))))

    items = F.filter(F.transform(arr, one),
                     lambda s: s.isNotNull() & ((s["condition"] != "") | (s["rationale"] != "")))
    return F.coalesce(items, F.array().cast(CONDITION_TYPE))


def normalized_fields(recovered: Column) -> list[Column]:
    """The seven analysis fields and the disclaimer from recovered JSON text."""
    v = F.try_parse_json(recovered)
    complaint = _text_of(_field(v, "chief_complaint"))
    recommendation = _text_of(_field(v, "recommendation"))
    return [
        F.when(complaint != "", complaint).alias("chief_complaint"),
        _string_list(v, "symptoms_reported").alias("symptoms_reported"),
        _string_list(v, "relevant_history").alias("relevant_history"),
        _conditions(v).alias("possible_conditions"),
        _string_list(v, "red_flags").alias("red_flags"),
        F.when(recommendation != "", recommendation).alias("recommendation"),
        F.coalesce(_text_of(_field(v, "notes")), F.lit("")).alias("notes"),
        F.lit(DISCLAIMER).alias("disclaimer"),
    ]


def analysis_normalization(recovered: DataFrame) -> DataFrame:
    """The fixed seven-field analysis for every response whose recovered value is an object."""
    objects = recovered.where(F.col("is_object"))
    return objects.select("interview_id", "received_at", *normalized_fields(F.col("recovered")))


def condition_normalization(analyses: DataFrame) -> DataFrame:
    """One row per kept condition, numbered from 1 in list order."""
    return analyses.select("interview_id", "received_at",
                           F.posexplode("possible_conditions").alias("pos", "c")).select(
        "interview_id", "received_at", (F.col("pos") + 1).cast("int").alias("condition_seq"),
        "c.condition", "c.rationale", "c.confidence")


def unparsed_responses(recovered: DataFrame) -> DataFrame:
    """Responses with no JSON object: the full original text and why."""
    failed = recovered.where(~F.col("is_object"))
    return failed.select(
        "interview_id", "received_at", F.col("response").alias("raw_response"),
        F.when(F.col("recovered").isNull(), F.lit("not_json")).otherwise(F.lit("not_object")).alias("reason"),
        F.lit(FALLBACK_NOTE).alias("notes"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """Each interview's latest response; exact repeats count once and ties go to the larger text."""
    latest = responses.groupBy("interview_id").agg(F.max(F.struct("received_at", "response")).alias("r"))
    return latest.select("interview_id", "r.received_at", "r.response")


def analysis_records(recovered: DataFrame) -> DataFrame:
    """Final analysis rows: normalised objects, or the empty fallback with the raw text kept."""
    parsed = F.col("is_object")
    fields = normalized_fields(F.col("recovered"))
    empty = {
        "chief_complaint": F.lit(None).cast("string"), "symptoms_reported": F.array().cast("array<string>"),
        "relevant_history": F.array().cast("array<string>"), "possible_conditions": F.array().cast(CONDITION_TYPE),
        "red_flags": F.array().cast("array<string>"), "recommendation": F.lit(None).cast("string"),
        "notes": F.lit(FALLBACK_NOTE), "disclaimer": F.lit(DISCLAIMER)}
    names = ANALYSIS_FIELDS + ["disclaimer"]
    cols = [F.when(parsed, f).otherwise(empty[n]).alias(n) for f, n in zip(fields, names)]
    return recovered.select("interview_id", "received_at", parsed.alias("parsed"), *cols,
                            F.when(parsed, F.lit(None).cast("string")).otherwise(F.col("response")).alias("raw_response"))


def interview_digest(analyses: DataFrame, utterances: DataFrame) -> DataFrame:
    """The values of the readable digest for each analysed interview."""
    lines = _ordered_lines(transcript_lines(utterances, template="bracket"))
    joined = analyses.join(lines, "interview_id", "left")
    return joined.select(
        "interview_id",
        F.coalesce(F.col("lines"), F.array().cast("array<string>")).alias("transcript_lines"),
        F.coalesce(F.col("chief_complaint"), F.lit("-")).alias("complaint"),
        F.when(F.size("symptoms_reported") > 0, F.array_join("symptoms_reported", ", ")).otherwise(F.lit("-"))
        .alias("symptoms"),
        F.transform("possible_conditions", lambda c: F.concat(c["condition"], F.lit(" ("), c["confidence"], F.lit(")")))
        .alias("condition_lines"),
        F.size("red_flags").cast("int").alias("red_flag_count"),
        F.coalesce(F.col("recommendation"), F.lit("-")).alias("recommendation"),
        (F.col("notes") != "").alias("show_notes"))


def digest_text(digest: DataFrame, analyses: DataFrame) -> DataFrame:
    """The digest as one text document per interview, each condition with its rationale."""
    d = digest.join(analyses.select("interview_id", "possible_conditions", "red_flags", "notes", "disclaimer"),
                    "interview_id")
    reasons = F.transform("possible_conditions", lambda c: F.when(c["rationale"] != "", F.concat(F.lit(": "), c["rationale"]))
                          .otherwise(F.lit("")))
    conditions = F.zip_with("condition_lines", reasons, lambda line, reason: F.concat(line, reason))
    text = F.concat_ws(
        "\n",
        F.lit("Transcript:"), F.array_join("transcript_lines", "\n"), F.lit(""),
        F.concat(F.lit("Chief complaint: "), F.col("complaint")),
        F.concat(F.lit("Symptoms: "), F.col("symptoms")),
        F.lit("Possible conditions:"), F.array_join(conditions, "\n"),
        F.when(F.col("red_flag_count") > 0, F.concat(F.lit("Red flags: "), F.array_join("red_flags", ", "))),
        F.concat(F.lit("Recommendation: "), F.col("recommendation")),
        F.when(F.col("show_notes"), F.concat(F.lit("Notes: "), F.col("notes"))),
        F.col("disclaimer"))
    return d.select("interview_id", text.alias("value"))


_STRIP_SQL = f"regexp_replace(text, '{STRIP_PATTERN}', '', 'g')"

# DuckDB statement of the transcript assembly, over a view named utterances.
TRANSCRIPT_ASSEMBLY_SQL = f"""
WITH kept AS (
  SELECT interview_id, turn, {_STRIP_SQL} AS clean,
         CASE WHEN speaker IS NULL OR speaker = '' THEN '{DEFAULT_SPEAKER}' ELSE speaker END AS who
  FROM utterances WHERE text IS NOT NULL),
lines AS (
  SELECT interview_id, list(who || ': ' || clean ORDER BY turn, who || ': ' || clean) AS l
  FROM kept WHERE clean <> '' GROUP BY interview_id)
SELECT i.interview_id, coalesce(array_to_string(l, chr(10)), '') AS transcript,
       CAST(coalesce(len(l), 0) AS INTEGER) AS line_count
FROM (SELECT DISTINCT interview_id FROM utterances) i LEFT JOIN lines USING (interview_id)
"""
