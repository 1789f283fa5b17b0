"""Archive expansion, classification, signatures, workbook reading and ingestion on built files."""

from __future__ import annotations

import io
import zipfile

import pytest

from wardscreen.plans import uploads


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _sheet(rows: list[list[str | None]]) -> bytes:
    out = []
    for r, row in enumerate(rows, start=1):
        cells = "".join(f'<c r="{chr(65 + i)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                        for i, v in enumerate(row) if v is not None)
        out.append(f'<row r="{r}">{cells}</row>')
    return f"<worksheet><sheetData>{''.join(out)}</sheetData></worksheet>".encode()


def workbook(sheets: dict[str, list[list[str | None]]]) -> bytes:
    """A minimal made-up OOXML workbook with inline strings."""
    names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
    rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
    members = {"xl/workbook.xml": f'<workbook xmlns:r="r"><sheets>{names}</sheets></workbook>'.encode(),
               "xl/_rels/workbook.xml.rels": f"<Relationships>{rels}</Relationships>".encode()}
    for i, rows in enumerate(sheets.values(), 1):
        members[f"xl/worksheets/sheet{i}.xml"] = _sheet(rows)
    return _zip(members)


def _archives(spark, files: dict[str, bytes]):
    rows = [(p, c) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, content binary")


def test_ingest_survives_damaged_members_and_repeated_archives(spark, tmp_path):
    """Made-up hostile uploads: every member has one outcome, and bad ones leave the others alone."""
    book = workbook({"vitals": [["charttime", "heart_rate", "heart_rate"], ["45000", "130", "70"]]})
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("good.xlsx", book)
        zf.writestr("bad.xlsx", book + b"tail of the damaged member")
        zf.writestr("1: notes.txt", b"hi")
        zf.writestr("v.mp4", b"\x00\x00\x00\x18ftyp" + b"video" * 1000)
        zf.writestr("locked.xlsx", book)
        at = zf.getinfo("bad.xlsx").header_offset + 60
    content = bytearray(packed.getvalue())
    content[at:at + 40] = bytes(40)
    # Set the encryption flag of the last member, in its own header and in the directory.
    for mark, flag in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        content[content.rindex(mark) + flag] |= 1
    arch = _archives(spark, {"a.zip": bytes(content), "b.zip": bytes(content)})
    out = uploads.ingest(arch, str(tmp_path / "hostile")).collect()
    want = {("good.xlsx", "processed", None), ("bad.xlsx", "error", "damaged_member"),
            ("1: notes.txt", "ignored", None), ("v.mp4", "pending", "awaiting_detections"),
            ("locked.xlsx", "error", "damaged_member")}
    assert len(out) == 10
    for name in ("a.zip", "b.zip"):
        assert {(r.member_path, r.outcome, r.reason) for r in out if r.archive_path == name} == want
    vitals = spark.read.parquet(str(tmp_path / "hostile" / "patient_inputs" / "vitals")).collect()
    assert [(v.heart_rate, str(v.charttime)) for v in vitals] == [(70.0, "2023-03-15 00:00:00")]
    staged = spark.read.parquet(str(tmp_path / "hostile" / "members"))
    assert staged.where("member_path = 'v.mp4' and (content is not null or length(head) > 12)").count() == 0


def _small_models(spark):
    """Models fitted on a made-up cohort: a normal cloud per domain."""
    import datetime as dt

    import numpy as np

    from wardscreen.operators import models as m

    rng = np.random.default_rng(5)
    base = dt.datetime(2150, 1, 1)
    keys = {"vital_signs": (lambda i: (i, i, i, base + dt.timedelta(minutes=i)),
                            "subject_id long, hadm_id long, stay_id long, charttime timestamp_ntz"),
            "prescriptions": (lambda i: (i, i, (base + dt.timedelta(days=i)).date()),
                              "subject_id long, hadm_id long, day date"),
            "transfers": (lambda i: (i, i), "subject_id long, hadm_id long")}
    sets = {}
    for d, (key_of, key_schema) in keys.items():
        feats = m.DOMAIN_FEATURES[d]
        x = np.abs(rng.normal(loc=3.0, size=(300, len(feats))))
        sets[d] = spark.createDataFrame([(*key_of(i), *map(float, x[i])) for i in range(300)],
                                        key_schema + ", " + ", ".join(f"{f} double" for f in feats))
    return m.fit_models(sets, trees=10)


def _packed_workbook(sheet: bytes) -> bytes:
    """A made-up workbook whose vitals sheet is the given XML, compressed."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        with zipfile.ZipFile(io.BytesIO(workbook({"vitals": []}))) as plain:
            for name in plain.namelist():
                zf.writestr(name, sheet if name.endswith("sheet1.xml") else plain.read(name))
    return out.getvalue()


def _numbered(*numbers: int) -> bytes:
    rows = "".join(f'<row r="{n}"><c r="A{n}" t="inlineStr"><is><t>{v}</t></is></c></row>'
                   for n, v in zip(numbers, ["heart_rate", "130", "131"]))
    return f"<worksheet><sheetData>{rows}</sheetData></worksheet>".encode()


def test_hostile_workbooks_leave_the_others_alone(spark, tmp_path):
    """Made-up hostile files: absurd row numbers, a sheet that unpacks beyond the limit, one element too often."""
    huge = b"<worksheet><!--" + b" " * 600_000_000 + b"--></worksheet>"
    files = {"sound.xlsx": _packed_workbook(_numbered(1, 3, 1_048_576)), "absurd.xlsx": _packed_workbook(_numbered(1, 10**12)),
             "backwards.xlsx": _packed_workbook(_numbered(2, 1)), "huge.xlsx": _packed_workbook(huge),
             "wide.xlsx": _packed_workbook(b"<worksheet><sheetData><row>" + b"<c/>" * 1_100_000 + b"</row></sheetData></worksheet>")}
    out = uploads.ingest(_archives(spark, {"up.zip": _zip(files)}), str(tmp_path / "ingest")).collect()
    assert {r.member_path: (r.outcome, r.reason) for r in out} == {
        name: ("processed", None) if name == "sound.xlsx" else ("error", "unreadable_workbook") for name in files}
    vitals = spark.read.parquet(str(tmp_path / "ingest" / "patient_inputs" / "vitals")).collect()
    assert {(v.row_seq, v.heart_rate) for v in vitals} == {(2, 130.0), (1_048_575, 131.0)}
