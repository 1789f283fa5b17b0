"""Spellings of drug names against comparing every pair of names."""

from __future__ import annotations

import collections
import os
import re

import pandas as pd
import pytest

from conftest import data_root
from wardscreen.operators.drug_names import drug_name_groups


def _entries(name: str) -> set[str]:
    less_one = {name[:i] + name[i + 1:] for i in range(len(name))} if sum(c.isalpha() for c in name) >= 6 else set()
    return {name} | less_one


def plain_groups(names: list[str | None]) -> set[tuple]:
    counts = collections.Counter(re.sub(r"\s+", " ", n.strip()).lower() for n in names if n and n.strip())
    entries, digits = {n: _entries(n) for n in counts}, {n: re.findall(r"\d+", n) for n in counts}
    right = {}
    for name, count in counts.items():
        near = [(counts[o], o) for o in counts if digits[o] == digits[name] and entries[o] & entries[name]]
        right[name] = max(near)[1] if max(near)[0] >= 5 * count else name
    out = set()
    for name, count in counts.items():
        drug = name
        while right[drug] != drug:
            drug = right[drug]
        out.add((name, drug, count))
    return out


def test_made_up_spellings(spark, tmp_path):
    """Names misspelled for the test: letters lost, doubled, replaced and moved, and a misspelling of a misspelling."""
    names = (["Metoprolol"] * 60 + ["  metoprolol "] * 5 + ["Metoprolo"] * 2 + ["metropolol", "Metoprrolol", "metaprolol"]
             + ["metoproolo"] + ["Heparin 5 mg tab"] * 30 + ["heparin 50 mg tab", "heparn 5 mg tab", "Heparin  5 mg\ttab"]
             + ["Zinc"] * 20 + ["Zin", "zincc"] + [None, "", "  "] + ["abcdefgh"] * 50 + ["abcdefg"] * 10 + ["abcdef"] * 2)
    found = {tuple(r) for r in drug_name_groups(spark.createDataFrame([(n,) for n in names], "drug string"), str(tmp_path)).collect()}
    assert found == plain_groups(names)
    drugs = {spelling: drug for spelling, drug, _ in found}
    assert drugs["metaprolol"] == drugs["metoprrolol"] == "metoprolol" and drugs["abcdef"] == "abcdefgh"
    assert drugs["heparin 50 mg tab"] == "heparin 50 mg tab" and drugs["zincc"] == "zincc"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_names(spark, folder, tmp_path):
    path = os.path.join(data_root(), folder, "prescriptions.parquet")
    if not os.path.exists(path):
        pytest.skip("no such table")
    found = [tuple(r) for r in drug_name_groups(spark.read.parquet(path), str(tmp_path)).collect()]
    expected = plain_groups([n if isinstance(n, str) else None for n in pd.read_parquet(path)["drug"]])
    assert len(found) == len(expected) and set(found) == expected
