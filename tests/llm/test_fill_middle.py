"""Texts arranged for filling in the middle, against slicing each text by itself, on texts made up here."""

import hashlib
import random
import re

from cabspark.llm import fill_middle

SCHEMA = "doc_id long, text string, n string, form string, output string"


def arranged(doc_id, text: str) -> tuple:
    """Units, form, prefix and middle length, and output of one text."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, len(prefix), len(middle), output


def test_outputs_equal_slicing_and_restore(spark, monkeypatch):
    monkeypatch.setattr(fill_middle, "BYTES_AT_ONCE", 500)
    rng = random.Random(3)
    parts = ["ab", "X", " ", "\n", "é", "한국", "🎉", "<", ">", "P", "<P", "S>", "<M>", "12", "\r\n", "\x00"]
    weights = [8] * 12 + [0.1, 8, 8, 2]
    texts = ["".join(rng.choices(parts, weights, k=rng.choice([0, 1, 2, 5, 40, 300]))) for _ in range(600)]
    rows = [*enumerate(texts), (None, "no id here"), (7, None), (8, "same id"), (8, "same id"), (9, "long text, " * 50_000)]
    docs = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)
    got = fill_middle.with_restored(fill_middle.fill_in_middle(docs)).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    found = sorted(((r.doc_id, r.restored, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got), key=str)
    assert found == sorted(((i, t or "", *arranged(i, t or "")) for i, t in rows), key=str)
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
