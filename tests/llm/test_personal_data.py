import re
from hashlib import sha256

import numpy as np
import pytest

from sluice.llm.personal_data import base_spans, document_personal_data, labeler_reliability, luhn, personal_data


def plain(text):
    """The base kinds by their patterns alone."""
    n = lambda m: re.sub(r"\D", "", m.group(), flags=re.A)
    return {
        "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
        "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m.group().split("."))],
        "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(n(m)) <= 19 and luhn(n(m))],
        "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(n(m)) <= 15],
    }


# Made-up texts; none of the data in them is real.
@pytest.mark.parametrize("text", [
    "", "a@b.c", "x a.b+c@d-e.f.g@h.i @j.k l@.m n@o. p@@q.r é@s.t", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4 1.2.3 4.1.2.3.4",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 11111111", "+1 (555) 010-0199. ++49 30 1234567- +1 2", "+1+2 345 678 901 +٣45678901234", "a@b.c.d@e.f..g@h.i",
])
def test_base_spans(text):
    assert base_spans(text) == plain(text)


def test_long_runs_take_linear_time():
    assert base_spans("a" * 500_000 + "@" + "1" * 4000 + "+" * 100_000 + "1" * 500_000)["email"] == []


def test_reliability_finds_the_useless_labeler():
    # Rates can be told apart when at least three labelers know something.
    rng = np.random.default_rng(2)
    truth = rng.random(5000) < 0.3
    votes = np.column_stack([np.where(rng.random(5000) < ok, truth, ~truth) for ok in (0.95, 0.9, 0.85, 0.5)]).astype(float)
    p = labeler_reliability(votes, np.ones(5000))
    assert ((p > 0.5) == truth).mean() > 0.93


def test_secrets_are_added(spark):
    token = "0123456789abcdef0123456789abcdef01234567"
    rows = [(i, f'Here token = "{token}" stands.') for i in range(20)] + [(20 + i, "Plain words with chapter-12-of-the-book inside.") for i in range(20)] + [(90, None), (91, "")]
    got = {r.doc_id: r.added for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == ["secret:14:54"] and got[25] == [] == got[90] == got[91] and len(got) == 42
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_local_phones_in_running_text(spark):
    # Made-up numbers.
    texts = ["Please call 555-123-4567 now.", "Our phone: (555) 123-4567.", "A phone (555-123-4567) rings.", "call +1 555 123 4567", "rows 12 345 678 9012 here"]
    rows = [(i, texts[i % 5]) for i in range(50)]
    got = {r.doc_id: r.added for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(5)] == [["local_phone:12:24"], ["local_phone:11:25"], ["local_phone:9:21"], [], []]


def test_documents(spark, odd_dir):
    want = []
    for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect():
        spans = plain(r.text or "")
        text = ",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found)
        want.append((r.doc_id, *map(len, spans.values()), sha256(text.encode()).hexdigest()))
    got = document_personal_data(spark, odd_dir).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(want)
    assert any("secret:" in r.spans for r in got)
