"""Personal data in texts: strict patterns, and further spans by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual form are found by
pattern and checks. For looser candidates (secrets, spelled-out addresses, local phone numbers) no
single rule is right, so three labelers vote on each: the shape of the span, a list of words that
announce such data nearby, and the characters around it. How reliable each labeler is, is estimated
by expectation-maximisation from how they agree over the whole corpus. A classifier over votes and
features of the span is then fitted to the estimated labels and decides.

Votes and features are yes-or-no, so the corpus reaches the driver as one count per combination.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read_table, stored

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "written_email", "local_phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_CANDIDATES = {
    "secret": re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{16,}"),
    "written_email": re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63})+"),
    "local_phone": re.compile(r"(?<![0-9+])(?<![0-9][ ./-])(?:\([0-9]{3,5}\)[ ./-]?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9]|[ .-][0-9])"),
}
_SHAPES = {
    "secret": re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]{24,}"),
    "written_email": re.compile(r".*[ \])](?:com|org|net|edu|de|fr|es|info)", re.I | re.S),
    "local_phone": re.compile(r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}"),
}
# Words that announce personal data or secrets shortly before them.
_ANNOUNCED = {
    "secret": re.compile(r"\b(?:token|secret|password|passwd|key|apikey|api_key|auth|bearer|credential)s?\b", re.I),
    "written_email": re.compile(r"\b(?:mail|email|e-mail|contact|write|address)\b", re.I),
    "local_phone": re.compile(r"\b(?:phone|tel|telephone|call|fax|mobile|cell)\b", re.I),
}
_OPENED = re.compile(r"(?:[=:]\s?[\"']?|[\"'(<])$")
N_VOTES, N_FEATURES = 3, 5  # the first three features are the votes
REACH = 24


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks left and right of each @, so that long runs of letters are read once."""
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        m = _DOMAIN.match(text, at) if start < at else None
        if m:
            yield start, m.end()
        done = m.end() if m else at + 1
        at = text.find("@", done)


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans in characters of each base kind: leftmost matches that pass the kind's check."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    return {
        "email": list(emails(text)),
        "ip": [m.span() for m in _IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m.group().split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := digits(m)) <= 19 and luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15] if "+" in text else [],
    }


def candidates(text: str, base: dict[str, list[tuple[int, int]]]) -> Iterator[tuple[str, int, int, int]]:
    """(kind, start, end, features) of looser spans that touch no base span; features are bits."""
    taken = sorted(s for spans in base.values() for s in spans)
    for kind, pattern in _CANDIDATES.items():
        if kind == "written_email" and "at)" not in text and "at]" not in text:
            continue
        following = 0
        for m in pattern.finditer(text):
            while following < len(taken) and taken[following][1] <= m.start():
                following += 1
            if any(a < m.end() and b > m.start() for a, b in taken[following:following + 2]):
                continue
            before, span = text[max(0, m.start() - REACH):m.start()], m.group()
            flags = (_SHAPES[kind].fullmatch(span), _ANNOUNCED[kind].search(before), _OPENED.search(before),
                     len(set(span)) >= 10, len(span) >= 32)
            yield kind, m.start(), m.end(), sum(1 << i for i, f in enumerate(flags) if f)


def labeler_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row of ``votes`` is personal data, by expectation-maximisation over the
    labelers' hit and false-alarm rates. It starts from the share of votes."""
    p = np.clip(votes.mean(1), 0.05, 0.95)
    for _ in range(rounds):
        yes, no = p * counts, (1 - p) * counts
        hit = (yes @ votes + 1.6) / (yes.sum() + 2)  # as if two spans of each class had been seen before
        false = (no @ votes + 0.4) / (no.sum() + 2)
        prior = (yes.sum() + 1) / (counts.sum() + 2)
        odds = np.log(prior / (1 - prior)) + votes @ np.log(hit / false) + (1 - votes) @ np.log((1 - hit) / (1 - false))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def span_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression (the last is the bias), by Newton's method with a small penalty."""
    x = np.column_stack((features, np.ones(len(features))))
    w = np.zeros(x.shape[1])
    share = counts / counts.sum()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (share * (p - target)) + 0.01 * w)
    return w


def accepted_features(counts: dict[tuple[str, int], int]) -> dict[str, list[int]]:
    """For each kind, the combinations of features that the classifier takes for personal data.
    ``counts`` has the number of candidates of each kind and combination."""
    accepted = {}
    for kind in ADDED_KINDS:
        own = {k[1]: n for k, n in counts.items() if k[0] == kind}
        codes = np.array(sorted(own), int)
        if len(codes):
            bits = (codes[:, None] >> np.arange(N_FEATURES)) & 1
            n = np.array([own[c] for c in codes], float)
            w = span_classifier(bits, labeler_reliability(bits[:, :N_VOTES], n), n)
            accepted[kind] = codes[(bits @ w[:-1] + w[-1] > 0) & (bits[:, :N_VOTES].sum(1) > 0)].tolist()
    return accepted


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base`` and
    ``added``, where the last two list spans as ``kind:start:end``, by kind and start.

    Positions count characters, the end is exclusive. Null and empty texts have no spans. Every row is
    searched on its own; other columns are ignored."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, loose = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                found = base_spans(text)
                counts.append([len(found[k]) for k in BASE_KINDS])
                base.append([f"{k}:{a}:{b}" for k in BASE_KINDS for a, b in found[k]])
                loose.append([{"kind": k, "span": f"{k}:{a}:{b}", "features": f} for k, a, b, f in candidates(text, found)])
            columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(len(BASE_KINDS))]
            kind = pa.struct([("kind", pa.string()), ("span", pa.string()), ("features", pa.int32())])
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(base, pa.list_(pa.string())), pa.array(loose, pa.list_(kind))],
                                             names=[id_col, *(f"n_{k}" for k in BASE_KINDS), "base", "loose"])

    id_type = docs.schema[id_col].dataType.simpleString()
    found = stored(docs.select(id_col, text_col).mapInArrow(
        search, f"`{id_col}` {id_type}, {', '.join(f'n_{k} long' for k in BASE_KINDS)}, base array<string>, "
                "loose array<struct<kind: string, span: string, features: int>>"), "spans")
    counted = found.select(F.explode("loose").alias("c")).groupBy("c.kind", "c.features").count().collect()
    accepted = accepted_features({(r[0], r[1]): r[2] for r in counted})

    def is_accepted(c):
        ok = F.lit(False)
        for kind, codes in accepted.items():
            ok = ok | ((c["kind"] == kind) & c["features"].isin(codes))
        return ok

    return found.withColumn("added", F.transform(F.filter("loose", is_accepted), lambda c: c["span"])).drop("loose")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = personal_data(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", *(f"n_{k}" for k in BASE_KINDS), F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join(F.concat("base", "added"), ",").alias("spans"))
