"""Find personal data and secrets from several weak sources of evidence.

Patterns fix e-mail addresses, IP addresses, card and phone numbers.  Other long tokens may be
passwords, keys or account numbers; three labelers vote on each: its pattern, a gazetteer of known
beginnings, and the words before it.  Expectation-maximisation over the votes of the whole
corpus estimates how reliable each labeler is, without labelled data.  The resulting
probabilities train a classifier over the votes and the shape of a span, which decides.

Votes and shapes take few values, so counts of their combinations are all that leaves the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.llm.storage import materialize

KINDS = ("email", "ip", "card", "phone", "secret")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{12,200}(?![A-Za-z0-9_/+-])")

#: Beginnings that issuers give their keys.
KEY_BEGINNINGS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "sk-", "eyJ")
#: Words that announce a secret.
ANNOUNCERS = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "key", "auth")
_ANNOUNCED = re.compile(r"(?:" + "|".join(ANNOUNCERS) + r")[\"']?\s*(?:[:=]\s*|is\s+)[\"']?$", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        if start < found.start():
            yield start, found.end()
            end = found.end()


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, stop, kind) of all addresses and numbers that fit their pattern and pass its checks, in order."""
    spans = [(start, stop, "email") for start, stop in _emails(text)] if "@" in text else []
    for found in _IP.finditer(text):
        if all(len(x.lstrip("0")) < 4 and int(x[-4:]) <= 255 for x in found[0].split(".")):
            spans.append((*found.span(), "ip"))
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((*found.span(), "card"))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in found[0]) <= 15:
                spans.append((*found.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_candidates(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, int]]:
    """(start, stop, code) of tokens that could be secrets; ``code`` packs the three votes and the shape.

    A vote is 0 (no), 1 (abstains) or 2 (yes).
    """
    found = []
    covered = sorted((start, stop) for start, stop, _ in taken)
    for match in _TOKEN.finditer(text):
        start, stop = match.span()
        token = match[0]
        digits = sum(c.isdigit() for c in token)
        before = _ANNOUNCED.search(text, max(0, start - 24), start)
        known = token.startswith(KEY_BEGINNINGS)
        if not (digits or before or known) or any(a < stop and start < b for a, b in covered):
            continue
        upper = sum(c.isupper() for c in token)
        mixed = 0 < digits < len(token) and len(token) >= 16
        pattern = 2 if mixed else 1 if digits else 0
        shape = min(3, len(token) // 12) * 9 + min(2, 3 * digits // len(token)) * 3 + min(2, 3 * upper // len(token))
        found.append((start, stop, (pattern * 9 + (2 if known else 1) * 3 + (2 if before else 0 if digits < 3 else 1)) * 64 + shape))
    return found


def votes_of(codes: np.ndarray) -> np.ndarray:
    """The three votes of each code as columns."""
    votes = codes // 64
    return np.stack([votes // 9, votes // 3 % 3, votes % 3], 1)


def label_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks a real span, by expectation-maximisation.

    Each labeler has its own chance of every vote for real and for other spans.  Labelers start as
    better than chance, which settles which class is which.
    """
    real = np.clip(0.5 + 0.2 * (votes - 1).sum(1), 0.1, 0.9)
    for _ in range(rounds):
        weights = np.stack([(1 - real) * counts, real * counts])
        share = (weights.sum(1) + 1) / (counts.sum() + 2)
        logs = np.log(share)[:, None] + np.zeros(len(votes))
        for labeler in votes.T:
            table = np.stack([np.bincount(labeler, w, 3) for w in weights]) + 0.5
            logs += np.log(table / table.sum(1, keepdims=True))[:, labeler]
        real = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return real


def _inputs(codes: np.ndarray) -> np.ndarray:
    """Classifier inputs: one column per vote and shape value, and a constant."""
    shape = codes % 64
    parts = [*votes_of(codes).T, shape // 9, shape // 3 % 3, shape % 3]
    sizes = [3, 3, 3, 4, 3, 3]
    return np.hstack([*(np.eye(n)[p] for p, n in zip(parts, sizes, strict=True)), np.ones((len(codes), 1))])


def train(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of the span classifier, fitted to the estimated labels of all candidates."""
    x, target = _inputs(codes), label_probabilities(votes_of(codes), counts)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (guess - target)) + weights
        curve = (x * (counts * guess * (1 - guess))[:, None]).T @ x + np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) with spans an array of (start, stop, kind) in code points, in order, ``stop`` exclusive.

    Spans of the four patterns are always kept; the classifier adds those of kind ``secret``.
    Patterns do not overlap within a kind but may across kinds.  NULL and empty texts have no
    spans.  Every row is judged on its own, so repeated rows agree; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string())])
        candidate = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("code", pa.int64())])
        for batch in batches:
            fixed, open_spans = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                fixed.append([dict(zip(("start", "stop", "kind"), s, strict=True)) for s in spans])
                open_spans.append([dict(zip(("start", "stop", "code"), s, strict=True)) for s in secret_candidates(text, spans)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fixed, pa.list_(span)), pa.array(open_spans, pa.list_(candidate))], ["doc_id", "fixed", "candidates"])

    schema = (
        f"doc_id {kind}, fixed array<struct<start:bigint,stop:bigint,kind:string>>, "
        "candidates array<struct<start:bigint,stop:bigint,code:bigint>>"
    )
    seen = materialize(docs.select("doc_id", "text").mapInArrow(look, schema), "personal-data")
    codes = seen.select(F.explode("candidates.code").alias("code")).groupBy("code").count().orderBy("code").toArrow()
    accepted = [-1]
    if len(codes):
        code = codes.column("code").to_numpy()
        weights = train(code, codes.column("count").to_numpy().astype(float))
        accepted += [int(c) for c in code[_inputs(code) @ weights > 0]]
    added = F.transform(
        F.filter("candidates", lambda c: c["code"].isin(accepted)),
        lambda c: F.struct(c["start"].alias("start"), c["stop"].alias("stop"), F.lit("secret").alias("kind")),
    )
    order = F.array(*(F.lit(k) for k in KINDS))

    def placed(s):
        return F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["stop"].alias("stop"), s["kind"].alias("kind"))

    spans = F.array_sort(F.transform(F.concat("fixed", added), placed))
    return seen.select(
        "doc_id", F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))).alias("spans")
    )
