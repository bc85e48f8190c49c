"""Find personal data in texts: fixed patterns, and a classifier trained without labels.

E-mail addresses, IP addresses, card and phone numbers have patterns that decide
alone. Credentials (tokens, keys, passwords) have no such pattern. Candidates for
them, long runs of letters and digits and whatever a cue word such as ``password`` is
set to, are judged by four labelers that each see
something else: the shape of the run, a gazetteer of words before it, the
punctuation around it, and its mix of characters. None is right all the time, so
expectation-maximisation estimates from their agreement over the whole corpus how far
each can be trusted. The resulting likely labels train a logistic classifier on
features of the span, which makes the final choice.

Only counts of vote and feature patterns leave the executors: their number is bounded
by the patterns there are, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partweave.llm.spans import free_of
from partweave.llm.workers import ship_package

KINDS = ("email", "ip", "card", "phone", "secret")

# Possessive repeats and look-behinds keep long runs linear; they match what the plain
# patterns match, since a run that fails at its start fails everywhere.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_RUN = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}")
_SIGN = re.compile(r"[:=]")
#: What follows an assignment sign: a quoted text, or all up to the next white space. After
#: an equals sign it may be one of several parameters and ends where the next one starts.
_VALUES = {sign: re.compile(rf"""[ \t]*(?:(?:[Bb]earer|[Bb]asic)[ \t]+)?(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'<>{stop}]+))""")
           for sign, stop in ((":", ""), ("=", "&"))}

#: Words that announce a credential, and words that announce a harmless identifier.
CUES = frozenset("access apikey auth authorization bearer credential key passphrase passwd password pwd secret token".split())
#: Cue words whose values people choose themselves, so they may be short and plain.
CHOSEN = frozenset("passphrase passwd password pwd".split())
HARMLESS = frozenset("checksum commit digest doi etag isbn issn md5 order revision sha sha1 sha256 version".split())
_WORD = re.compile(r"[a-z0-9]+")
_HEX = re.compile(r"(?:[0-9a-f]{32,}|[0-9A-F]{32,})")
#: Openings of credentials that large services issue.
_ISSUED = re.compile(r"(?:AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|sk_live_|rk_live_|xox[abp]-|eyJ)")

LABELERS, FEATURES = 4, 11


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at - _LOCAL.match(text[max(free, 0):at][::-1]).end()
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            free = found.end()
        else:
            free = at + 1
        at = text.find("@", free)


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the fixed patterns find, by kind, then start."""
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def named_values(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of every value that a cue word is set to, whatever it looks like."""
    done = 0
    for sign in _SIGN.finditer(text):
        at = sign.start()
        if at < done:
            continue
        name = text[max(0, at - 24):at].rstrip(" \t'\"").lower()
        words = _WORD.findall(name)
        if not words or words[-1] not in CUES or not name.endswith(words[-1]):
            continue
        value = _VALUES[sign[0]].match(text, at + 1)
        if value:
            start, end = value.span(value.lastindex)
            if value.lastindex == 3:  # no quotes: the end of a sentence does not belong to it
                end = start + len(value[3].rstrip(".,;)"))
            if end > start:
                yield start, end
                done = end


def _runs(text: str) -> Iterator[tuple[int, int, bool]]:
    """(start, end, named) of named values and of the long runs outside them, in order."""
    named = list(named_values(text))
    at = 0
    for m in _RUN.finditer(text):
        while at < len(named) and named[at][0] < m.end():
            yield *named[at], True
            at += 1
        if not at or named[at - 1][1] <= m.start():
            yield *m.span(), False
    for span in named[at:]:
        yield *span, True


def candidates(text: str) -> Iterator[tuple[int, int, tuple[int, ...], tuple[int, ...]]]:
    """(start, end, votes, features) of every run that might be a credential.

    A vote is 1 for a credential, 0 for no opinion, -1 against; features are 0 or 1.
    """
    for start, end, named in _runs(text):
        run = text[start:end]
        before, after = text[max(0, start - 24):start].lower(), text[end:end + 1]
        words = _WORD.findall(before)[-2:]
        cue, harmless = not CUES.isdisjoint(words), not HARMLESS.isdisjoint(words)
        quoted = before[-1:] in ("'", '"') and after == before[-1:]
        assigned = before.rstrip(" '\"")[-1:] in (":", "=")
        letters, digits = sum(map(str.isalpha, run)), sum(map(str.isdigit, run))
        share = digits / len(run)
        shape, mixed = bool(_HEX.fullmatch(run) or _ISSUED.match(run)), letters > 0 and 0.1 <= share <= 0.85
        chosen = named and not CHOSEN.isdisjoint(words)
        # numbers and plain words are rarely credentials, unless someone chose them as a password
        plain = not chosen and (not letters or all(c.isalpha() or c in " '-" for c in run))
        # what is a candidate only for its name always has a sign before it, which then says nothing
        sign = 0 if named and not _RUN.fullmatch(run) else 1 if assigned or quoted else -1
        votes = (1 if shape else -1 if plain else 0, 1 if cue else -1 if harmless else 0,
                 sign, 1 if mixed and (len(run) >= 20 or chosen) else 0 if chosen else -1)
        features = (shape, cue, harmless, quoted, assigned, mixed, plain, len(run) >= 32,
                    run != run.lower() and run != run.upper(), chosen, len(run) < 16)
        yield start, end, votes, tuple(map(int, features))


def label_by_agreement(votes: np.ndarray, counts: np.ndarray, turns: int = 60) -> np.ndarray:
    """The probability that each vote pattern marks a credential, by expectation-maximisation.

    Each labeler has its own chance of every vote for credentials and for other runs. A
    few imagined votes by a mostly right labeler keep rare patterns sensible.
    """
    likely = 1 / (1 + np.exp(-1.5 * votes.sum(1)))
    imagined = np.array([[4.0, 2.0, 1.0], [1.0, 2.0, 4.0]])  # votes -1, 0, 1 for other runs, for credentials
    for _ in range(turns):
        weight = np.stack([counts * (1 - likely), counts * likely])
        seen = np.stack([[weight[:, votes[:, k] == v].sum(1) for v in (-1, 0, 1)] for k in range(votes.shape[1])])
        chance = seen.transpose(0, 2, 1) + imagined
        chance /= chance.sum(2, keepdims=True)
        prior = (weight.sum(1) + 1) / (counts.sum() + 2)
        score = np.log(prior)[None, :] + sum(np.log(chance[k][:, votes[:, k] + 1]).T for k in range(votes.shape[1]))
        likely = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
    return likely


def train_classifier(features: np.ndarray, likely: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier (the last one is its offset) for soft labels, by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(float)
    w, keep = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (likely - p)) - w
        w += np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + keep, slope)
    return w


def fit_classifier(docs: DataFrame, text_col: str = "text") -> list[float]:
    """Train the span classifier on all candidates of all texts.

    Without any candidate it is all zero and finds nothing.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(votes + features for text in batch["text"] for _, _, votes, features in candidates(text))
            yield pd.DataFrame({"pattern": [list(p) for p in seen], "n": list(seen.values())})

    rows = (docs.select(F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(count, "pattern array<int>, n long")
            .groupBy("pattern").agg(F.sum("n").alias("n")).collect())
    if not rows:
        return [0.0] * (FEATURES + 1)
    patterns, counts = np.array([r["pattern"] for r in rows]), np.array([r["n"] for r in rows], float)
    likely = label_by_agreement(patterns[:, :LABELERS], counts)
    return train_classifier(patterns[:, LABELERS:], likely, counts).tolist()


def all_spans(text: str, classifier: list[float]) -> tuple[list[tuple[str, int, int]], int]:
    """All spans by kind, then start, and how many of them the fixed patterns found (they come first)."""
    fixed = fixed_spans(text)
    is_free = free_of((start, end) for _, start, end in fixed)
    found = []
    for start, end, _, features in candidates(text):
        score = classifier[-1] + sum(w for w, f in zip(classifier, features) if f)
        if score > 0 and is_free(start, end):
            found.append(("secret", start, end))
    return fixed + found, len(fixed)


def find_private_spans(docs: DataFrame, classifier: list[float], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row: counts by kind, a digest of the spans with fixed patterns, and all spans.

    A span is written ``kind:start:end`` in code points, the end exclusive; spans are
    ordered by kind, then start, and joined by commas. Null texts count as empty. Each row
    gives one row, null and repeated ids included; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans, fixed = all_spans(text, classifier)
                written = [f"{k}:{a}:{b}" for k, a, b in spans]
                kinds = Counter(k for k, _, _ in spans)
                rows.append([*(kinds[k] for k in KINDS),
                             hashlib.sha256(",".join(written[:fixed]).encode()).hexdigest(), ",".join(written)])
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            out.insert(0, "id", batch["id"])
            yield out

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInPandas(find, f"id {kind}, {counts}, base_sha256 string, spans string")
            .withColumnRenamed("id", id_col))


def masked(text: str, classifier: list[float]) -> str:
    """``text`` with every span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in all_spans(text, classifier)[0]):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_private_spans(docs: DataFrame, classifier: list[float], text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind; null texts stay null."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def mask(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: masked(t, classifier), na_action="ignore")

    return docs.withColumn(text_col, mask(text_col))
