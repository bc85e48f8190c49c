"""Find secrets in texts that hold source code or settings.

Fixed patterns find three kinds of secret anywhere. The rest is found by reading
assignments: whatever the syntax (``name = "x"``, ``"name": "x"``, ``name => 'x'``,
``NAME=x``), a text becomes pairs of a name and a literal. Code often gives a secret a
plain name first and uses it later, so names that are assigned to each other, or put into
a string, pass on what they hold: in ``K = "..."; password = K`` the literal belongs to
``password`` as well. A literal is scored by the most sensitive name it reaches and by its own shape.

Texts are read one by one, each in time that grows with its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partweave.llm.spans import free_of
from partweave.llm.workers import ship_package

#: Kinds with a fixed pattern, then literals with a sensitive name.
KINDS = ("assign", "access", "hex", "named")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: How much a word in a name says for or against a secret.
NAME_WORDS = {
    **dict.fromkeys("apikey credential credentials passphrase passwd password pwd secret".split(), 3),
    **dict.fromkeys("auth bearer pass pin token".split(), 2),
    **dict.fromkeys("access api client encryption key private session signing".split(), 1),
    **dict.fromkeys("count enabled expires expiry field file format hint id label length limit max min name path policy "
                    "prefix public reset rule type url version".split(), -3)}
#: Sum of the scores of a name and a literal from which the literal is a secret.
LEAST_SCORE = 4

_SIGN = re.compile(r":=|=>|[:=]")
_NAME = re.compile(r"""([A-Za-z_$][A-Za-z0-9_$.-]*)["'`]?[ \t]*\]?[ \t]*\Z""")
_NAME_REACH = 100
_QUOTED = re.compile(r'''"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`((?:[^`\\\n]|\\.)*+)`''')
#: A value without quotes may end in the equals signs that pad encoded bytes.
_BARE = re.compile(r"""[^\s"'`,;<>()\[\]&=]++(?:={1,2}(?![\w/+"'=]))?""")
_REFERENCE = re.compile(r"\$?([A-Za-z_][A-Za-z0-9_.]*)|\$?\{([A-Za-z_][A-Za-z0-9_.]*)\}")
_INSERTED = re.compile(r"\$?\{([A-Za-z_][A-Za-z0-9_.]*)\}|\$([A-Za-z_][A-Za-z0-9_]*)")
_JOINED = re.compile(r"[ \t]*\+\s*")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: Values that stand for a secret without being one.
_STAND_IN = re.compile(r"(?i)(?:change.?me|dummy|example|none|null|placeholder|redacted|sample|test|todo|true|false|undefined|your|x{3,}|\*{3,}|\.{3,})")


def name_score(name: str) -> int:
    """How sensitive a name is by its words, whether written ``api_key``, ``api-key`` or ``apiKey``."""
    return sum(NAME_WORDS.get(w.lower(), 0) for w in _WORD.findall(name))


def literal_score(text: str) -> int:
    """How much a literal looks like a secret: 2 for mixed characters, -1 for words, -9 for what cannot be one."""
    if len(text) < 6 or _STAND_IN.match(text) or "://" in text or _INSERTED.fullmatch(text) or ("{" in text and _INSERTED.search(text)):
        return -9
    kinds = (any(c.isdigit() for c in text), any(c.islower() for c in text), any(c.isupper() for c in text),
             any(not c.isalnum() and c != " " for c in text))
    if " " in text or sum(kinds) == 1:
        return 1 if kinds[0] else -1
    return 2 if kinds[0] or len(text) >= 16 else 1


def _short(name: str) -> str:
    """The last part of a dotted name, by which code refers to it elsewhere."""
    return name.rstrip(".").rpartition(".")[2]


def read_assignments(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, str]]]:
    """(name, start, end) of every literal, and (name, other) for every name that takes its value from another."""
    literals: list[tuple[str, int, int]] = []
    uses: list[tuple[str, str]] = []
    done = 0
    for sign in _SIGN.finditer(text):
        if sign.start() < done:
            continue
        found = _NAME.search(text, max(done, sign.start() - _NAME_REACH), sign.start())
        if not found:
            continue
        name, at = _short(found[1]), sign.end()
        while at < len(text) and text[at] in " \t":
            at += 1
        while True:  # pieces joined by plus signs
            quoted = _QUOTED.match(text, at)
            value = quoted or _BARE.match(text, at)
            if not value:
                break
            start, end = value.span(value.lastindex or 0)
            held = text[start:end]
            if quoted:
                uses += [(name, _short(a or b)) for a, b in _INSERTED.findall(held)]
                literals.append((name, start, end))
            else:
                end = start + len(held.rstrip(".:"))
                reference = _REFERENCE.fullmatch(text, start, end)
                if reference:
                    uses.append((name, _short(reference[1] or reference[2])))
                literals.append((name, start, end))
            at = done = value.end()
            more = _JOINED.match(text, at)
            if not more:
                break
            at = more.end()
    return literals, uses


def spread_scores(names: set[str], uses: list[tuple[str, str]]) -> dict[str, int]:
    """The score of each name, or that of a more sensitive name which takes its value from it."""
    sources: dict[str, list[str]] = {}
    for name, other in uses:
        if other in names:
            sources.setdefault(name, []).append(other)
    scores: dict[str, int] = {}
    for start in sorted(names | set(sources), key=name_score, reverse=True):  # the most sensitive reach a name first
        waiting, score = [start], name_score(start)
        while waiting:
            name = waiting.pop()
            if name not in scores:
                scores[name] = score
                waiting += sources.get(name, [])
    return scores


def named_secrets(text: str) -> list[tuple[int, int]]:
    """(start, end) of the literals that are secrets by their names, in order."""
    literals, uses = read_assignments(text)
    if not literals:
        return []
    names = {name for name, _, _ in literals}
    scores = spread_scores(names, [u for u in uses if u[0] != u[1]])
    return [(start, end) for name, start, end in literals
            if scores[name] > 1 and scores[name] + literal_score(text[start:end]) >= LEAST_SCORE
            and text[start:end] not in names]


def fixed_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find, in order; ``kind`` is a place in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def all_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """What the fixed patterns find, and that with all named secrets that lie outside it."""
    fixed = fixed_secrets(text)
    is_free = free_of((start, end) for start, _, end in fixed)
    return fixed, sorted(fixed + [(a, 3, b) for a, b in named_secrets(text) if is_free(a, b)])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``n_assign``, ``n_access``, ``n_hex`` and ``n_named``, a digest of the fixed kinds, and all ``spans``.

    A span is written ``kind:start:end`` in code points, the end exclusive; spans are
    ordered by start, then kind, and joined by commas. Null texts count as empty. Each row
    gives one row, null and repeated ids included; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def written(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                fixed, spans = all_secrets(text)
                kinds = [kind for _, kind, _ in spans]
                rows.append([*map(kinds.count, range(len(KINDS))), sha256(written(fixed).encode()).hexdigest(), written(spans)])
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            out.insert(0, "id", batch["id"])
            yield out

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInPandas(find, f"id {docs.schema[id_col].dataType.simpleString()}, {counts}, base_sha256 string, spans string")
            .withColumnRenamed("id", id_col))
