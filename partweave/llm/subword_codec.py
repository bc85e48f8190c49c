"""Encode texts as subword ids and decode them again, for word-end BPE vocabularies.

A byte-pair encoding of a word is fixed by the last token of each of its
prefixes: token ``t`` ends the encoding of a prefix exactly when ``t`` and the
last token before it survive as a pair under the merge rules. So the distinct
words of a batch go into a trie (their sorted list, walked depth first), each
trie node keeps only its last token, and prefixes that words share are encoded
once. Texts are then put together from the encodings of their space-separated
pieces, which a task remembers from batch to batch.

The vocabulary is a ``tokenizers`` JSON file whose pipeline is: NFC, white space
as separator, lower case, split into letter runs, single digits and symbol runs,
then bytes written as printable characters with a word-end mark.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partweave.llm.workers import in_portions, ship_package

#: Contractions, letter runs, single digits, symbol runs; white space separates.
#: White space is Unicode's, spelt out because \s also takes U+001C to U+001F in Python.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")

#: A full stop or comma between a letter and white space: a word of its own.
_SIGN = re.compile(r"(?<=[^\W\d_])([.,])(?=[ \n])")

#: Pieces a task remembers from batch to batch; about 200 MB of Python objects.
REMEMBERED_PIECES = 500_000

ENCODED = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others get the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class SubwordCodec:
    """Encoder and decoder for one vocabulary file's text (``source``)."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.specials).items()}
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(a, b): r for r, (a, b) in enumerate(merges)}
        self.reach: dict[str, int] = {}  # by last character (with the word-end mark, if any): its longest token
        for token in self.ids:
            last = self._symbols(token)[-1]
            self.reach[last] = max(self.reach.get(last, 0), len(token) - len(last) + 1)
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self._bytes = byte_characters()
        self._pairs: dict[tuple[str, str], bool] = {}
        self._pieces = {name: (str(i), self.decode([i]), 1) for name, i in self.specials.items()}

    def _symbols(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end) and token != self.end:
            body = token[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def _merged(self, symbols: list[str]) -> list[str]:
        """Apply the merge rules, earliest rule first, to a handful of symbols."""
        while len(symbols) > 1:
            best = min(range(len(symbols) - 1), key=lambda i: self.rank.get((symbols[i], symbols[i + 1]), 1 << 60))
            pair = symbols[best], symbols[best + 1]
            if pair not in self.rank:
                break
            out, i = [], 0
            while i < len(symbols):
                if tuple(symbols[i:i + 2]) == pair:
                    out.append(pair[0] + pair[1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return symbols

    def _stands(self, before: str, token: str) -> bool:
        """Whether ``token`` stays whole right after ``before`` ('' at a word's start)."""
        key = before, token
        known = self._pairs.get(key)
        if known is None:
            symbols = (self._symbols(before) if before else []) + self._symbols(token)
            known = self._pairs[key] = self._merged(symbols) == ([before, token] if before else [token])
        return known

    def _last(self, text: str, stop: int, last: list[str], end: str) -> str:
        """The last token of ``text[:stop]``, given the last tokens of all shorter prefixes."""
        ids, pairs = self.ids, self._pairs
        for start in range(max(0, stop - self.reach[text[stop - 1] + end]), stop):
            token = text[start:stop] + end
            if token in ids:
                stands = pairs.get((last[start], token))
                if stands or stands is None and self._stands(last[start], token):
                    return token
        raise ValueError(f"no token ends {text[:stop]!r}; the vocabulary lacks one of its bytes")

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Ids of each distinct word (in byte characters), sharing work on common prefixes."""
        out, before, last, end = {}, "", [""], self.end or ""
        for word in sorted(set(words)):
            shared, most = 0, min(len(before), len(word) - 1, len(last) - 1)
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:]
            for stop in range(shared + 1, len(word)):
                last.append(self._last(word, stop, last, ""))
            token, ids = self._last(word, len(word), last, end), []
            at = len(word) + len(end)
            while token:
                ids.append(self.ids[token])
                at -= len(token)
                token = last[at]
            out[word] = ids[::-1]
            before = word
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids``, special ones included, with a space between them."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def _learn(self, pieces: set[str]) -> None:
        written = {p: [p] if p.isascii() and p.isalpha() else
                   ["".join(map(self._bytes.__getitem__, w.encode())) for w in _WORDS.findall(p)] for p in pieces}
        encoded = self.encode_words(w for words in written.values() for w in words)
        for piece, words in written.items():
            ids = encoded[words[0]] if len(words) == 1 else [i for w in words for i in encoded[w]]
            self._pieces[piece] = " ".join(map(str, ids)), self.decode(ids), len(ids)

    def _cut(self, text: str) -> list[str]:
        """Lower-case pieces of a text between spaces and line ends; a Σ has one lower case here."""
        if "<|" in text and self._special:
            parts = self._special.split(text)
            return [p for part in parts for p in ([part] if part in self.specials else self._plain(part))]
        return self._plain(text)

    @staticmethod
    def _plain(text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # letters need no sign behind them to be known again
        return _SIGN.sub(r" \1 ", text).replace("\n", " ").split(" ")

    def round_trip(self, texts: list[str]) -> Iterator[tuple[str, str, int]]:
        """For each text: its ids as decimals joined by spaces, their decoding, and their number."""
        cut, known = [*map(self._cut, texts)], self._pieces
        new = set().union(*cut) - known.keys()
        self._learn(new)
        for pieces in cut:
            ids, back, sizes = zip(*map(known.__getitem__, pieces))
            yield " ".join(filter(None, ids)), " ".join(filter(None, back)), sum(sizes)
        if len(known) > REMEMBERED_PIECES:  # the first pieces are the frequent ones
            for piece in new:
                del known[piece]


def round_trip_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids, and return digests of both beside the row's id.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one
    space) and ``decoded_sha256``. A null or empty text has no tokens and the digests
    of the empty string. Each row gives one row, repeated and null ids included, and
    other columns are ignored. No shuffle: each task encodes the texts it reads.
    The vocabulary file is read by the caller's process and travels with the tasks.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        source = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = worker_codec(source.value)
        for batch in batches:
            rows = [(n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(back.encode()).hexdigest())
                    for texts in in_portions(batch.pop("text").tolist()) for ids, back, n in codec.round_trip(texts)]
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "id", batch["id"])
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInPandas(encode, f"id {kind}, {ENCODED}")
            .withColumnRenamed("id", id_col))


_CODECS: dict[str, SubwordCodec] = {}


def worker_codec(source: str) -> SubwordCodec:
    """The codec of a vocabulary, kept for the life of the Python process."""
    key = hashlib.sha256(source.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = SubwordCodec(source)
    return _CODECS[key]
