"""Pack tokenised texts into as few fixed-length training sequences as possible.

Texts longer than a sequence are cut; every other text stays whole. Pieces are placed
best fit first, longest first. A local search then works on the sequences that still
have room: it moves a piece, or swaps one for one, two for one or one for two, whenever
that fills the fuller sequence further. Each step raises the sum of squared fills, so
room gathers in ever fewer sequences until they are empty and drop out.

Tokenising is spread over the texts and packing over groups of pieces. The emptiest
sequence of each group is taken apart again, and its pieces are packed with those of other groups.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partweave.llm.scratch import stored
from partweave.llm.subword_codec import byte_characters
from partweave.llm.workers import ship_package

#: Pieces that are packed together.
GROUP_PIECES = 50_000
#: Columns of a piece after its text's id.
PIECES = "piece int, start long, length long, ids_crc32 long"

#: How byte-level vocabularies split a text before merging bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_vocabulary(source: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of byte runs and of special tokens in a ``tokenizers`` JSON file's text.

    The vocabulary writes bytes as printable characters; they are turned back here.
    """
    spec = json.loads(source)
    byte = {c: b for b, c in enumerate(byte_characters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}, special


#: White space as the encoder's pattern sees it, in runs that its engine may not be able to try step by step.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class TextEncoder:
    """Turns any text into the ids of a vocabulary, in a quarter of the time of its own library.

    Long runs of white space are encoded on their own. All but their last character form
    one unit for the pattern too, so the ids are the same.
    """

    def __init__(self, source: str):
        ranks, special = byte_vocabulary(source)
        self.words = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.runs = tiktoken.Encoding("runs", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        parts, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self.words.encode_to_numpy(text[done:run.start()], allowed_special="all"),
                      self.runs.encode_to_numpy(text[run.start():end])]
            done = end
        parts.append(self.words.encode_to_numpy(text[done:], allowed_special="all"))
        return np.concatenate(parts) if done else parts[0]


_ENCODERS: dict[int, TextEncoder] = {}


def worker_encoder(source: str) -> TextEncoder:
    """The encoder of a vocabulary, kept for the life of the Python process."""
    key = zlib.crc32(source.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(source)
    return _ENCODERS[key]


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """The pieces of every text, its ids followed by ``end_id``: id, number, start, length, checksum.

    Texts over ``capacity`` are cut into full pieces; what is left over comes first.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        source = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(source.value)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.pop("text")):
                ids = encoder.ids(text).astype("<u4").tobytes() + end
                total = len(ids) // 4
                stops = [*range((total - 1) % capacity + 1, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
                    rows.append((at, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
            out = pd.DataFrame(rows, columns=["at", "piece", "start", "length", "ids_crc32"])
            out.insert(0, "id", batch["id"].take(out.pop("at")).array)
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInPandas(cut, f"id {kind}, {PIECES}"))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each piece, longest first, where it leaves the least room; returns piece numbers by sequence."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some sequence has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        need = lengths[item]
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        by_room[room - need].append(at)
        rooms |= 1 << (room - need)
    return bins


class Exchange:
    """Local search over sequences with room: pieces move to fuller sequences."""

    def __init__(self, bins: list[list[int]], lengths: list[int], capacity: int):
        self.bins, self.lengths, self.capacity = bins, lengths, capacity
        self.fill = [sum(lengths[i] for i in b) for b in bins]
        self.holders: list[dict[int, int]] = [{} for _ in range(capacity + 1)]  # by length: piece -> sequence
        self.offered = 0  # bit n is set if a piece of length n is on offer

    def _offer(self, item: int, at: int) -> None:
        self.holders[self.lengths[item]][item] = at
        self.offered |= 1 << self.lengths[item]

    def _withdraw(self, item: int) -> None:
        held = self.holders[self.lengths[item]]
        del held[item]
        if not held:
            self.offered ^= 1 << self.lengths[item]

    def _longest(self, most: int) -> int:
        """The longest length on offer up to ``most``, or 0."""
        return (self.offered & ((2 << most) - 1)).bit_length() - 1 if most > 0 and self.offered & ((2 << most) - 1) else 0

    def _best(self, at: int) -> tuple[int, list[int], list[int]]:
        """(gain, pieces to give, lengths to take): what fills sequence ``at`` most."""
        room = self.capacity - self.fill[at]
        best = (0, [], [])
        own = {self.lengths[i]: i for i in self.bins[at]}  # pieces of one length are alike
        gives = [[], *([i] for i in own.values()), *map(list, combinations(own.values(), 2))]
        for give in gives:
            given = sum(self.lengths[i] for i in give)
            take = self._longest(min(self.capacity, given + room))
            if take - given > best[0]:
                best = take - given, give, [take]
                if best[0] == room:
                    return best
        for give in gives[1:1 + len(own)]:  # one for two
            given = self.lengths[give[0]]
            first = self._longest(given + room - 1)
            while first * 2 >= given:
                second = self._longest(given + room - first)
                if second and first + second - given > best[0] and (first != second or len(self.holders[first]) > 1):
                    best = first + second - given, give, [first, second]
                    if best[0] == room:
                        return best
                first = self._longest(first - 1)
                if not first:
                    break
        return best

    def run(self) -> list[list[int]]:
        """Exchange until no sequence can be saved or a turn saves none; returns the sequences left."""
        least = -(-sum(self.fill) // self.capacity)
        while True:
            before = sum(map(bool, self.bins))
            if before <= least:
                break
            order = sorted((at for at, f in enumerate(self.fill) if 0 < f < self.capacity), key=lambda at: -self.fill[at])
            for at in order:
                for item in self.bins[at]:
                    self._offer(item, at)
            for at in order:
                for item in self.bins[at]:
                    self._withdraw(item)
                while self.bins[at] and self.fill[at] < self.capacity and self._step(at):
                    pass
            if sum(map(bool, self.bins)) == before:
                break
        return [b for b in self.bins if b]

    def _step(self, at: int) -> bool:
        gain, give, lengths = self._best(at)
        if not gain:
            return False
        take = []
        for length in lengths:
            take.append(next(i for i in self.holders[length] if i not in take))
        sources = [self.holders[self.lengths[i]][i] for i in take]
        to = sources[0]
        change = sum(self.lengths[i] for i in give)
        left = self.fill[to] + change - sum(self.lengths[i] for i, s in zip(take, sources) if s == to)
        if left > self.capacity or self.fill[at] + gain <= max(self.fill[to], left):
            return False
        for item, source in zip(take, sources):
            self._withdraw(item)
            self.bins[source].remove(item)
            self.fill[source] -= self.lengths[item]
            self.bins[at].append(item)
        for item in give:
            self.bins[at].remove(item)
            self.bins[to].append(item)
            self.fill[to] += self.lengths[item]
            self._offer(item, to)
        self.fill[at] += gain
        return True


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences (lists of piece numbers) that hold pieces of these lengths."""
    return Exchange(best_fit(lengths, capacity), lengths, capacity).run()


def pack_texts(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
               text_col: str = "text", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Where every piece of every text lies: id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.

    Null texts count as empty and are packed as their end mark. Null and repeated ids are
    packed like others; other columns are ignored. No text is left out.
    """
    pieces = stored(cut_into_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), "pieces")
    full, rest = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id", "piece", "ids_crc32"], ignore_index=True)
        first = int(group["group"].iloc[0]) << 32 if len(group) else 0
        lengths = group["length"].tolist()
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        packed = pack(lengths, capacity)
        fills = [sum(lengths[i] for i in items) for items in packed]
        for at, items in enumerate(packed):
            sequence[items] = first + at
            offset[items] = np.cumsum([0, *(lengths[i] for i in items[:-1])])
        emptiest = sequence == first + int(np.argmin(fills)) if fills and min(fills) < capacity else np.zeros(len(group), bool)
        return group.drop(columns="group").assign(sequence_id=sequence, offset=offset, emptiest=emptiest)

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, {PIECES}, sequence_id long, offset long, emptiest boolean"
    out = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    used, before = 0, None  # numbers of groups so far
    while True:
        groups = max(1, -(-rest.count() // group_pieces))
        number = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)) + used
        placed = rest.withColumn("group", number).groupBy("group").applyInPandas(place, schema)
        if groups in (1, before):  # nothing to combine, or no fewer pieces than last time
            return out.unionByName(placed.drop("emptiest")).withColumnRenamed("id", id_col)
        placed = stored(placed, "placed")
        out = out.unionByName(placed.where("NOT emptiest").drop("emptiest"))
        rest = placed.where("emptiest").select(*pieces.columns)
        used, before = used + groups, groups
