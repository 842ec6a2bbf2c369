"""Token counts of a byte-level BPE vocabulary with a whole-token shortcut.

The vocabulary splits a text into pre-tokens (a word with the space before it, a
number, a run of signs, white space) and merges the bytes of each by rank. Once,
beforehand, the merge runs on every string of the vocabulary alone: those that
end as one token are whole, and a pre-token equal to one counts 1 without a
merge. Only other pre-tokens are merged.

Pre-tokens never reach from one word into the next white space, so a text is
counted as the sum of its pieces of white space and the word after it. Each piece
is hashed, and a task pre-tokenizes a piece only the first time it sees it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.words import EXACT, hash_spans, row_groups, text_bytes, word_spans

#: Contractions, words, numbers and signs with one space before them, then white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space that a piece may not be cut at, since only ASCII white space separates words.
_OTHER_SPACE = regex.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_MAY_BE_OTHER_SPACE = np.zeros(256, bool)
_MAY_BE_OTHER_SPACE[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
#: Counts of pieces that a task remembers before it starts anew.
REMEMBERED = 1_000_000
#: Bytes of text whose pieces are looked up together.
GROUP = 1 << 22
#: Pre-tokens of more bytes are merged one by one with a heap, shorter ones all together.
LONG = 64


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file: itself, or one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TokenCounter:
    """Counts tokens as the vocabulary's own library does, without special tokens added."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        to_byte = {c: bytes([b]) for b, c in letters.items()}
        decode = lambda token: b"".join(to_byte[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        tokens = {bytes([b]): b for b in range(256)}
        for a, b in pairs:
            tokens.setdefault(decode(a) + decode(b), len(tokens))
        #: Left and right token of each merge as one number, in order, and the merge's rank and outcome.
        keys = np.array([tokens[decode(a)] << 32 | tokens[decode(b)] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.made = np.array([tokens[decode(a) + decode(b)] for a, b in pairs], np.int64)
        self.ranks = {key: i for i, key in enumerate(keys.tolist())}
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.special_bytes = [t.encode() for t in special]
        strings = [decode(t) for t in spec["model"]["vocab"] if t not in special]
        self.whole = {s for s, n in zip(strings, self.merged(strings)) if n == 1}
        self.seen: dict[int, int] = {}

    def merged(self, tokens: list[bytes]) -> np.ndarray:
        """Number of tokens that each pre-token ends as when neighbours merge, least rank first and leftmost first."""
        out = np.zeros(len(tokens), np.int64)
        sizes = np.array([len(t) for t in tokens], np.int64)
        for i in np.flatnonzero(sizes > LONG):
            out[i] = self._merged_long(tokens[i])
        short = np.flatnonzero((sizes > 0) & (sizes <= LONG))
        ids = np.frombuffer(b"".join(tokens[i] for i in short), np.uint8).astype(np.int64)
        owner = np.repeat(np.arange(len(short)), sizes[short])
        rank = self._pair_ranks(ids, owner, np.arange(len(ids)))
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            least = np.minimum.reduceat(rank, first)
            length = np.diff(np.append(first, len(ids)))
            done = least == len(self.keys)
            out[short[owner[first[done]]]] = length[done]
            merge = (rank == np.repeat(least, length)) & np.repeat(~done, length)
            # In a run of overlapping equal pairs every second one merges, from the left.
            places = np.flatnonzero(merge)
            run = np.flatnonzero(np.append(True, np.diff(places) != 1)) if len(places) else places
            turn = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
            places = places[turn % 2 == 0]
            ids[places] = self.made[rank[places]]
            keep = np.repeat(~done, length)
            keep[places + 1] = False
            places = (np.cumsum(keep) - 1)[places]
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            for changed in (places, places[places > 0] - 1):
                rank[changed] = self._pair_ranks(ids, owner, changed)
        return out

    def _pair_ranks(self, ids: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank of the merge of each place with the next; one past the last rank where none applies."""
        after = np.minimum(places + 1, len(ids) - 1)
        key = ids[places] << 32 | ids[after]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        fits = (self.keys[at] == key) & (owner[places] == owner[after]) & (after > places)
        return np.where(fits, self.order[at], len(self.keys))

    def _merged_long(self, token: bytes) -> int:
        ids, after, before = list(token), [*range(1, len(token)), -1], [*range(-1, len(token) - 1)]
        left = len(ids)
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(left - 1) if (r := self.ranks.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapify(heap)
        while heap:
            rank, i, a, b = heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.made[rank]), -1, after[j]
            left -= 1
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (r := self.ranks.get(ids[x] << 32 | ids[y])) is not None:
                    heappush(heap, (r, x, ids[x], ids[y]))
        return left

    def plain(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, special strings counted as ordinary text."""
        out, rest, of = np.zeros(len(texts), np.int64), [], []
        for i, text in enumerate(texts):
            for token in PRE_TOKEN.findall(text):
                if (token := token.encode()) in self.whole:
                    out[i] += 1
                else:
                    rest.append(token), of.append(i)
        np.add.at(out, np.array(of, np.int64), self.merged(rest))
        return out

    def count(self, text: str) -> int:
        """Tokens of a text; a special string inside it is one token."""
        return int(self.plain(self.special.split(text)).sum()) + len(self.special.findall(text))

    def count_rows(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each row of UTF-8 ``data``."""
        out = np.zeros(len(offsets) - 1, np.int64)
        for first, last in row_groups(offsets, GROUP):
            rows = offsets[first : last + 1] - offsets[first]
            out[first:last] = self._count_group(data[offsets[first] : offsets[last]], rows)
        return out

    def _count_group(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        starts, ends = word_spans(data, rows)
        of_row = np.searchsorted(starts, rows)
        # A piece begins where the word before it ends; white space after a row's last word is a piece too.
        tails = np.where(of_row[1:] > of_row[:-1], ends[np.maximum(of_row[1:] - 1, 0)] if len(ends) else 0, rows[:-1])
        spare = np.flatnonzero(tails < rows[1:])
        stops = np.sort(np.concatenate([ends, rows[1:][spare]]))
        begins = np.concatenate([[0], stops[:-1]]).astype(np.int64) if len(stops) else stops
        keys = hash_spans(data, begins, stops, EXACT)
        distinct, where, back = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        counts = np.array([self.seen.get(key, -1) for key in distinct.tolist()], np.int64)
        new = np.flatnonzero(counts < 0)
        counts[new] = self.plain([data[begins[i] : stops[i]].tobytes().decode() for i in where[new]])
        self.seen.update(zip(distinct[new].tolist(), counts[new].tolist()))
        sums = np.concatenate([[0], np.cumsum(counts[back])])
        places = np.searchsorted(stops, rows, "right")
        out = sums[places[1:]] - sums[places[:-1]]
        odd = _MAY_BE_OTHER_SPACE[data]
        for i in np.unique(np.searchsorted(rows, np.flatnonzero(odd), "right") - 1):
            text = data[rows[i] : rows[i + 1]].tobytes().decode()
            if _OTHER_SPACE.search(text):
                out[i] = self.count(text)
        whole = data.tobytes()
        for special in self.special_bytes:
            at = whole.find(special)
            while at >= 0:
                i = int(np.searchsorted(rows, at, "right")) - 1
                out[i] = self.count(whole[rows[i] : rows[i + 1]].decode())
                at = whole.find(special, int(rows[i + 1]))
        return out


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(spark: SparkSession, documents: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers``
    library; Spark brings it to every executor. A null text counts as empty.
    Input columns that carry one of the added names are replaced.
    """
    documents = documents.drop("n_bytes", "n_tokens", "over_limit")
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(SparkFiles.get(name))
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            added = [pa.array(np.diff(offsets)), pa.array(counter.count_rows(data, offsets))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "n_bytes", "n_tokens"])

    number = F.lit(0).cast("long")
    counted = documents.mapInArrow(count, documents.withColumns({"n_bytes": number, "n_tokens": number}).schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
