"""Scan for secrets: fixed patterns, and strings of the formats that those findings teach.

Three patterns find assigned secrets, access keys and long hexadecimal strings.
Their findings are labelled examples of credentials. From a bounded sample of each
kind a probabilistic automaton is inferred, and every other string in the corpus
that could be a credential (a run of its characters with letters and digits) is
scored by the likelihood that the automaton gives to its format. One more automaton
is inferred from such strings themselves, whatever they are. Strings as likely as most
held-out examples, and likelier as a credential than as any string, are reported as
kind ``format``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.llm.grammar import Automaton
from decklens.llm.tables import broadcast_if_small, limit_batches, same_document
from decklens.llm.words import row_groups, text_bytes
from decklens.sources.sinks import materialize

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-](?:[A-Za-z0-9+/_.=-]*[A-Za-z0-9+/_=-])?")
#: Least lengths of a finding, and of another string that is scored.
ASSIGN_LENGTH, ACCESS_LENGTH, HEX_LENGTH, CANDIDATE_LENGTH = 12, 18, 16, 12
#: Kinds in the order in which findings with the same start are listed.
KINDS = ("assign", "access", "hex", "format")
#: Different strings of each kind that its automaton is inferred from, and their greatest length.
SAMPLE, SAMPLE_LENGTH = 400, 200
#: Share of held-out examples that the limit of a format accepts; the rest may be placeholders and other odd ones.
ACCEPTED = 0.9
#: A replaced secret in a text.
MASK = "[secret]"

_HEX_BYTE, _CANDIDATE_BYTE = np.zeros((2, 256), bool)
_HEX_BYTE[list(b"0123456789abcdef")] = True
_CANDIDATE_BYTE[[b for b in range(128) if re.match(r"[A-Za-z0-9+/_.=-]", chr(b))]] = True
_KEYS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_FINDING = "array<struct<kind:string,start:int,end:int,value:int,text:string>>"


def base_findings(text: str) -> list[tuple[str, int, int, int, str]]:
    """Kind, start, end (exclusive), start of the secret itself and the secret, for the three patterns."""
    found = [("assign", m.start(), m.end(), m.start(2), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    found += [("access", m.start(), m.end(), m.start(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [("hex", m.start(), m.end(), m.start(), m[0]) for m in HEX.finditer(text) if len(m[0]) >= HEX_LENGTH]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def candidates(text: str, found: list[tuple]) -> list[tuple[str, int, int, int, str]]:
    """Strings apart from the findings that hold letters and digits and are long enough for a credential."""
    out, k = [], 0
    taken = sorted((f[1], f[2]) for f in found)
    for m in CANDIDATE.finditer(text):
        s = m[0]
        if len(s) < CANDIDATE_LENGTH or s.isalpha() or not re.search("[0-9]", s) or not re.search("[A-Za-z]", s):
            continue
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if k == len(taken) or taken[k][0] >= m.end():
            out.append(("format", m.start(), m.end(), m.start(), s))
    return out


def _runs(inside: np.ndarray, length: int) -> np.ndarray:
    """Places where a run of at least ``length`` true values begins or goes on for as long."""
    have = 1
    while have < length:
        step = min(have, length - have)
        if len(inside) <= step:
            return np.zeros(0, np.int64)
        inside = inside[:-step] & inside[step:]
        have += step
    return np.flatnonzero(inside)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Patterns and candidates of each text; texts that cannot hold any are told by their bytes and not decoded."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int32()), ("text", pa.string())]))
    as_rows = lambda lists: pa.array([[dict(zip(("kind", "start", "end", "value", "text"), f)) for f in fs] for fs in lists], kind)
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        found, others = [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
        for first, last in row_groups(offsets):
            piece, rows = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            digit = np.append(0, np.cumsum((piece >= 48) & (piece < 58), dtype=np.int64))
            near = _runs(_CANDIDATE_BYTE[piece], CANDIDATE_LENGTH)
            near = near[digit[near + CANDIDATE_LENGTH] > digit[near]]
            places = [_runs(_HEX_BYTE[piece], HEX_LENGTH), near]
            whole = piece.tobytes()
            lower = whole.lower()
            for text, key in ((whole, b"AKIA"), *((lower, k) for k in _KEYS)):
                at = text.find(key)
                while at >= 0:
                    places.append(np.array([at]))
                    at = text.find(key, int(rows[np.searchsorted(rows, at, "right")]))
            for i in np.unique(np.searchsorted(rows, np.concatenate(places), "right") - 1):
                text = whole[rows[i] : rows[i + 1]].decode()
                found[first + i] = base_findings(text)
                others[first + i] = candidates(text, found[first + i])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], as_rows(found), as_rows(others)], ["doc_id", "text_hash", "found", "others"])


@dataclass
class Formats:
    """An automaton and the greatest code length for each kind of credential, and the automaton of any strings."""

    kinds: list[tuple[Automaton, float]]
    ordinary: Automaton | None

    def fits(self, string: str) -> bool:
        """Whether a string has the format of a credential."""
        lengths = [automaton.bits(string) for automaton, limit in self.kinds]
        return any(n <= limit and (self.ordinary is None or n < self.ordinary.bits(string)) for n, (_, limit) in zip(lengths, self.kinds))


def infer_formats(examples: dict[str, list[str]]) -> Formats:
    """Formats from examples of each kind and of ``format``, any strings.

    Every fifth example is held out; a string's code length may be that of ``ACCEPTED`` of them.
    """
    kinds = []
    for kind, strings in examples.items():
        learned = [s for i, s in enumerate(strings) if i % 5]
        if learned and kind != "format":
            automaton = Automaton(learned)
            kinds.append((automaton, float(np.quantile([automaton.bits(s) for s in strings[::5]], ACCEPTED))))
    return Formats(kinds, Automaton(examples["format"]) if examples.get("format") else None)


def find_credentials(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, spans`` for every row of ``documents(doc_id, text)``.

    ``spans`` holds ``kind, start, end`` (code points, end exclusive) and ``value``,
    where the secret itself starts, by start and then in the order of ``KINDS``.
    A null or empty text has none. Without findings of the patterns there is
    nothing to learn from, and no string is reported as ``format``.
    """
    limit_batches(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    scanned = materialize(spark, texts.mapInArrow(
        _scan, f"doc_id long, text_hash long, found {_FINDING}, others {_FINDING}"), "credential-scan")
    known = scanned.select(F.explode(F.concat("found", "others")).alias("f")).select("f.kind", "f.text")
    known = known.where(F.length("text") <= SAMPLE_LENGTH).distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("text"), "text")
    sample = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE)
    examples: dict[str, list[str]] = {}
    for kind, text, _ in sample.orderBy("kind", "place").collect():  # at most SAMPLE strings of each kind
        examples.setdefault(kind, []).append(text)
    formats = spark.sparkContext.broadcast(infer_formats(examples))

    @F.pandas_udf("array<boolean>")
    def likely(lists):
        return lists.map(lambda strings: [formats.value.fits(s) for s in strings])

    some = scanned.where(F.size("others") > 0).withColumn("fits", likely(F.col("others.text")))
    more = F.filter("others", lambda f, i: F.col("fits")[i])
    rest = scanned.where(F.size("others") == 0).select("doc_id", "text_hash", F.col("found").alias("all"))
    everything = some.select("doc_id", "text_hash", F.concat("found", more).alias("all")).union(rest)
    place = lambda f: F.array_position(F.array(*map(F.lit, KINDS)), f["kind"])
    keyed = F.array_sort(F.transform("all", lambda f: F.struct(
        f["start"].alias("start"), place(f).alias("place"), f["end"].alias("end"), f["value"].alias("value"), f["kind"].alias("kind"))))
    spans = F.transform(keyed, lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end"), f["value"].alias("value")))
    return everything.select("doc_id", "text_hash", spans.alias("spans"))


def listed(spans: Column) -> Column:
    """Findings as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with ``MASK`` for each secret; one that begins inside another one goes with it."""
    places = F.array_sort(F.transform(spans, lambda s: F.struct(s["value"].alias("begin"), s["end"].alias("end"))))
    # The text so far and the place from which nothing is copied yet.
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    between = lambda done, place: F.concat(done["out"], F.substring(text, done["at"] + 1, place["begin"] - done["at"]), F.lit(MASK))
    step = lambda done, place: F.struct(
        F.when(place["begin"] >= done["at"], between(done, place)).otherwise(done["out"]).alias("out"), F.greatest(done["at"], place["end"]).alias("at"))
    return F.aggregate(places, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def mask_credentials(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``MASK``; ``n_chars``, where present, follows the text.

    Every row stays, repeated ones too, and all other columns pass unchanged, whatever their names.
    """
    found = find_credentials(spark, documents.select("doc_id", "text")).where(F.size("spans") > 0)
    found = broadcast_if_small(materialize(spark, found.dropDuplicates(["doc_id", "text_hash"]), "credentials"))
    d, f = documents.alias("d"), found.alias("f")
    has, text = F.col("f.spans").isNotNull(), F.col("d.text")
    text = F.when(has, masked(text, F.col("f.spans"))).otherwise(text)
    changed = {"text": text, "n_chars": F.when(has, F.length(text)).otherwise(F.col("d.n_chars")).cast("long")} if "n_chars" in documents.columns else {"text": text}
    return d.join(f, same_document("d", "f"), "left").select(*(changed.get(c, F.col(f"d.`{c}`")).alias(c) for c in documents.columns))
