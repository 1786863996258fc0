"""Secrets in texts: by fixed patterns, and strings that look random.

Patterns find secrets that announce themselves, such as ``token = ...``.  Others
are just long strings without a name.  Two character Markov models tell them from
identifiers, long words and file names: one learned from random strings, one from
ordinary ones.  Each gives the probability of a character after the one before
it.  A string is taken for a secret if the ratio of its probabilities under both
models outweighs how rare secrets are.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from circlekit.llm.common import text_slices

#: Kind of secret: (pattern, the group whose length counts, its least length).
PATTERNS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                   re.ASCII | re.IGNORECASE), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    # A run starts where no hex digit stands before it, so no run is tried twice.
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
}
#: Kind of the strings that only the models find.
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]
CHARACTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/=_-"
STRING = "(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{%d,}"
CODES = np.zeros(128, dtype=np.int64)
CODES[[ord(c) for c in CHARACTERS]] = np.arange(1, len(CHARACTERS) + 1)
SIZE = len(CHARACTERS) + 1

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of everything that a pattern matches, in code points."""
    return [
        (match.start(), match.end(), kind)
        for kind, (pattern, group, least) in PATTERNS.items()
        for match in pattern.finditer(text) if len(match[group]) >= least
    ]


def other_strings(text: str, taken: list[Span], least: int) -> list[Span]:
    """Strings of at least ``least`` characters that touch no span of ``taken``."""
    taken = sorted(taken)
    starts = [start for start, _, _ in taken]
    # Where all spans up to each one end: a string that begins later touches none of them.
    ends = [0, *accumulate((end for _, end, _ in taken), max)]
    found = (m.span() for m in re.finditer(STRING % least, text))
    return [(a, b, RANDOM) for a, b in found if ends[bisect_left(starts, b)] <= a]


def transitions(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(codes of all pairs of neighbouring characters, where each string's begin); a start precedes each string."""
    codes = CODES[np.frombuffer("".join(f"\0{s}" for s in strings).encode("ascii"), np.uint8)]
    starts = np.cumsum([0, *(len(s) + 1 for s in strings)])
    pairs = np.append(codes[:-1] * SIZE + codes[1:], 0)
    ends = starts[1:] - 1  # the pair of a string's last character and the next string's start
    keep = np.ones(len(codes), dtype=bool)
    keep[ends] = False
    return pairs[keep], starts[:-1] - np.arange(len(strings))


def training_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     documents: int = 20_000) -> DataFrame:
    """Labelled samples (``string``, ``secret``) from about ``documents`` documents with low hashes of their ids.

    Ordinary strings are those in the texts that no pattern matches.  Random ones are
    what the patterns found, and digests of the documents' ids in hex digits,
    base 64 and capitals, as keys are mostly written.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "text"):
            strings: dict[bool, list[str]] = {False: [], True: []}
            for text in table["text"].to_pylist():
                taken = pattern_spans(text)
                strings[True] += [m for a, b, _ in taken for m in re.findall(STRING % 16, text[a:b])]
                strings[False] += [text[a:b] for a, b, _ in other_strings(text, taken, 6)]
            for secret, found in strings.items():
                yield pa.RecordBatch.from_pydict({"string": found, "secret": [secret] * len(found)}, schema=schema)

    schema = pa.schema([("string", pa.string()), ("secret", pa.bool_())])
    share = min(1.0, documents / max(docs.count(), 1))
    sample = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).where(
        F.shiftrightunsigned(F.xxhash64("id", F.lit("secrets")), 11) < share * float(1 << 53))
    digest = F.sha2(F.coalesce("id", F.lit("")), 256)
    base64 = F.base64(F.unhex(digest))
    made = sample.select(F.explode(F.array(F.substring(digest, 1, 40), base64, F.upper(base64))).alias("string"),
                         F.lit(True).alias("secret"))
    return sample.where("text is not null").select("text").mapInArrow(
        label, "string string, secret boolean").unionByName(made)


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of random to ordinary for every pair of characters.

    ``samples`` has ``string`` and ``secret``.  They are counted where they are; at most
    two counts for each pair of characters reach the driver.  Without samples of a
    kind its characters count as equally likely.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[bool, int]] = Counter()
        for batch in batches:
            for secret in (False, True):
                strings = [s for s, label in zip(*(batch.column(n).to_pylist() for n in ("string", "secret")))
                           if s and label == secret]
                if strings:
                    counts.update({(secret, int(p)): int(n)
                                   for p, n in zip(*np.unique(transitions(strings)[0], return_counts=True))})
        yield pa.RecordBatch.from_pylist(
            [{"secret": s, "pair": p, "n": n} for (s, p), n in counts.items()],
            pa.schema([("secret", pa.bool_()), ("pair", pa.int32()), ("n", pa.int64())]))

    counts = np.full((2, SIZE * SIZE), 0.5)
    for secret, pair, n in (samples.select("string", "secret")
                            .mapInArrow(count, "secret boolean, pair int, n bigint")
                            .groupBy("secret", "pair").agg(F.sum("n")).collect()):
        counts[int(secret), pair] += n
    counts = counts.reshape(2, SIZE, SIZE)
    logs = np.log(counts / counts.sum(2, keepdims=True))
    return (logs[1] - logs[0]).ravel()


def ratios(strings: list[str], model: np.ndarray) -> np.ndarray:
    """How much likelier each string is as a random one than as an ordinary one, as a logarithm."""
    if not strings:
        return np.zeros(0)
    pairs, starts = transitions(strings)
    return np.add.reduceat(model[pairs], starts)


def find_secrets(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                 least: int = 20, rarity: float = 1e6) -> DataFrame:
    """Secrets in every whole text: ``id`` and ``spans``, one row per input row.

    ``spans`` holds (kind, start, end) by start; positions count code points and
    ``end`` is exclusive.  Spans of different patterns may overlap.  A string of at
    least ``least`` characters that no pattern touches is a span of kind ``random``
    if it is more than ``rarity`` times likelier as a random string than as an
    ordinary one.  Null and empty texts have no spans.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(batches, "text"):
            spans: list[list[Span]] = []
            asked: list[tuple[int, Span]] = []
            texts = [text or "" for text in table["text"].to_pylist()]
            for i, text in enumerate(texts):
                spans.append(pattern_spans(text))
                asked += [(i, span) for span in other_strings(text, spans[i], least)]
            found = ratios([texts[i][a:b] for i, (a, b, _) in asked], model) > np.log(rarity)
            for (i, span), is_secret in zip(asked, found):
                if is_secret:
                    spans[i].append(span)
            rows = [[{"kind": k, "start": a, "end": b} for a, b, k in sorted(s, key=lambda s: (s[0], KINDS.index(s[2])))]
                    for s in spans]
            yield pa.RecordBatch.from_arrays([table["id"].combine_chunks(), pa.array(rows, schema.field("spans").type)],
                                             schema=schema)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([("id", to_arrow_type(kind)), ("spans", pa.list_(span))])
    return rows.mapInArrow(scan, f"id {kind.simpleString()}, spans array<struct<kind string, start int, end int>>")
