"""Document fingerprints that add up: multiset hashes of paragraphs.

Each paragraph hashes to a wide vector and a document's fingerprint is the sum
of its paragraphs' vectors, lane by lane, modulo a power of two.  The order of
paragraphs does not matter, and a paragraph can be added to or taken from a
document by adding or subtracting its vector.

A vector has two parts.  Four lanes of 64 bits hold a cryptographic digest of
the paragraph and decide equality.  The other lanes, of 32 bits, receive +1 or
-1 for every run of characters in the paragraph; their products estimate how
much two documents have in common.  A text in Spark has fewer than 2**31
characters, so no lane overflows, however often a run is repeated.
"""

from __future__ import annotations

import base64
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

EQUALITY_LANES = 4
LIKENESS_LANES = 128
#: Characters in the runs that likeness counts.
RUN = 12
#: Characters hashed at a time, which bounds the memory that a long text takes.
CHUNK = 1_000_000


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _runs(points: np.ndarray) -> np.ndarray:
    """Hash of the RUN = 8 + 4 characters from every position on, as far as there are so many."""
    two = _mix(points[:-1] * np.uint64(0x9E3779B97F4A7C15) + points[1:])
    four = _mix(two[:-2] * np.uint64(3) + two[2:])
    eight = four[:-4] * np.uint64(5) + four[4:]
    return _mix(eight[:-4] * np.uint64(7) + four[8:])


def likeness_lanes(text: str) -> np.ndarray:
    """The 32-bit lanes of a text, summed over its paragraphs.

    Every paragraph is followed by a line feed and RUN - 1 fillers, so a run
    never reaches into the next paragraph.
    """
    lanes = np.zeros(LIKENESS_LANES)
    padded = (text + "\n").replace("\n", "\n" + "\0" * (RUN - 1))
    for start in range(0, len(padded), CHUNK):
        part = padded[start : start + CHUNK + RUN - 1].encode("utf-32-le", "surrogatepass")
        points = np.frombuffer(part, dtype="<u4").astype(np.uint64)
        if len(points) >= RUN:
            hashed = _runs(points)[points[: 1 - RUN] != 0]
            sign = np.where(hashed >> np.uint64(63), 1.0, -1.0)
            lanes += np.bincount((hashed % np.uint64(LIKENESS_LANES)).astype(np.int64),
                                 weights=sign, minlength=LIKENESS_LANES)
    return lanes.astype(np.int64).astype(np.uint32)


def fingerprint_text(text: str | None) -> str:
    """Fingerprint of a text whose paragraphs end at line feeds; null counts as empty."""
    text = text or ""
    digests = b"".join(blake2b(p.encode("utf-8", "surrogatepass"), digest_size=8 * EQUALITY_LANES).digest()
                       for p in text.split("\n"))
    equality = np.frombuffer(digests, dtype="<u8").reshape(-1, EQUALITY_LANES).sum(axis=0, dtype=np.uint64)
    return _pack(equality, likeness_lanes(text))


def _pack(equality: np.ndarray, likeness: np.ndarray) -> str:
    return base64.b64encode(equality.astype("<u8").tobytes() + likeness.astype("<u4").tobytes()).decode()


def _unpack(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    cut = 8 * EQUALITY_LANES
    return np.frombuffer(raw[:cut], dtype="<u8"), np.frombuffer(raw[cut:], dtype="<u4")


def add(first: str, second: str) -> str:
    """Fingerprint of a document with the paragraphs of both."""
    (a, b), (c, d) = _unpack(first), _unpack(second)
    return _pack(a + c, b + d)


def remove(whole: str, part: str) -> str:
    """Fingerprint of what is left of ``whole`` without the paragraphs of ``part``."""
    (a, b), (c, d) = _unpack(whole), _unpack(part)
    return _pack(a - c, b - d)


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Column form of :func:`fingerprint_text`."""
    return text.map(fingerprint_text)


@F.pandas_udf(DoubleType())
def likeness(first: pd.Series, second: pd.Series) -> pd.Series:
    """Estimated share of text that two fingerprints have in common, from 0 to 1.

    1 for equal fingerprints; otherwise twice the estimated common runs over
    the runs of both.  The standard error is about 0.09.  Null if either is null.
    """

    def share(a: str | None, b: str | None) -> float | None:
        if a is None or b is None:
            return None
        if a == b:
            return 1.0
        x, y = (_unpack(f)[1].view(np.int32).astype(float) for f in (a, b))
        both = x @ x + y @ y
        return float(np.clip(2 * (x @ y) / both, 0, 1)) if both else 0.0

    return pd.Series([share(a, b) for a, b in zip(first, second)], dtype=float)
