"""Packing token sequences into windows by solving for repeated patterns.

Documents are cut at multiples of the window, so only one remainder of each is
left to place.  Remainders of equal length are interchangeable, and all that
the plan needs is how many there are of each length: at most one number per
length, however large the corpus.  Patterns of up to three lengths that fill a
window are enumerated, non-negative least squares finds how often to repeat
each, and what rounding leaves over is packed greedily, largest first.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from circlekit.llm.common import materialize, number_rows, text_slices

#: Words whose token ids a worker remembers before it forgets those not used since as many others.
REMEMBERED_WORDS = 400_000
#: Words handed to the tokenizer as one text.
JOINED_WORDS = 256
PUNCTUATION = ".,;:!?*%#$&|()\"-"


class WordEncoder:
    """Token ids of words, as 32-bit little-endian bytes, encoding each new word once.

    Every run of letters and every run of punctuation ends with a token that
    can stand only at an end.  Plain words are therefore encoded many at a time
    and told apart by those tokens, which costs far less than a call for each.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """The ids of all words so far, those in ``words`` among them."""
        if len(self.recent) > REMEMBERED_WORDS:
            self.older, self.recent = self.recent, {}
        new = words.difference(self.recent)
        self.recent.update((w, self.older[w]) for w in new.intersection(self.older))
        single, plain, runs = [], [], []
        for word in new.difference(self.older):
            letters = word.rstrip(PUNCTUATION)
            if letters.isalpha():
                plain.append(word)
                runs.append(1 + (letters != word))
            else:
                single.append(word)
        for start in range(0, len(plain), JOINED_WORDS):
            group = plain[start : start + JOINED_WORDS]
            ids = self._ids(" ".join(group))
            stops = np.flatnonzero(self.ends[ids]) + 1
            last = np.cumsum(runs[start : start + JOINED_WORDS])
            if len(stops) == last[-1]:
                cuts = [0, *(4 * stops[last - 1]).tolist()]
                raw = ids.tobytes()
                self.recent.update((w, raw[a:b]) for w, a, b in zip(group, cuts, cuts[1:]))
            else:  # a letter became several characters in lower case
                single += group
        self.recent.update((w, self._ids(w).tobytes()) for w in single)
        return self.recent

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")


def cut_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenize every whole text and cut its ids at multiples of ``window``.

    Returns ``id``, ``start``, ``length``, ``ids`` (32-bit little-endian
    bytes) and ``doc_tokens``, one row per piece.  ``end_id`` ends every
    document, so null and empty texts give one piece of one id.

    The tokenizer must neither join text across a space or a line feed nor
    emit ids for them.  Texts can then be encoded word by word, and a worker
    encodes a repeated word once.
    """

    def encode(batches):
        encoder = WordEncoder(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        for table in text_slices(batches, "text"):
            found = {"id": [], "start": [], "length": [], "ids": [], "doc_tokens": []}
            texts = [(text or "").replace("\n", " ").split(" ") for text in table["text"].to_pylist()]
            known = encoder.learn(set().union(*texts))
            for doc, words in zip(table["id"].to_pylist(), texts):
                ids = b"".join([known[w] for w in words]) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    for name, value in zip(found, (doc, start, len(piece) // 4, piece, total)):
                        found[name].append(value)
            yield pa.RecordBatch.from_pydict(found, schema=schema)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(kind)), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64())])
    return rows.mapInArrow(encode, f"id {kind.simpleString()}, start long, length long, "
                                   "ids binary, doc_tokens long")


def fit_patterns(counts: dict[int, int], window: int, rounds: int = 400) -> list[tuple[tuple[int, ...], float]]:
    """Patterns of up to three lengths that nearly fill ``window``, with real repeat counts.

    ``counts`` says how many pieces there are of each length.  Minimises the
    squared difference between the pieces used and ``counts`` over
    non-negative repeats, by multiplicative updates.
    """
    lengths = np.array(sorted(counts))
    fits = lambda room: lengths[np.searchsorted(lengths, room, side="right") - 1] if room >= lengths[0] else 0
    spread = lengths[:: max(1, len(lengths) // 24)]
    patterns = {tuple(sorted((a, b) if b else (a,))) for a in lengths.tolist() for b in [int(fits(window - a))]}
    for a in lengths.tolist():
        for b in spread.tolist():
            if a + b < window and (c := int(fits(window - a - b))):
                patterns.add(tuple(sorted((a, b, c))))
    patterns = sorted(p for p in patterns if sum(p) >= 0.995 * window)
    if not patterns:
        return []
    column = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    row = np.searchsorted(lengths, np.concatenate(patterns))
    wanted = np.array([counts[n] for n in lengths.tolist()], dtype=float)
    use = lambda x: np.bincount(row, weights=x[column], minlength=len(lengths))
    back = lambda y: np.bincount(column, weights=y[row], minlength=len(patterns))
    repeats, aim = np.full(len(patterns), wanted.sum() / window), back(wanted)
    for _ in range(rounds):
        repeats *= aim / np.maximum(back(use(repeats)), 1e-12)
    return list(zip(patterns, repeats.tolist()))


def plan_windows(counts: dict[int, int], window: int) -> list[tuple[tuple[int, ...], int]]:
    """Whole patterns and repeat counts that use exactly the pieces in ``counts``."""
    left, plan = Counter(counts), []

    def take(pattern: tuple[int, ...], repeats: int) -> None:
        if repeats > 0:
            plan.append((pattern, repeats))
            for n in pattern:
                left[n] -= repeats

    most = lambda pattern: min(left[n] // k for n, k in Counter(pattern).items())
    for pattern, repeats in sorted(fit_patterns(counts, window), key=lambda x: -x[1]) if counts else []:
        take(pattern, min(int(repeats), most(pattern)))
    lengths = sorted(n for n in left if left[n] > 0)
    while lengths:
        pattern, room, at = [], window, len(lengths) - 1
        while at >= 0:
            n = lengths[at]
            if n <= room and (fit := min(room // n, left[n])):
                pattern += [n] * fit
                room -= n * fit
            at -= 1
        take(tuple(pattern), most(tuple(pattern)))
        lengths = [n for n in lengths if left[n] > 0]
    return plan


def pack(pieces: DataFrame, window: int = 2048, length: str = "length", order: str = "id") -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` needs a ``length`` of 1 to ``window`` and an ``order`` column
    that tells pieces of equal length apart; other columns pass through, but for
    earlier ones named ``sequence_id`` or ``offset``, which are replaced.
    Each sequence is filled from 0 without gaps.  The driver sees one count per
    length.  An empty table gives no rows.
    """
    pieces = materialize(pieces)
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    full = counts.pop(window, 0)
    used, first, slots = Counter(), full, [(window, 0, full, 0, 0)]
    for pattern, repeats in plan_windows(counts, window):
        offset = 0
        for n in sorted(pattern, reverse=True):
            slots.append((n, used[n], used[n] + repeats, first - used[n], offset))
            used[n] += repeats
            offset += n
        first += repeats
    plan = spark.createDataFrame(slots, "__length long, __from long, __to long, __shift long, __offset long")
    ranked = number_rows(pieces, length, order, "__rank")
    return ranked.join(
        F.broadcast(plan),
        (F.col(length) == F.col("__length")) & (F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to")),
    ).select(*[name for name in pieces.columns if name not in ("sequence_id", "offset")],
             (F.col("__rank") + F.col("__shift")).alias("sequence_id"), F.col("__offset").alias("offset"))
