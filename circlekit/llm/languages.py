"""Language identification with Kneser-Ney character models.

A text is read as a stream of lower-case letters in which every run of other
characters is one gap.  For each language an interpolated Kneser-Ney model
gives the probability of a letter after the three before it.  All models are
kept together: one sorted array of hashed n-grams per order, and next to it
the statistics of each language.  The language under which a text has the
least cross-entropy per character wins; a text that even the winner explains
worse than texts of its language ever look is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from circlekit.llm.common import text_slices

ORDER = 4
#: Letters are numbered by code point modulo this many; 0 is a gap.
LETTER_BITS = 12
DISCOUNT = 0.75
#: Characters of average text that every text's cross-entropy is blended with.
PRIOR_CHARS = 30
UNKNOWN = "und"


@cache
def letter_codes() -> np.ndarray:
    """Code of every code point: 0 for all but letters, equal for both cases of a letter."""
    codes = np.zeros(0x110000, dtype=np.uint16)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            codes[point] = 1 + ord(char.lower()[0]) % ((1 << LETTER_BITS) - 1)
    return codes


def letter_stream(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(letter codes of all texts, number of the text that each belongs to), gaps collapsed."""
    whole = "".join(f" {text or ''} " for text in texts)
    points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [2 + len(text or "") for text in texts])
    codes = letter_codes()[points]
    kept = np.ones(len(codes), dtype=bool)
    kept[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    return codes[kept], owner[kept]


def grams(codes: np.ndarray) -> np.ndarray:
    """For every position, the code of its letter and the three before it, as one number."""
    found = codes.astype(np.int64)
    for back in range(1, ORDER):
        found[back:] |= codes[:-back].astype(np.int64) << (LETTER_BITS * back)
    return found


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """Models of all languages; build with :func:`train`."""

    languages: list[str]
    #: Per order from 1 up: sorted n-grams, their counts by language, sorted
    #: contexts, and each context's total count and number of continuations.
    orders: list[tuple[np.ndarray, ...]]
    #: Per language: usual cross-entropy, and the one above which texts are rejected.
    usual: np.ndarray
    most: np.ndarray

    def log_probabilities(self, wanted: np.ndarray) -> np.ndarray:
        """Natural log of each n-gram's last letter given the others, by language."""
        p = np.full((len(wanted), len(self.languages)), 1.0 / 64)
        for order, (keys, counts, contexts, totals, kinds) in enumerate(self.orders, start=1):
            gram = wanted & ((1 << (LETTER_BITS * order)) - 1)
            at, seen = _find(keys, gram)
            count = np.where(seen[:, None], counts[at], 0)
            at, seen = _find(contexts, gram >> LETTER_BITS)
            total = np.where(seen[:, None], totals[at], 0)
            own = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)
            p = np.where(total > 0, own + DISCOUNT * kinds[at] / np.maximum(total, 1) * p, p)
        return np.log(p)

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(letters and gaps in each text, its nats per character by language)."""
        codes, owner = letter_stream(texts)
        which, distinct = pd.factorize(grams(codes))
        logs = self.log_probabilities(distinct)
        sums = np.stack([-np.bincount(owner, weights=logs[which, i], minlength=len(texts))
                         for i in range(len(self.languages))], axis=1)
        has_letter = np.bincount(owner, weights=codes != 0, minlength=len(texts)) > 0
        length = np.bincount(owner, minlength=len(texts))
        return np.where(has_letter, length, 0), sums / np.maximum(length, 1)[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(language, its probability from 0 to 1, whether the text is rejected)."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        length, entropy = self.entropies(texts)
        best = entropy.argmin(axis=1)
        rows = np.arange(len(texts))
        behind = (entropy - entropy[rows, best][:, None]) * length[:, None]
        score = np.where(length > 0, 1 / np.exp(-behind).sum(axis=1), 0.0)
        blended = (entropy[rows, best] * length + self.usual[best] * PRIOR_CHARS) / (length + PRIOR_CHARS)
        names = [self.languages[i] if n else UNKNOWN for i, n in zip(best, length)]
        return names, score, (length == 0) | (blended > self.most[best])


def _by_language(codes: np.ndarray, which: np.ndarray, weights: np.ndarray, n: int):
    """Sorted distinct codes, and the sum of ``weights`` of each by language."""
    keys, at = np.unique(codes, return_inverse=True)
    return keys, np.bincount(at * n + which, weights=weights, minlength=len(keys) * n).reshape(-1, n)


def build_models(languages: list[str], which: np.ndarray, gram: np.ndarray, count: np.ndarray) -> LanguageModels:
    """Models from the counts of each language's n-grams of the highest order."""
    n, orders = len(languages), []
    for order in range(ORDER, 0, -1):
        keys, counts = _by_language(gram, which, count, n)
        contexts, totals = _by_language(gram >> LETTER_BITS, which, count, n)
        _, kinds = _by_language(gram >> LETTER_BITS, which, np.ones(len(gram)), n)
        orders.insert(0, (keys, counts, contexts, totals, kinds))
        # A shorter n-gram counts once for every letter it has been seen after.
        shorter = gram & ((1 << (LETTER_BITS * (order - 1))) - 1)
        pairs, count = np.unique(shorter * n + which, return_counts=True)
        gram, which = pairs // n, pairs % n
    return LanguageModels(languages, orders, np.zeros(n), np.full(n, np.inf))


def train(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    docs_per_language: int = 1000, tolerance: float = 1.3,
) -> LanguageModels:
    """Learn from a sample of the labelled rows of ``docs``.

    The sample is bounded: the whole texts of the ``docs_per_language``
    documents of each language with the least hash of their id.  A tenth of
    it is kept from the counts and calibrates rejection: a text is rejected when its cross-entropy is more than
    ``tolerance`` times the highest one among those.  Rows without text or
    language are ignored; without any labelled row no language is learned, and
    every text is rejected as ``und``.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = labelled.groupBy(F.col(lang_col).alias("lang")).count().collect()
    if not sizes:
        return LanguageModels([], [], np.zeros(0), np.zeros(0))
    # Of a large language only the lowest hashes are ranked: on average four
    # times as many as are needed.  Ids are chosen before any text is read.
    share = F.create_map(*[F.lit(x) for lang, n in sizes for x in (lang, min(1.0, 4 * docs_per_language / n))])
    place = Window.partitionBy("lang").orderBy("h", "id")
    chosen = (
        labelled.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"),
                        F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("train")), 11).alias("h"))
        .where(F.col("h") < share[F.col("lang")] * float(1 << 53))
        .withColumn("place", F.row_number().over(place)).where(F.col("place") <= docs_per_language)
        .select("id", (F.col("place") % 10 == 0).alias("calibrates"))
    )
    sample = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                             F.col(text_col).alias("text"))
    sample = sample.join(F.broadcast(chosen), "id")

    def count(batches):
        for table in text_slices(batches, "text"):
            frame = table.to_pandas()
            for lang, rows in frame.groupby("lang"):
                keys, n = np.unique(grams(letter_stream(rows["text"].tolist())[0]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(keys), "gram": keys, "n": n})

    counts = (
        sample.where(~F.col("calibrates")).select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "gram"])
    )
    languages = sorted(counts["lang"].unique())
    which = np.searchsorted(np.array(languages, dtype=object), counts["lang"].to_numpy())
    models = build_models(languages, which, counts["gram"].to_numpy(), counts["n"].to_numpy(float))
    held = sample.where("calibrates").select("lang", "text").toPandas()
    for i, lang in enumerate(languages):
        texts = held.loc[held["lang"] == lang, "text"].tolist()
        if texts:
            length, entropy = models.entropies(texts)
            models.usual[i] = np.median(entropy[:, i])
            blended = (entropy[:, i] * length + models.usual[i] * PRIOR_CHARS) / (length + PRIOR_CHARS)
            models.most[i] = blended.max() * tolerance
    return models


def identify(
    docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Language of every whole text: ``id``, ``lang``, ``score`` and ``rejected``.

    ``lang`` is a learned language, or ``und`` with score 0 for null texts and
    texts without a letter, which are rejected.  One row per input row.
    """

    def predict(batches):
        for table in text_slices(batches, "text", limit=2_000_000):
            lang, score, rejected = models.predict(table["text"].to_pylist())
            columns = [table["id"].combine_chunks(), pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(kind)), ("lang", pa.string()),
                        ("score", pa.float64()), ("rejected", pa.bool_())])
    return rows.mapInArrow(predict, f"id {kind.simpleString()}, lang string, score double, rejected boolean")


def held_out(id_col: Column) -> Column:
    """True for the quarter of documents that models must not learn from."""
    return F.crc32(id_col.cast("string")) % 4 == 2
