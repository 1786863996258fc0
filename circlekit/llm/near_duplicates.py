"""Documents that share most of their word n-grams.

Two documents are linked if the Jaccard similarity of their sets of word
n-grams reaches a threshold.

1. Every document gets MinHash values.  Documents with equal sets form a class
   and are represented by one of them.
2. Values are joined in bands; representatives that agree on a band are
   candidates.  Frequent bands are compared block against block, so that no
   task holds more than two blocks.
3. Candidates are compared a few MinHash values at a time.  Given the matches so
   far, the posterior probability that the pair reaches the threshold tells
   whether to go on; below a small tolerance the pair is dropped (Satuluri and
   Parthasarathy, "Bayesian locality sensitive hashing for fast similarity
   search", VLDB 2012).
4. What remains is verified exactly, on the sets of n-grams.

Pairs are never written out: each task returns, per document, how many it is
linked to and the group it belongs to.
"""

from __future__ import annotations

from itertools import chain
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from circlekit.llm.common import materialize, text_slices
from circlekit.operators.components import component_ids

VALUES, BANDS, BAND_VALUES = 64, 12, 4
#: MinHash values compared before each decision to drop a pair.
STEP = 16
BLOCK = 512


def ngram_sets(texts: list[str | None], n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(32-bit hashes of every text's distinct word n-grams, where each text's begin and end).

    Words are lower-case and separated by white space.  A text of fewer than
    ``n`` words has one n-gram, all its words; without words it has none.
    """
    words = [(text or "").lower().split() for text in texts]
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    flat = np.array([*chain.from_iterable(words), ""], dtype=object)[:-1]
    # n - 1 fillers after every text keep its n-grams apart from the next one's.
    hashes = np.zeros(int(lengths.sum()) + (n - 1) * len(texts), dtype=np.uint64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    at = np.arange(len(flat)) + owner * (n - 1)
    hashes[at] = pd.util.hash_array(flat, categorize=False) | np.uint64(1)
    joined = np.zeros(len(flat), dtype=np.uint64)
    for i in range(n):
        joined = (joined ^ hashes[at + i]) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(29)
    within = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    valid = within < np.maximum(lengths - n + 1, 1)[owner]
    keys = np.unique((owner[valid].astype(np.uint64) << np.uint64(32)) | (joined[valid] >> np.uint64(32)))
    return keys.astype(np.uint32), np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))


def minhash(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """VALUES MinHash values for each non-empty set."""
    seeds = np.random.default_rng(7).integers(1, 1 << 63, size=(2, VALUES), dtype=np.uint64)
    wide, starts = grams.astype(np.uint64), bounds[:-1][np.diff(bounds) > 0]
    values = [np.minimum.reduceat(((wide * (a | np.uint64(1)) + b) >> np.uint64(32)).astype(np.uint32), starts)
              for a, b in seeds.T]
    return np.stack(values, axis=1)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """Matches needed among the first values for a pair to stay, by number of values compared.

    With a uniform prior, the similarity of a pair with m matches in k values
    follows Beta(m + 1, k - m + 1); its upper tail is a binomial sum.
    """
    tail = lambda m, k: sum(comb(k + 1, i) * threshold**i * (1 - threshold) ** (k + 1 - i) for i in range(m + 1))
    return {k: next(m for m in range(k + 1) if tail(m, k) >= tolerance) for k in range(STEP, VALUES + 1, STEP)}


def compare_block(
    values: np.ndarray, sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray, band: int,
    threshold: float, needed: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """(links of each member, group of each member) among the members of a block pair.

    ``side`` is 0 for all if a block is compared with itself; else 0 and 1
    tell the two blocks apart.  Pairs that already agree on a band before
    ``band`` are left to that band.
    """
    n = len(sets)
    links, group = np.zeros(n, dtype=np.int64), np.arange(n)
    sizes = np.array([len(s) for s in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(distinct), dtype=bool)
    firsts = range(n - 1) if not side.any() else np.flatnonzero(side == 0)
    rest = np.flatnonzero(side == 1)
    for i in firsts:
        others = np.arange(i + 1, n) if not side.any() else rest
        # Sizes alone bound the similarity.
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[small >= threshold * large]
        matches = np.zeros(len(others), dtype=np.int64)
        for k in range(0, VALUES, STEP):
            if not len(others):
                break
            matches += (values[others, k : k + STEP] == values[i, k : k + STEP]).sum(axis=1)
            stay = matches >= needed[k + STEP]
            others, matches = others[stay], matches[stay]
        if band and len(others):
            agree = (values[others, : band * BAND_VALUES] == values[i, : band * BAND_VALUES])
            others = others[~agree.reshape(len(others), band, BAND_VALUES).all(axis=2).any(axis=1)]
        if len(others):
            marked[codes[i]] = True
            common = np.array([np.count_nonzero(marked[codes[j]]) for j in others])
            marked[codes[i]] = False
            others = others[common >= threshold * (sizes[others] + sizes[i] - common)]
            links[i] += copies[others].sum()
            links[others] += copies[i]
            joined = np.append(group[others], group[i])
            group[np.isin(group, joined)] = joined.min()
    return links, group


def text_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A struct that identifies a text even where its id is null; those with an id come first in order."""
    digest = F.when(F.col(id_col).isNull(), F.sha2(F.coalesce(text_col, F.lit("")), 256))
    return F.struct(digest.alias("digest"), F.col(id_col).alias("id")).cast(
        f"struct<digest:string,id:{docs.schema[id_col].dataType.simpleString()}>")


def link_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
    threshold: float = 0.8, tolerance: float = 1e-4,
) -> DataFrame:
    """Group and links of every document: ``id``, ``group_id``, ``copy_of``, ``links``.

    ``group_id`` is the least id among the documents that are linked directly or
    through others, ``copy_of`` the least id with the same set of n-grams, and
    ``links`` the number of other documents with a similarity of ``threshold``
    or more, copies included.  Documents without a word are linked to none.
    A pair at the threshold is found with a probability of 99.8 %, and a more
    similar one with a higher one.  ``id`` must identify a text; a row that
    repeats both counts as a copy.  One row per input row.

    Texts whose id is null are told apart by what they say, and linked like any
    other.  They rank last, so an id in a group goes before null.
    """
    keyed = docs.select(text_key(docs, id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    return link_texts(keyed, "id", "text", n, threshold, tolerance).select(
        "id.id", F.col("group_id.id").alias("group_id"), F.col("copy_of.id").alias("copy_of"), "links")


def link_texts(
    docs: DataFrame, id_col: str, text_col: str, n: int = 5, threshold: float = 0.8, tolerance: float = 1e-4,
) -> DataFrame:
    """As :func:`link_near_duplicates`, for ids of any type that can be ordered, none of them null."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType
    id_type = kind.simpleString()
    needed = least_matches(threshold, tolerance)

    def signatures(batches):
        schema = pa.schema([("id", to_arrow_type(kind)), ("digest", pa.binary()), ("hashes", pa.binary())])
        for table in text_slices(batches, "text"):
            grams, bounds = ngram_sets(table["text"].to_pylist(), n)
            filled = np.diff(bounds) > 0
            digest, hashes = [None] * len(filled), [None] * len(filled)
            if filled.any():
                starts = bounds[:-1][filled]
                mixed = (grams.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
                mixed ^= mixed >> np.uint64(32)
                sums = [np.add.reduceat(x, starts) for x in (mixed, mixed * mixed, np.ones_like(mixed))]
                for i, d, v in zip(np.flatnonzero(filled), np.stack(sums, axis=1), minhash(grams, bounds)):
                    digest[i], hashes[i] = d.tobytes(), v.tobytes()
            yield pa.RecordBatch.from_arrays(
                [table["id"].combine_chunks(), pa.array(digest, pa.binary()), pa.array(hashes, pa.binary())],
                schema=schema)

    signed = materialize(rows.mapInArrow(signatures, f"id {id_type}, digest binary, hashes binary"))
    classes = materialize(
        signed.where("digest is not null").groupBy("digest")
        .agg(F.min(F.struct("id", "hashes")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("digest", "first.*", "copies")
    )
    # Bands on which several classes agree; of bands with the same members, the first.
    width = 4 * BAND_VALUES
    banded = classes.select("id", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.xxhash64(F.lit(b), F.substring("hashes", 1 + b * width, width)).alias("key"))
        for b in range(BANDS)])).alias("at")).select("id", "at.*")
    buckets = (
        banded.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("band").alias("band"),
                                  F.bit_xor(F.xxhash64("id")).alias("who"))
        .where("members > 1").groupBy("who", "members")
        .agg(F.min(F.struct("band", "key")).alias("at")).select("members", "at.key")
    )
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit("block")), blocks).cast("int")
    places = (
        banded.join(buckets, "key")
        .select("id", "key", "band", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .groupBy("id").agg(F.collect_list(F.struct(
            "key", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            (F.col("own") > F.col("other")).cast("int").alias("side"))).alias("places"))
        .join(classes.select("id", "hashes", "copies"), "id")
    )

    def add_sets(batches):
        for table in text_slices(batches, "text"):
            grams, bounds = ngram_sets(table["text"].to_pylist(), n)
            sets = [grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            table = table.drop_columns(["text"]).append_column("grams", pa.array(sets, pa.binary()))
            yield from table.to_batches()

    place = "struct<key:long,band:int,low:int,high:int,side:int>"
    candidates = (
        rows.join(places, "id").select("id", "hashes", "copies", "places", "text")
        .mapInArrow(add_sets, f"id {id_type}, hashes binary, copies long, places array<{place}>, grams binary")
        .select("id", "hashes", "copies", F.explode("places").alias("place"), "grams")
        .select("id", "hashes", "copies", "place.*", "grams")
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = [tuple(i.values()) if isinstance(i, dict) else i for i in table["id"].to_pylist()]
        once = list({doc: i for i, doc in enumerate(ids)}.values())
        table, ids = table.take(once), [ids[i] for i in once]
        values = np.stack([np.frombuffer(v, dtype=np.uint32) for v in table["hashes"].to_pylist()])
        sets = [np.frombuffer(g, dtype=np.uint32) for g in table["grams"].to_pylist()]
        links, group = compare_block(values, sets, table["copies"].to_numpy(), table["side"].to_numpy(),
                                     table["band"][0].as_py(), threshold, needed)
        linked = np.flatnonzero(links)
        return pa.table({"id": [ids[i] for i in linked], "root": [ids[group[i]] for i in linked],
                         "links": links[linked]},
                        schema=pa.schema([("id", to_arrow_type(kind)), ("root", to_arrow_type(kind)),
                                          ("links", pa.int64())]))

    found = materialize(
        candidates.groupBy("key", "low", "high")
        .applyInArrow(compare, f"id {id_type}, root {id_type}, links long")
    )
    groups = component_ids(found, "id", "root").withColumnRenamed("node", "id")
    known = (
        classes.select("digest", "id", "copies")
        .join(found.groupBy("id").agg(F.sum("links").alias("linked")), "id", "left")
        .join(groups, "id", "left")
        .select("digest", F.col("id").alias("copy_of"), F.coalesce("component", "id").alias("group_id"),
                (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    return signed.select("id", "digest").join(known, "digest", "left").select(
        "id", F.coalesce("group_id", "id").alias("group_id"), F.coalesce("copy_of", "id").alias("copy_of"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
    )
