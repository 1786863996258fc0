"""Token counts under a unigram vocabulary, shared along a trie of words.

A unigram tokenizer cuts a word into the pieces with the greatest sum of
scores.  The best score of a prefix does not depend on what follows, so the
distinct words of a batch are visited in the order of a trie, and the scores of
a prefix are computed once for all words that begin with it.  A word's count is
what its last letter holds.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from circlekit.llm.common import text_slices

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def lengths_by_ending(scores: dict[str, float]) -> dict[str, list[int]]:
    """Lengths of the pieces that end in the same three characters, ascending."""
    lengths: dict[str, set[int]] = {}
    for piece in scores:
        if len(piece) > 2:
            lengths.setdefault(piece[-3:], set()).add(len(piece))
    return {ending: sorted(found) for ending, found in lengths.items()}


def count_pieces(
    words: list[str], scores: dict[str, float], unknown: float, lengths: dict[str, list[int]]
) -> dict[str, int]:
    """Number of pieces in the best segmentation of each word.

    A character that the vocabulary lacks stands for as many pieces as it has
    UTF-8 bytes, each with the score ``unknown``.  Of equal scores the
    segmentation with fewer pieces counts.  ``lengths`` comes from
    :func:`lengths_by_ending`.
    """
    counts, path, get = {}, "", scores.get
    # For every prefix of the word in hand: its best score and number of pieces.
    best, pieces = [0.0], [0]
    for word in sorted(words):
        shared = 0
        for a, b in zip(path, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], pieces[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            own = get(word[end - 1])
            if own is None:
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                top, fewest = best[-1] + unknown * size, pieces[-1] + size
            else:
                top, fewest = best[-1] + own, pieces[-1] + 1
            for length in (2, *lengths.get(word[max(0, end - 3) : end], ())):
                if length > end:
                    break
                own = get(word[end - length : end])
                if own is not None and (score := best[end - length] + own) >= top:
                    count = pieces[end - length] + 1
                    if score > top or count < fewest:
                        top, fewest = score, count
            best.append(top)
            pieces.append(fewest)
        counts[word], path = pieces[-1], word
    return counts


@lru_cache(maxsize=2)
def ranked_vocabulary(model_file: str) -> tuple[dict[str, float], float]:
    """Pieces of a SentencePiece vocabulary with log-probabilities, and that of a byte.

    The vocabulary lists pieces by falling frequency; by Zipf's law the
    probability of the r-th is in proportion to 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]
    pieces.sort(key=lambda p: (-model.get_score(model.piece_to_id(p)), p))
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    scores = {piece: -math.log(r) - total for r, piece in enumerate(pieces, start=1)}
    return scores, -math.log(len(pieces) + 1) - total


def count_tokens(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Number of tokens in every whole text: ``id``, ``n_words`` and ``n_tokens``.

    Words are what white space separates.  Null and empty texts have none.
    """

    def count(batches):
        scores, unknown = ranked_vocabulary(model_file)
        lengths, sizes = lengths_by_ending(scores), {}
        for table in text_slices(batches, "text", limit=16_000_000):
            texts = [Counter((text or "").split()) for text in table["text"].to_pylist()]
            if len(sizes) > REMEMBERED_WORDS:
                sizes.clear()
            new = [w for w in (WORD_START + word for word in set().union(*texts)) if w not in sizes]
            sizes.update(count_pieces(new, scores, unknown, lengths))
            yield pa.RecordBatch.from_arrays([
                table["id"].combine_chunks(),
                pa.array([words.total() for words in texts], pa.int64()),
                pa.array([sum(n * sizes[WORD_START + w] for w, n in words.items()) for words in texts], pa.int64()),
            ], schema=schema)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(kind)), ("n_words", pa.int64()), ("n_tokens", pa.int64())])
    return rows.mapInArrow(count, f"id {kind.simpleString()}, n_words long, n_tokens long")
