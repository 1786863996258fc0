"""Source mixes, shards and packed sequences."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from circlekit.llm import common, mixing, packing, sharding


def fair_targets(sizes, weights, most):
    """Shares by weight, capped again and again until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        level = (total - sum(most * sizes[s] for s in capped)) / max(
            sum(w for s, w in weight.items() if s not in capped), 1e-9)
        over = {s for s in sizes if s not in capped and level * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in capped else level * weight[s] for s in sizes}
        capped |= over


def test_mix_comes_near_its_targets(frame):
    rng = random.Random(3)
    rows = []
    for source, n in (("a", 400), ("b", 30), ("c", 200), (None, 100), ("é", 1)):
        for _ in range(n):
            size = rng.choice([0, 5, 20, 20, 60, 900])
            rows.append((len(rows), " \t".join(["w"] * size) or None, source, "clash"))
    got = mixing.mix_sources(frame(rows, "doc_id long, text string, source string, target string"), [5, 2, 1])
    sizes, taken, target, missing = Counter(), Counter(), {}, {}
    for r in got.collect():
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.times
        target[r.source], missing[r.source] = r.target, r.missing
        assert 0 <= r.times <= 3
    assert sum(1 for _ in rows) == got.count()
    assert target == pytest.approx(fair_targets(sizes, [5, 2, 1], 3))
    assert {s: taken[s] + missing[s] for s in sizes} == pytest.approx(target, abs=1)
    for source in ("a", "c", None):
        assert taken[source] == pytest.approx(target[source], rel=0.02)


def test_mix_of_nothing(frame):
    schema = "doc_id long, text string, source string"
    assert mixing.mix_sources(frame([], schema), [1]).count() == 0
    assert [r.times for r in mixing.mix_sources(frame([(1, None, None)], schema), [1]).collect()] == [0]


def test_rows_move_only_where_weights_change(frame):
    docs = frame([(i,) for i in range(6000)], "doc_id long")
    even = sharding.Topology.even(2, 3, 4)
    heavier = sharding.Topology({r: {k: {s: 2.0 if s == 5 else w for s, w in row.items()}
                                     for k, row in racks.items()} for r, racks in even.tree.items()})
    placed = sharding.place(docs, "doc_id", even)
    placed = sharding.place(placed, "doc_id", even.with_shard_in_new_region(), "grown")
    rows = sharding.place(placed, "doc_id", heavier, "heavier").collect()
    assert {r.grown for r in rows if r.grown != r.shard} == {24}
    assert all(180 < n < 330 for n in Counter(r.shard for r in rows).values())
    # Shard 5 is in the second rack of the first region: nothing moves between other racks.
    assert all(r.heavier // 4 == 1 or r.heavier // 12 == 0 for r in rows if r.heavier != r.shard)
    assert sum(r.heavier == 5 for r in rows) > 1.5 * sum(r.shard == 5 for r in rows)


def test_row_numbers_have_no_gaps(frame):
    rows = frame([(None if i % 3 else "g", i) for i in range(500)], "g string, i long")
    groups = defaultdict(list)
    for r in common.number_rows(rows, "g", "i", "n", rows_per_part=20).collect():
        groups[r.g].append(r.n)
    assert {g: sorted(n) for g, n in groups.items()} == {"g": list(range(167)), None: list(range(333))}


@pytest.mark.parametrize("counts", [{}, {7: 1}, {1: 500}, {60: 9, 40: 4, 55: 3, 45: 3, 10: 30}, {51: 20}])
def test_window_plans_use_every_piece_once(counts):
    used = Counter()
    for pattern, repeats in packing.plan_windows(counts, 100):
        assert sum(pattern) <= 100 and repeats > 0
        for n in pattern:
            used[n] += repeats
    assert used == Counter(counts)


def test_packed_ids_come_back(frame, tokenizers_dir):
    from tokenizers import Tokenizer

    file = f"{tokenizers_dir}/word_bpe_49k.json"
    rng = random.Random(4)
    odd = [None, "", "İstanbul ΑΣ. x's don't a1b2\x1cc\x85d", "<|endoftext|> ...  \n\n two", "word " * 3000, "漢字🙂"]
    texts = odd + [" ".join(rng.choices(["Tree", "tree,", "of", "läuft", "9.5"], k=rng.randrange(400))) for _ in range(150)]
    docs = frame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.cut_documents(docs, file, window=256, end_id=1)
    rows = packing.pack(pieces, window=256).collect()
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    whole, sequences = defaultdict(bytes), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.id, r.start)):
        assert len(whole[r.id]) == 4 * r.start and len(r.ids) == 4 * r.length
        whole[r.id] += bytes(r.ids)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert zlib.crc32(whole[i]) == zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids))
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences[r.sequence_id] == r.offset
        sequences[r.sequence_id] += r.length
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(sequences.values()) > 0.9 * 256 * len(sequences)


def test_packing_with_clashing_columns(frame):
    rows = frame([(i, 1 + i % 5, "x", 7, 8) for i in range(40)], "id long, length long, n string, offset long, rank_from long")
    got = packing.pack(rows, window=8).collect()
    places = {(r.sequence_id, r.offset + i) for r in got for i in range(r.length)}
    assert len(got) == 40 and len(places) == sum(r.length for r in got) and {r.n for r in got} == {"x"}


def test_packing_nothing(frame):
    assert packing.pack(frame([], "id long, length long")).count() == 0
