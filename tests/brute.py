"""Plain-Python reference answers for the graph jobs that have no SQL form.

They read the raw adjacency table with pyarrow and follow the definitions
directly; they are meant for small tables only.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque

import pyarrow.parquet as pq


def listed_sets(path: str) -> dict[int, set[int]]:
    t = pq.read_table(path).to_pydict()
    sets: dict[int, set[int]] = defaultdict(set)
    for uid, friends in zip(t["user_id"], t["friends"]):
        s = sets[uid]
        for tok in (friends or "").split(","):
            if re.fullmatch("[0-9]+", tok) and int(tok) != uid:
                s.add(int(tok))
    return dict(sets)


def confirmed(sets: dict[int, set[int]]) -> dict[int, set[int]]:
    adj: dict[int, set[int]] = defaultdict(set)
    for u, fs in sets.items():
        for f in fs:
            if u in sets.get(f, ()):
                adj[u].add(f)
    return dict(adj)


def components(sets, adj) -> dict[int, tuple[int, int]]:
    seen: dict[int, int] = {}
    comps: dict[int, list[int]] = {}
    for start in sets:
        if start in seen:
            continue
        members, queue = [start], deque([start])
        seen[start] = start
        while queue:
            u = queue.popleft()
            for v in adj.get(u, ()):
                if v not in seen:
                    seen[v] = start
                    members.append(v)
                    queue.append(v)
        comps[start] = members
    out = {}
    for members in comps.values():
        low = min(members)
        for m in members:
            if m in sets:
                out[m] = (low, len(members))
    return out


def core_numbers(sets, adj) -> dict[int, int]:
    deg = {u: len(adj.get(u, ())) for u in set(sets) | set(adj)}
    core = {}
    remaining = dict(deg)
    buckets: dict[int, set[int]] = defaultdict(set)
    for u, d in remaining.items():
        buckets[d].add(u)
    k = 0
    while remaining:
        d = min(b for b in buckets if buckets[b])
        k = max(k, d)
        u = buckets[d].pop()
        core[u] = k
        del remaining[u]
        for v in adj.get(u, ()):
            if v in remaining:
                dv = remaining[v]
                buckets[dv].discard(v)
                remaining[v] = dv - 1
                buckets[dv - 1].add(v)
    return {u: core.get(u, 0) for u in sets}


def hops(sets, adj, source: int) -> dict[int, int]:
    if source not in sets:
        return {}
    dist = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def betweenness(adj) -> dict[int, float]:
    """Mean share of the shortest chains between two others that pass through each member."""
    out = dict.fromkeys(adj, 0.0)
    for s in adj:
        chains, dist, seen = defaultdict(int, {s: 1}), {s: 0}, [s]
        for u in seen:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    seen.append(v)
                if dist[v] == dist[u] + 1:
                    chains[v] += chains[u]
        behind = dict.fromkeys(seen, 0.0)
        for v in reversed(seen[1:]):
            for u in adj[v]:
                if dist[u] == dist[v] - 1:
                    behind[u] += chains[u] / chains[v] * (1 + behind[v])
            out[v] += behind[v]
    others = (len(adj) - 1) * (len(adj) - 2)
    return {v: total / others if others else 0.0 for v, total in out.items()}


def pagerank(adj, damping: float = 0.85, rounds: int = 300) -> dict[int, float]:
    nodes = [u for u in adj if adj[u]]
    n = len(nodes)
    rank = {u: 1.0 / n for u in nodes}
    for _ in range(rounds):
        new = {u: (1 - damping) / n for u in nodes}
        for u in nodes:
            share = damping * rank[u] / len(adj[u])
            for v in adj[u]:
                new[v] += share
        rank = new
    return rank


def triangles(adj) -> int:
    total = 0
    for u, fs in adj.items():
        for v in fs:
            if v > u:
                total += sum(1 for w in fs & adj.get(v, set()) if w > v)
    return total


def second_degree(adj) -> dict[int, int]:
    out = {}
    for u, fs in adj.items():
        if not fs:
            continue
        reach = set()
        for m in fs:
            reach |= adj.get(m, set())
        reach -= fs
        reach.discard(u)
        out[u] = len(reach)
    return out


def similar_pairs(sets, threshold: float = 0.5, min_size: int = 5) -> dict[tuple[int, int], float]:
    big = {u: s for u, s in sets.items() if len(s) >= min_size}
    index: dict[int, list[int]] = defaultdict(list)
    for u, s in big.items():
        for f in s:
            index[f].append(u)
    out = {}
    for u, s in big.items():
        cands = {v for f in s for v in index[f] if v > u}
        for v in cands:
            inter = len(s & big[v])
            j = inter / (len(s) + len(big[v]) - inter)
            if j >= threshold:
                out[(u, v)] = j
    return out
