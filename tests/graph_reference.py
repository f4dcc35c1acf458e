"""Plain-Python graph algorithms used as brute-force references in tests."""

from __future__ import annotations

from collections import deque

import numpy as np


def bfs(adj: dict[str, list[str]], s: str) -> tuple[dict[str, int], dict[str, float]]:
    """Distances (>= 0) and shortest-path counts from s."""
    dist = {s: 0}
    sigma = {s: 1.0}
    q = deque([s])
    while q:
        u = q.popleft()
        for w in adj.get(u, []):
            if w not in dist:
                dist[w] = dist[u] + 1
                sigma[w] = 0.0
                q.append(w)
            if dist[w] == dist[u] + 1:
                sigma[w] += sigma[u]
    return dist, sigma


def shortest_hops(vertices, adj):
    out = {}
    for s in vertices:
        dist, _ = bfs(adj, s)
        for t, d in dist.items():
            if t != s:
                out[(s, t)] = d
        cyc = [dist[u] + 1 for u in vertices if u in dist and s in adj.get(u, [])]
        if cyc:
            out[(s, s)] = min(cyc)
    return out


def betweenness(vertices, adj):
    info = {s: bfs(adj, s) for s in vertices}
    bc = {v: 0.0 for v in vertices}
    for s in vertices:
        ds, ss = info[s]
        for t, d in ds.items():
            if t == s:
                continue
            for v in vertices:
                if v in (s, t) or v not in ds:
                    continue
                dv, sv = info[v]
                if t in dv and ds[v] + dv[t] == d:
                    bc[v] += ss[v] * sv[t] / ss[t]
    return bc


def components(vertices, adj):
    reach = {s: set(bfs(adj, s)[0]) for s in vertices}
    comp = {}
    for v in vertices:
        members = [u for u in vertices if u in reach[v] and v in reach[u]]
        comp[v] = (min(members), len(members))
    return comp


def first_successor(vertices, adj):
    first = {u: min(ws) for u, ws in adj.items() if ws}
    out = {}
    for s in vertices:
        seen = {s}
        cur = s
        k = 0
        while True:
            if cur not in first:
                out[s] = ("dead_end", k)
                break
            cur = first[cur]
            k += 1
            if cur == s:
                out[s] = ("cycle", k)
                break
            if cur in seen:
                out[s] = ("other_cycle", k)
                break
            seen.add(cur)
    return out


def pagerank(vertices, adj, d=0.85):
    idx = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    m = np.zeros((n, n))
    for u in vertices:
        outs = adj.get(u, [])
        if outs:
            for w in outs:
                m[idx[w], idx[u]] += 1.0 / len(outs)
        else:
            m[:, idx[u]] += 1.0 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {v: r[idx[v]] for v in vertices}


def dijkstra_metres(vertices, adj, length):
    import heapq

    out = {}
    for s in vertices:
        best = {}
        heap = [(0.0, 0, s)]
        done = set()
        while heap:
            c, h, u = heapq.heappop(heap)
            if u in done:
                continue
            done.add(u)
            if u != s:
                best[u] = (c, h)
            for w in adj.get(u, []):
                if w not in done:
                    heapq.heappush(heap, (c + length[w], h + 1, w))
        for t, v in best.items():
            out[(s, t)] = v
    return out
