"""Brute-force reference implementations in exact arithmetic, used to verify the operators."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

Edge = tuple[int, int]


def group_into_sets(rows) -> dict[int, set]:
    sets = defaultdict(set)
    for key, member in rows:
        sets[key].add(member)
    return dict(sets)


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right))


def find_frequent_itemsets(basket_items, min_support: int) -> list[tuple[list, int]]:
    counts = Counter(
        items
        for basket in group_into_sets(basket_items).values()
        for size in range(1, len(basket) + 1)
        for items in combinations(sorted(basket), size)
    )
    return [
        (list(items), count) for items, count in counts.items() if count >= min_support
    ]


def build_adjacency(edges) -> dict[int, set[int]]:
    return group_into_sets([*edges, *((dst, src) for src, dst in edges)])


def compute_bfs_depths(adjacency: dict[int, set[int]], root: int) -> dict[int, int]:
    depths, queue = {root: 0}, [root]
    for vertex in queue:
        for neighbor in adjacency.get(vertex, set()) - depths.keys():
            depths[neighbor] = depths[vertex] + 1
            queue.append(neighbor)
    return depths


def find_bfs_parents(adjacency: dict[int, set[int]], root: int) -> dict[int, list[int]]:
    """Map each reachable vertex to its BFS parents, in order of increasing depth."""
    depths = compute_bfs_depths(adjacency, root)
    return {
        v: sorted(n for n in adjacency[v] if depths[n] == depths[v] - 1) for v in depths
    }


def components(edges, vertices=()) -> dict[int, int]:
    adjacency, labels = build_adjacency(edges), {}
    for vertex in sorted({*adjacency, *vertices}):
        if vertex not in labels:
            labels |= dict.fromkeys(compute_bfs_depths(adjacency, vertex), vertex)
    return labels


def betweenness(edges, credit_rule: str) -> dict[Edge, Fraction]:
    adjacency = build_adjacency(edges)
    edge_flow = Counter()
    for root in adjacency:
        parents_by_vertex, path_counts = find_bfs_parents(adjacency, root), {}
        for vertex, parents in parents_by_vertex.items():
            path_counts[vertex] = sum(path_counts[parent] for parent in parents) or 1
        vertex_credit = dict.fromkeys(parents_by_vertex, Fraction(1))
        for vertex, parents in reversed(parents_by_vertex.items()):
            for parent in parents:
                path_fraction = Fraction(path_counts[parent], path_counts[vertex])
                flow = vertex_credit[vertex] * (
                    path_fraction
                    if credit_rule == "paths"
                    else Fraction(1, len(parents))
                )
                vertex_credit[parent] += flow
                edge_flow[vertex, parent] += flow
    if credit_rule == "paths":
        return {
            (src, dst): (edge_flow[src, dst] + edge_flow[dst, src]) / 2
            for src, dst in edges
        }
    return {edge: edge_flow[edge] for edge in edges}


def rank_edges_by_betweenness(edges, credit_rule: str) -> list[Edge]:
    scores = betweenness(edges, credit_rule)
    return sorted(
        edges, key=lambda edge: (-int(scores[edge] * 10**9 + Fraction(1, 2)), edge)
    )


def modularity(edges, labels: dict[int, int]) -> Fraction:
    degree_sums = Counter(labels[vertex] for edge in edges for vertex in edge)
    internal_fraction = Fraction(
        sum(labels[src] == labels[dst] for src, dst in edges), len(edges)
    )
    return internal_fraction - sum(
        Fraction(total, 2 * len(edges)) ** 2 for total in degree_sums.values()
    )


def pair_modularity(edges, remaining_edges, labels: dict[int, int]) -> Fraction:
    degree = Counter(vertex for edge in edges for vertex in edge)
    total_degree = 2 * len(edges)
    edge_set = set(remaining_edges)
    internal_pairs = [
        (a, b) for a, b in combinations(sorted(labels), 2) if labels[a] == labels[b]
    ]
    total = sum(
        total_degree * ((a, b) in edge_set) - degree[a] * degree[b]
        for a, b in internal_pairs
    )
    return Fraction(2 * total, total_degree * total_degree)


def divisive_curve(edges) -> list[tuple[int, int, int, int, Fraction]]:
    ranked_edges = rank_edges_by_betweenness(edges, "equal")
    vertices = build_adjacency(edges)
    curve = []
    for step, (src, dst) in enumerate(ranked_edges, start=1):
        labels = components(ranked_edges[step:], vertices)
        if labels[src] != labels[dst]:
            score = pair_modularity(edges, ranked_edges[step:], labels)
            curve.append((step, src, dst, len(set(labels.values())), score))
    return curve


def divisive_communities(edges) -> dict[int, int]:
    vertices = build_adjacency(edges)
    single_community = dict.fromkeys(vertices, min(vertices))
    score, step = max((score, step) for step, *_, score in divisive_curve(edges))
    if score < pair_modularity(edges, edges, single_community):
        return single_community
    return components(rank_edges_by_betweenness(edges, "equal")[step:], vertices)


def build_spanning_forest(sorted_edges) -> list[tuple]:
    """Run Kruskal's algorithm on edges sorted best first; extra fields may follow the endpoints."""
    trees, forest_edges = {}, []
    for edge in sorted_edges:
        smaller, larger = sorted(
            (trees.setdefault(vertex, {vertex}) for vertex in edge[:2]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            trees |= dict.fromkeys(smaller, larger)
            forest_edges.append(edge)
    return forest_edges


def bridges(edges) -> list[tuple[int, int, int, int]]:
    bridge_rows = []
    for src, dst in edges:
        adjacency = build_adjacency(set(edges) - {(src, dst)})
        if dst not in (src_component := compute_bfs_depths(adjacency, src)):
            bridge_rows.append(
                (src, dst, len(src_component), len(compute_bfs_depths(adjacency, dst)))
            )
    return bridge_rows


def bisection(edges) -> list[tuple[int, int, int, int]]:
    labels, rows = components(edges), []
    for component, members in group_into_sets(
        (label, v) for v, label in labels.items()
    ).items():
        remaining_edges = [edge for edge in edges if edge[0] in members]
        split_labels, num_removed = components(remaining_edges), 0
        while len(set(split_labels.values())) == 1:
            remaining_edges, num_removed = (
                rank_edges_by_betweenness(remaining_edges, "paths")[1:],
                num_removed + 1,
            )
            split_labels = components(remaining_edges, members)
        rows += [
            (vertex, component, label, num_removed)
            for vertex, label in split_labels.items()
        ]
    return rows


def find_greedy_communities(edges) -> dict[int, int]:
    labels = {vertex: vertex for vertex in build_adjacency(edges)}
    while True:
        degree_sums = Counter(labels[vertex] for edge in edges for vertex in edge)
        edge_counts = Counter(
            tuple(sorted((labels[src], labels[dst]))) for src, dst in edges
        )
        losses = [
            (degree_sums[a] * degree_sums[b] - 2 * len(edges) * count, a, b)
            for (a, b), count in edge_counts.items()
            if a != b
        ]
        loss, target, source = min(losses, default=(0, None, None))
        if loss >= 0:
            return labels
        labels = {
            vertex: target if label == source else label
            for vertex, label in labels.items()
        }
