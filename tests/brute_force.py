"""Pure-Python reference implementations of the graph algorithms."""

from collections import Counter
from collections.abc import Collection

Edges = Collection[tuple[int, int]]


def components(edges: Edges) -> list[tuple[int, int]]:
    labels = {node: node for edge in edges for node in edge}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return [(node, label) for node, label in labels.items() if node != label]


def find_nearest_targets(
    edges: Edges, target_nodes: Collection[int]
) -> list[tuple[int, int, int]]:
    shortest_paths = {node: (0, node) for node in target_nodes}
    for _ in edges:
        for source, target in edges:
            if target in shortest_paths:
                candidate = (shortest_paths[target][0] + 1, shortest_paths[target][1])
                shortest_paths[source] = min(
                    shortest_paths.get(source, candidate), candidate
                )
    return [(node, *path) for node, path in shortest_paths.items()]


def compute_page_ranks(
    edges: Edges, nodes: Collection[int], iterations: int
) -> list[tuple[int, int, float]]:
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = Counter()
        for node, score in scores.items():
            targets = [target for source, target in edges if source == node] or nodes
            contributions.update(dict.fromkeys(targets, score / len(targets)))
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    in_degrees = Counter(target for _, target in edges)
    return [(node, in_degrees[node], score) for node, score in scores.items()]
