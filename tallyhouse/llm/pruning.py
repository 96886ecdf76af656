"""Prune boilerplate subtrees from a page using per-node statistics from its site's style tree."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from tallyhouse.llm.markup import CHROME, MAIN, PLAIN

_CONTENT_WEIGHT = 0.8
_MAIN_WEIGHT = 3
_MIN_MAIN_SHARE = 0.25

# A page's nodes in order, parents before children, each with its site-wide entropies and sizes.
Layout = Sequence[Mapping]


def prune_nodes(nodes: Layout, threshold: float) -> list[bool]:
    """Return a mask of the nodes whose text should be kept.

    A node is kept if it is in the article and both it and every enclosing subtree meet the importance
    threshold. Subtrees on the path to the highest-scoring text are never pruned. If that text is marked
    up as main content, the threshold is scaled down by its importance, so an article repeated across
    the whole site is still kept.
    """
    roles = _propagate_roles(nodes)
    sizes, importance = [0.0] * len(nodes), [0.0] * len(nodes)
    for index, node in enumerate(nodes):
        if node["has_text"] and roles[index] != CHROME:
            presentation = nodes[node["parent"] or 0]["presentation"]
            entropy = (
                _CONTENT_WEIGHT * node["content"] + (1 - _CONTENT_WEIGHT) * presentation
            )
            sizes[index], importance[index] = node["mean_chars"], entropy * (
                1 - node["link_share"]
            )

    # Trust main-content markup unless there is far more original text outside it.
    main_size = sum(size for size, role in zip(sizes, roles) if role == MAIN)
    trust_markup = main_size > _MIN_MAIN_SHARE * sum(
        size * value for size, value in zip(sizes, importance)
    )
    if trust_markup:
        importance = [
            value * (_MAIN_WEIGHT if role == MAIN else 0)
            for value, role in zip(importance, roles)
        ]
    scores = [size * value for size, value in zip(sizes, importance)]
    if trust_markup:
        threshold *= min(importance[scores.index(max(scores))], 1)

    path = _find_main_content_path(nodes, scores)
    article_range = _find_article_range(nodes, roles, path)
    protected = set(path)
    subtree_sizes = _sum_subtrees(nodes, sizes)
    subtree_scores = _sum_subtrees(nodes, scores)
    retained = [True]
    for index, node in enumerate(nodes[1:], start=1):
        retained.append(
            retained[node["parent"]]
            and (
                index in protected
                or subtree_scores[index] >= threshold * subtree_sizes[index]
            )
        )
    return [
        retained[index] and index in article_range and value > 0 and value >= threshold
        for index, value in enumerate(importance)
    ]


def _propagate_roles(nodes: Layout) -> list[int]:
    roles = [PLAIN]
    for node in nodes[1:]:
        candidate_roles = node["role"], roles[node["parent"]]
        roles.append(CHROME if CHROME in candidate_roles else max(candidate_roles))
    return roles


def _sum_subtrees(nodes: Layout, values: Sequence[float]) -> list[float]:
    totals = list(values)
    for index in range(len(nodes) - 1, 0, -1):
        totals[nodes[index]["parent"]] += totals[index]
    return totals


def _find_main_content_path(nodes: Layout, scores: Sequence[float]) -> list[int]:
    """Return the path to the root from the node whose children have the highest total score."""
    child_scores = [0.0] * len(nodes)
    for node, score in zip(nodes, scores):
        child_scores[node["parent"] or 0] += score
    path = [child_scores.index(max(child_scores))]
    while path[-1]:
        path.append(nodes[path[-1]]["parent"])
    return path


def _find_article_range(
    nodes: Layout, roles: Sequence[int], path: Sequence[int]
) -> range:
    """Return the node range from the headline to the end of the ``article`` enclosing the main content node.

    Without an enclosing ``article``, the range ends with the last subtree of the same ``kind`` as that node.
    Comments and teasers have as much entropy as the article, so they are excluded by position.
    """
    article_index = next(
        (index for index in path if nodes[index]["tag"] == "article"), None
    )
    content_indices = set()
    for index, node in enumerate(nodes):
        is_content_root = (
            node["kind"] == nodes[path[0]]["kind"]
            if article_index is None
            else index == article_index
        )
        if is_content_root or node["parent"] in content_indices:
            content_indices.add(index)
    headlines = [
        index
        for index in range(max(content_indices) + 1)
        if nodes[index]["tag"] == "h1" and roles[index] != CHROME
    ]
    return range(min([*content_indices, *headlines[-1:]]), max(content_indices) + 1)
