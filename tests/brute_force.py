"""Brute-force reference implementations for testing the distributed iterative algorithms."""

from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from statistics import fmean


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[tuple]:
    """Return (node, minimum node in its component, component size) for each node."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [(node, min(members), len(members)) for node, members in components.items()]


def similar_pairs(
    sets: dict, min_jaccard: Fraction, min_overlap: int
) -> set[frozenset]:
    return {
        frozenset((a, b))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b])
        >= max(min_overlap, min_jaccard * len(sets[a] | sets[b]))
    }


def greedy_set_cover(sets: dict, limit: int) -> list[tuple]:
    universe, covered, selected = set().union(*sets.values()), set(), []
    while len(selected) < limit and covered != universe:
        best = min(sets, key=lambda name: (-len(sets[name] - covered), name))
        gain = len(sets[best] - covered)
        covered |= sets[best]
        selected.append(
            (len(selected) + 1, best, gain, len(covered), len(covered) / len(universe))
        )
    return selected


def propagated_scores(
    video_tags: list[tuple], links: list[tuple], topics, steps
) -> list[tuple]:
    tags_by_video = group_by_key(video_tags)
    videos_by_tag = group_by_key((tag, video) for video, tag in video_tags)
    topics_by_video = dict(group_by_key(link for link in links if link[1] in topics))
    unlabeled = tags_by_video.keys() - topics_by_video.keys()
    rows = []
    for topic in topics:
        scores = dict.fromkeys(unlabeled, 0.0)
        scores |= {
            video: (topic in labels) / len(labels)
            for video, labels in topics_by_video.items()
        }
        for _ in range(steps):
            tag_scores = {
                tag: fmean(map(scores.get, videos))
                for tag, videos in videos_by_tag.items()
            }
            scores |= {
                video: fmean(map(tag_scores.get, tags_by_video[video]))
                for video in unlabeled
            }
        rows += [(video, topic, scores[video]) for video in unlabeled]
    return rows
