"""Reference payer matching (longest common subsequence) and clustering (all-pairs comparison)."""

from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations

import regex

from chargeloom.functions.payer_names import STOP_WORDS
from tests.brute_force.base import table


def normalize_payer_name(name):
    words = set(regex.findall(r"[\p{L}\p{N}]+", (name or "").lower()))
    return " ".join(sorted(words - set(STOP_WORDS)))


def common_subsequence_length(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


@cache
def score(first, second):
    if not first or not second:
        return 0
    words_a = set(first.split())
    words_b = set(second.split())
    shared = sorted(words_a & words_b)
    texts = (
        " ".join(shared + sorted(diff))
        for diff in (set(), words_a - words_b, words_b - words_a)
    )
    return max(
        Fraction(200 * common_subsequence_length(left, right), len(left) + len(right))
        for left, right in combinations(texts, 2)
    )


@cache
def standard_payer(data_dir, name):
    payers = sorted(table(data_dir, "payer_canon"), key=lambda row: row["list_no"])
    rules = sorted(table(data_dir, "payer_rules"), key=lambda row: row["rule_no"])
    payer_map = {
        normalize_payer_name(row["display_name"]): row["display_name"] for row in payers
    }
    rule_map = {
        normalize_payer_name(row["spelling"]): row["display_name"] for row in rules
    }
    normalized = normalize_payer_name(name)
    best = max(
        payer_map, key=lambda candidate: score(normalized, candidate), default=""
    )
    return rule_map.get(
        normalized, payer_map[best] if score(normalized, best) >= 90 else None
    )


def one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def connected_components(nodes, has_edge):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(nodes, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_payer_spellings(data_dir):
    counts = Counter(
        normalize_payer_name(row["payer_name"])
        for row in table(data_dir, "staged_charges")
    )
    del counts[""]
    clusters = connected_components(
        counts, lambda a, b: min(len(a), len(b)) >= 6 and one_edit_apart(a, b)
    )
    for name, cluster in clusters.items():
        canonical = min(cluster, key=lambda member: (-counts[member], member))
        yield name, counts[name], canonical, len(cluster), sum(
            counts[member] for member in cluster
        )
