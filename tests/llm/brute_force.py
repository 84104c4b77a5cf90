"""Brute-force reference implementations used to verify the operators."""

import re
import string
from collections import defaultdict

import numpy as np
import xxhash

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP))


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(text)
    shingles = [
        " ".join(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    ids = np.array(list(fingerprints))
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    return [
        (left_id, right_id)
        for left_id, value in zip(ids.tolist(), values)
        for right_id in ids[np.bitwise_count(values ^ value) <= max_distance].tolist()
    ]


def remove_duplicate_lines(texts: dict[int, str | None]) -> dict[int, str]:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_MAP)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    return {
        doc_id: "\n".join(
            line
            for line in (text or "").split("\n")
            if len(normalize(line)) < 20
            or len(doc_ids_by_line[normalize(line)]) < 3
            or max(doc_ids_by_line[normalize(line)]) == doc_id
        )
        for doc_id, text in texts.items()
    }


def core_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def is_card_number(match: str) -> bool:
        weighted = [
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            16 <= len(weighted) <= 19
            and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def nearest(
    ids: np.ndarray, vectors: np.ndarray, query_ids, k: int
) -> dict[int, list[int]]:
    neighbors = {}
    for query_id in query_ids:
        scores = (vectors.astype(float) * vectors[ids == query_id].astype(float)).sum(
            axis=1
        )
        ranked_ids = ids[np.lexsort((ids, -scores))]
        neighbors[query_id] = ranked_ids[ranked_ids != query_id][:k].tolist()
    return neighbors
