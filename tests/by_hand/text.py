"""Reference implementations of sentence splitting, text embedding and LexRank using dense matrices."""

import re
from functools import cache

import numpy as np

from tests.support import Tables


def sentences(text: str | None) -> list[str]:
    segments = (
        segment.strip(" \t\r\n")
        for segment in re.split(r"(?<=[.!?])[ \t\r\n]", text or "")
    )
    return [segment for segment in segments if segment]


def words(text: str | None) -> list[str]:
    return [word.lower() for word in re.findall(r"[^\W_]+", text or "")]


@cache
def _load_word_vectors(tables: Tables) -> dict[str, np.ndarray]:
    return dict(zip(*tables.tensor("word_vectors")))


def encode(tables: Tables, text: str | None) -> tuple[int, np.ndarray]:
    vectors = _load_word_vectors(tables)
    matched_vectors = [vectors[word] for word in words(text)[:128] if word in vectors]
    return len(matched_vectors), (
        np.mean(matched_vectors, axis=0) if matched_vectors else np.zeros(384)
    )


def cosine_matrix(vectors) -> np.ndarray:
    """Return pairwise cosine similarities. The diagonal is always 1; zero vectors score 0 against all others."""
    unit_vectors = np.array(
        [vector / (np.linalg.norm(vector) or 1) for vector in vectors]
    )
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, 1)
    return similarities


def components(adjacency: np.ndarray) -> list[list[int]]:
    """Return the connected components of an adjacency matrix, ordered by descending size and then by smallest node."""
    result, unvisited = [], set(range(len(adjacency)))
    while unvisited:
        members = [min(unvisited)]
        unvisited.remove(members[0])
        for node in members:
            discovered = unvisited.intersection(
                np.flatnonzero(adjacency[node]).tolist()
            )
            unvisited -= discovered
            members += discovered
        result.append(sorted(members))
    return sorted(result, key=lambda members: -len(members))


def lexrank(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's degree, component size and score (degree divided by its component's mean degree)."""
    degree = weights.sum(axis=1)
    size = np.zeros(len(weights), int)
    score = np.zeros(len(weights))
    for members in components(weights > 0):
        size[members], score[members] = (
            len(members),
            degree[members] / degree[members].mean(),
        )
    return degree, size, score


@cache
def summarise(tables: Tables, description: str | None) -> tuple[int, list[int], str]:
    if not (candidates := sentences(description)):
        return 0, [], ""
    *_, score = lexrank(
        np.maximum(
            cosine_matrix(encode(tables, sentence)[1] for sentence in candidates), 0
        )
    )
    top_indices = sorted(range(len(candidates)), key=lambda i: -round(score[i], 9))[:5]
    return len(candidates), top_indices, " ".join(candidates[i] for i in top_indices)


def pair_similarity(tables: Tables, pair: dict) -> float:
    texts = pair["title_en"], summarise(tables, pair["description_en"])[2]
    return float(cosine_matrix(encode(tables, text)[1] for text in texts)[0, 1])
