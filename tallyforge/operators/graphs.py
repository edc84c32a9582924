"""Connected components and LexRank centrality (Erkan and Radev, 2004) for small graphs stored one per row.

Each graph, such as a molecule or a document, is contained in a single row, so it is processed without a shuffle
or an edge table. For symmetric weights, the limit of LexRank's random walk has a closed form: a node's degree
divided by the mean degree of its component.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.functions.literals import quote
from tallyforge.operators.batches import to_list_array, to_numpy, with_batch_columns

# Compute the cosine similarity matrix in chunks of about this many values to bound memory use on long texts.
STRIP_VALUES = 1 << 21

# One array element per sentence. Components are numbered from 0 by descending size, then by their first sentence.
CENTRALITY_SCHEMA = "degree array<double>, component_no array<int>, component_size array<int>, centrality array<double>"


def with_component_count(
    df: DataFrame, nodes: str, sources: str, targets: str, keep: Sequence[str]
) -> DataFrame:
    """Add `n_components`, computed from each row's arrays of integer node IDs, edge sources and edge targets.

    Edges with an unknown or null endpoint are ignored.
    """

    def count_components(*id_lists: pa.ListArray) -> list[np.ndarray]:
        ids, *endpoints = (
            (_list_parent_indices(lists) << 33) + to_numpy(lists.flatten())
            for lists in id_lists
        )
        is_valid_edge = np.isin(endpoints[0], ids) & np.isin(endpoints[1], ids)
        src, dst = (
            np.searchsorted(np.sort(ids), endpoint[is_valid_edge])
            for endpoint in endpoints
        )
        is_root = merge_components(np.arange(len(ids)), src, dst) == np.arange(len(ids))
        return [
            np.bincount(
                _list_parent_indices(id_lists[0])[is_root], minlength=len(id_lists[0])
            )
        ]

    null_sentinels = (
        (nodes, -(1 << 31) - 1),
        (sources, -(1 << 31) - 2),
        (targets, -(1 << 31) - 2),
    )
    inputs = [
        f"transform({ids}, id -> coalesce(id, {sentinel}))"
        for ids, sentinel in null_sentinels
    ]
    return with_batch_columns(df, count_components, inputs, "n_components int", keep)


def with_overlap_centrality(
    df: DataFrame, sentence_words: str, keep: Sequence[str]
) -> DataFrame:
    """Compute LexRank from the cosine similarity of word counts. `sentence_words` has one word array per sentence.

    A sentence's degree is the dot product of its unit vector with the sum of the text's unit vectors, and components
    are found through shared words. This avoids pairwise comparisons, whose cost is quadratic in the text length.
    """

    def compute_centrality(texts: pa.ListArray) -> list[pa.Array]:
        text_ids = _list_parent_indices(texts)
        sentences = texts.flatten()
        words = sentences.flatten().dictionary_encode()
        vocab_size = max(len(words.dictionary), 1)
        pair_keys, counts = np.unique(
            _list_parent_indices(sentences) * vocab_size + to_numpy(words.indices),
            return_counts=True,
        )
        sentence, word = np.divmod(pair_keys, vocab_size)
        weights = counts / np.sqrt(np.bincount(sentence, counts * counts))[sentence]
        _, first, term = np.unique(
            text_ids[sentence] * vocab_size + word,
            return_index=True,
            return_inverse=True,
        )
        degree = 1 + np.bincount(
            sentence,
            weights * (np.bincount(term, weights)[term] - weights),
            len(sentences),
        )
        return _centralities(
            texts,
            degree,
            merge_components(
                np.arange(len(sentences)), sentence, sentence[first][term]
            ),
        )

    return with_batch_columns(
        df,
        compute_centrality,
        [sentence_words],
        CENTRALITY_SCHEMA,
        keep,
        batch_rows=256,
    )


def with_cosine_centrality(
    df: DataFrame,
    sentences: str,
    encode: Callable[[pa.Array], np.ndarray],
    keep: Sequence[str],
    threshold: float | None = None,
) -> DataFrame:
    """Compute LexRank from the cosine similarity of the embeddings that `encode` returns for the `sentences` array.

    Edge weights are similarities clipped at 0. With a `threshold`, the weight is 1 at or above the threshold and
    0 otherwise. Every sentence has a self-loop of weight 1, and zero vectors have no other edges.
    """
    if threshold is not None and not 0 <= threshold < 1:
        raise ValueError(f"the threshold must lie in [0, 1), not at {threshold}")

    def compute_centrality(texts: pa.ListArray) -> list[pa.Array]:
        unit_vectors = normalize_rows(encode(texts.flatten()))
        degree = np.zeros(len(unit_vectors))
        root = np.zeros(len(unit_vectors), int)
        start = 0
        for size in texts.value_lengths().to_pylist():
            text_slice = slice(start, start + size)
            degree[text_slice], root[text_slice] = _cosine_graph(
                unit_vectors[text_slice], threshold
            )
            root[text_slice] += start
            start += size
        return _centralities(texts, degree, root)

    return with_batch_columns(
        df, compute_centrality, [sentences], CENTRALITY_SCHEMA, keep, batch_rows=64
    )


def explode_centrality(centrality_df: DataFrame, key: str) -> DataFrame:
    """Explode the centrality arrays into one row per sentence, with its `sentence_no` and its text's `n_sentences`."""
    return centrality_df.selectExpr(
        quote(key),
        "size(degree) AS n_sentences",
        "posexplode(arrays_zip(degree, component_no, component_size, centrality)) AS (sentence_no, node)",
    ).selectExpr("* EXCEPT (node)", "node.*")


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows are unchanged, so their cosine similarity with any vector is 0."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1.0)


def merge_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components connected by the edges from `src` to `dst` using union-find, and return the new roots.

    `root` maps each node to the smallest node in its component and may be modified in place.
    """
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    return root


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.arange(len(lists)).repeat(to_numpy(lists.value_lengths().fill_null(0)))


def _cosine_graph(
    unit_vectors: np.ndarray, threshold: float | None
) -> tuple[np.ndarray, np.ndarray]:
    n = len(unit_vectors)
    degree = np.zeros(n)
    root = np.arange(n)
    nonzero = unit_vectors.any(axis=1)
    for chunk in np.array_split(np.arange(n), n * n // STRIP_VALUES + 1):
        weights = unit_vectors[chunk] @ unit_vectors.T
        if threshold is not None:
            weights = (weights >= threshold) & nonzero & nonzero[chunk, None]
        weights = np.maximum(weights, 0.0)
        weights[np.arange(len(chunk)), chunk] = 1.0
        row, column = np.nonzero(weights)
        degree[chunk], root = weights.sum(axis=1), merge_components(
            root, chunk[row], column
        )
    return degree, root


def _centralities(
    texts: pa.ListArray, degree: np.ndarray, root: np.ndarray
) -> list[pa.Array]:
    roots, component, sizes = np.unique(root, return_inverse=True, return_counts=True)
    text_ids = _list_parent_indices(texts)[roots]
    ranks = np.zeros(len(roots), int)
    ranks[np.lexsort((-sizes, text_ids))] = np.arange(len(roots)) - np.searchsorted(
        text_ids, text_ids
    )
    centrality = degree / (np.bincount(component, degree) / sizes)[component]
    lengths = to_numpy(texts.value_lengths())
    return [
        to_list_array(values, lengths)
        for values in (degree, ranks[component], sizes[component], centrality)
    ]
