from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tallyforge.plans import documents
from tests.by_hand import text
from tests.by_hand.graphs import find_connected_components
from tests.support import assert_rows, collect_dicts, read_output_rows


def test_document_centrality(spark, tables):
    expected = []
    for document in tables.rows("documents"):
        if bags := [
            Counter(text.words(sentence))
            for sentence in text.sentences(document["text"])
        ]:
            vocabulary = {word: i for i, word in enumerate(set().union(*bags))}
            counts = np.zeros((len(bags), len(vocabulary)))
            for row, bag in zip(counts, bags):
                row[[vocabulary[word] for word in bag]] = list(bag.values())
            sentence_metrics = enumerate(zip(*text.lexrank(text.cosine_matrix(counts))))
            expected += [
                (document["doc_id"], i, *metrics, metrics[-1] / len(bags))
                for i, metrics in sentence_metrics
            ]
    assert_rows(documents.sentence_centrality(spark, tables.dir), expected)


def test_sentence_transitions(spark, tables):
    expected = []
    for document in tables.rows("documents"):
        classes = {}
        for index, sentence in enumerate(text.sentences(document["text"])):
            bag = Counter(text.words(sentence))
            classes.setdefault(frozenset(bag.items()) or index, []).append((index, bag))
        if classes:
            (class_ids, bags), sizes = zip(
                *(members[0] for members in classes.values())
            ), list(map(len, classes.values()))
            vocabulary = list(set().union(*bags))
            counts = np.array([[bag[word] for word in vocabulary] for bag in bags])
            for class_id, size, is_neighbor in zip(
                class_ids, sizes, text.cosine_matrix(counts).round(9) >= 0.3
            ):
                degree = int(is_neighbor @ sizes)
                transitions = (
                    (
                        class_ids[target],
                        size,
                        sizes[target],
                        degree,
                        sizes[target] / degree,
                    )
                    for target in np.flatnonzero(is_neighbor)
                )
                expected += [
                    (document["doc_id"], class_id, *transition)
                    for transition in transitions
                ]
    assert_rows(documents.sentence_transitions(spark, tables.dir), expected)


@pytest.mark.parametrize("threshold", [-0.1, 1, float("nan")])
def test_rejects_out_of_range_threshold(spark, tiny, threshold):
    with pytest.raises(ValueError, match="threshold"):
        documents.sentence_transitions(spark, tiny.dir, threshold)


def test_word_centrality_is_stationary_under_random_walk(spark, awkward, tmp_path):
    # Synthetic texts that form disconnected components: a long chain, a near cycle and an isolated word.
    disconnected_texts = [
        " ".join(f"zz{i}" for i in range(300)),
        "Ziq zaq " * 500,
        "zolo",
    ]
    extra_rows = [
        {"doc_id": -i, "text": doc_text}
        for i, doc_text in enumerate(disconnected_texts, start=1)
    ]
    tables = awkward.changed(
        tmp_path / "input", "documents", lambda rows: rows + extra_rows
    )
    tokenized_docs = [text.words(row["text"]) for row in tables.rows("documents")]
    counts = Counter(word for words in tokenized_docs for word in words)
    end_counts = Counter(words[-1] for words in tokenized_docs if words)
    edges = Counter(edge for words in tokenized_docs for edge in pairwise(words))

    actual = collect_dicts(documents.word_centrality(spark, tables.dir, str(tmp_path)))
    scores = {row["word"]: row["score"] for row in actual}
    inflow = Counter()
    expected = []
    for (source, target), weight in edges.items():
        inflow[target] += scores[source] * weight / counts[source]
    for component in find_connected_components(counts, edges):
        restart_mass = sum(
            scores[word] * end_counts[word] / counts[word] for word in component
        ) / len(component)
        assert sum(
            abs(inflow[word] + restart_mass - scores[word]) for word in component
        ) <= 9.001e-5 * len(component)
        assert (
            sum(map(scores.get, component)) == pytest.approx(len(component))
            and min(map(scores.get, component)) >= 0
        )
        expected += [
            (
                word,
                counts[word],
                component[0],
                len(component),
                scores[word],
                scores[word] / len(counts),
            )
            for word in component
        ]
    assert_rows(actual, expected)
    transitions = [
        (*edge, float(weight), weight / counts[edge[0]])
        for edge, weight in edges.items()
    ]
    assert_rows(read_output_rows(tmp_path, "word_transitions"), transitions)
