"""Centrality scores and transition probabilities for the sentences and words of long documents."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.sparse import count_vector
from tallyforge.functions.text import sentences, words
from tallyforge.operators import graphs, markov
from tallyforge.operators.edge_tables import Graph
from tallyforge.operators.similarity_join import validate_threshold, similar_pairs
from tallyforge.runtime import materialize, spread, sql
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.tables import read_table


def sentence_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sentence by LexRank over the word-overlap graph of its document."""
    sentence_words_expr = (
        f"transform({sentences('text')}, sentence -> {words('sentence')})"
    )
    documents_df = spread(read_table(spark, data_dir, "documents"))
    centrality_df = graphs.with_overlap_centrality(
        documents_df, sentence_words_expr, keep=["doc_id"]
    )
    return graphs.explode_centrality(centrality_df, "doc_id").selectExpr(
        "doc_id",
        "sentence_no",
        "degree",
        "component_size",
        "centrality",
        "centrality / n_sentences AS probability",
    )


def sentence_transitions(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Compute transition probabilities between each document's sentences with cosine similarity >= `threshold`.

    Sentences with identical count vectors form a class, keyed by its first sentence; a sentence with no words gets
    its own class. Every class has a self-loop. Transitions are uniform over adjacent sentences.
    """
    validate_threshold(threshold)
    classes_df = sql(
        f"""
        SELECT doc_id, counts, struct(min(sentence_no) AS no, int(count(*)) AS size) AS class
        FROM (
            SELECT doc_id, sentence_no, {count_vector(words("sentence"))} AS counts
            FROM documents LATERAL VIEW posexplode({sentences("text")}) AS sentence_no, sentence
        )
        GROUP BY doc_id, counts, if(size(counts.terms) = 0, sentence_no, -1)
        """,
        documents=spread(read_table(spark, data_dir, "documents")),
    )
    classes_df = materialize(classes_df)
    return sql(
        """
        WITH links AS (
            SELECT doc_id, class AS origin, class AS goal FROM classes
            UNION ALL
            SELECT doc_id, stack(2, left, right, right, left) FROM pairs
        )
        SELECT *, to_size / degree AS probability
        FROM (
            SELECT *, int(sum(to_size) OVER (PARTITION BY doc_id, from_no)) AS degree
            FROM (SELECT doc_id, origin.no, goal.no, origin.size, goal.size FROM links)
                AS flat(doc_id, from_no, to_no, from_size, to_size)
        )
        """,
        classes=classes_df,
        pairs=similar_pairs(
            classes_df, "class", "counts", threshold, within=["doc_id"]
        ),
    )


def word_centrality(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance: float = 9e-5,
) -> DataFrame:
    """Rank all words by the stationary distribution of a random walk on the bigram graph.

    At the end of a document the walk restarts anywhere in the word's component. The edges and their transition
    probabilities are written to `word_transitions`.
    """
    words_df = spread(read_table(spark, data_dir, "documents")).selectExpr(
        f"explode(array({words('text')})) AS words"
    )
    graph = Graph.of(
        words_df.selectExpr(
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (source, target)"
        )
    )
    with Outputs(spark, output) as out:
        out.write("word_transitions", markov.transitions(graph))
        # Every word can reach the end of a document, so any initial distribution converges to the same limit.
        # Start from the word counts, which are already close to it.
        scores_df = markov.stationary_distribution(graph, tolerance, start="out_weight")
    prob_expr = f"score / {graph.nodes.count() or 1} AS probability"
    return scores_df.selectExpr(
        "node AS word",
        "bigint(out_weight) AS n",
        "component",
        "component_size",
        "score",
        prob_expr,
    )


JOBS = (sentence_centrality, sentence_transitions, word_centrality)
