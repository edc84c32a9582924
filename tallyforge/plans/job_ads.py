"""Pairs of job titles and descriptions: audits, extractive summaries, and a model of their similarity."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyforge.functions.arrays import top_k_indices, cosine, dot, euclidean, norm
from tallyforge.functions.literals import array
from tallyforge.functions.numeric import zero_if_close
from tallyforge.functions.sparse import sparse_dot
from tallyforge.functions.text import sentences
from tallyforge.models.stages import ModelStage, Panel, with_predictions
from tallyforge.models.text_encoder import (
    PairSimilarity,
    WordVectors,
    encoder_input,
    tune_similarity,
)
from tallyforge.models.training import TrainingSet
from tallyforge.operators import graphs, profiling
from tallyforge.operators.correlation import label_correlations
from tallyforge.operators.edge_tables import (
    Graph,
    connected_components,
    with_component_numbers,
)
from tallyforge.operators.encoding import with_expressions
from tallyforge.operators.hashing import NUM_HASH_BUCKETS, HashingEncoder
from tallyforge.operators.inference import apply_model
from tallyforge.operators.quantiles import percentile_rank, quantiles
from tallyforge.operators.sampling import shuffled_batches
from tallyforge.runtime import create_local_df, materialize, spread, sql
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.tables import SCHEMAS, read_table

KEY = "pair_id"
LABELLED = "label IN (0, 1)"
EXAMPLE = (KEY, "subset", "label")
SUMMARY_SENTENCES = 5
TUNED_ENCODER = "tuned_encoder"
# The two kinds of id that each side of a pair has. Where one agrees between the sides, so should the other.
ID_NAMES = ("job_id", "row_index")

# Takes texts, and returns one vector of any fixed length for each.
Encoder = Callable[[Sequence[str]], Sequence[Sequence[float]]]


def _load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_ad_pairs")


def _load_encoder(spark: SparkSession, data_dir: str) -> WordVectors:
    return WordVectors.load(read_table(spark, data_dir, "model_weights"))


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values and the longest text of every column, per subset."""
    pairs = _load_pairs(spark, data_dir)
    return profiling.audit_columns(
        pairs,
        [name for name in pairs.columns if name not in (KEY, "subset")],
        ["subset"],
    )


def key_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the ids on the title and description sides, and check that row index and job id agree."""
    sides = array(
        f"""struct('{name}' AS id_name, {name}_title_en AS title_id, {name}_description_en AS description_id,
                   {name}_title_en = {name}_description_en AND {other}_title_en != {other}_description_en
                       AS violates)"""
        for name, other in (ID_NAMES, ID_NAMES[::-1])
    )
    ids = _load_pairs(spark, data_dir).selectExpr("*", f"inline({sides})")
    with Outputs(spark, output) as out:
        out.write(
            "violating_pairs",
            ids.where("violates").drop("title_id", "description_id", "violates"),
        )
        compared = profiling.compare_key_sets(
            ids, "title_id", "description_id", ["subset", "id_name"]
        )
    violations = profiling.hit_rates(ids, ["subset", "id_name"], "violates")
    return (
        violations.join(compared, ["subset", "id_name"], "left")
        .fillna(0)
        .selectExpr(
            "subset",
            "id_name",
            "n_left AS n_title",
            "n_right AS n_description",
            "n_both",
            "n_same_place",
            "n_both = n_left AND n_both = n_right AS all_equal",
            "n_hits AS n_violations",
        )
    )


def length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description lengths against the encoder's limit, and the label balance, per subset."""
    lengths = materialize(
        _load_pairs(spark, data_dir).selectExpr(
            "subset", "label", "length(description_en) AS chars"
        )
    )
    return sql(
        f"""
        WITH totals AS (
            SELECT subset, count(*) AS n_pairs, count_if(label = 1) / count(*) AS same_share, count(chars) AS n,
                   avg(chars) AS mean_length, stddev_samp(chars) AS std_length,
                   min(chars) AS min_length, max(chars) AS max_length,
                   {percentile_rank("chars", 128)} AS rank_128, {percentile_rank("chars", 1000)} AS rank_1000
            FROM lengths GROUP BY subset
        )
        SELECT subset, n_pairs, same_share, n, mean_length, std_length, min_length, p25, p50, p75, p90,
               max_length, rank_128, rank_1000
        FROM totals LEFT JOIN cuts USING (subset)
        """,
        lengths=lengths,
        cuts=quantiles(
            lengths, "chars", ["subset"], profiling.QUARTILES | {"p90": 0.9}
        ).drop("n"),
    )


def sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the descriptions into sentences, and encode each with the supplied word vectors."""
    descriptions = spread(_load_pairs(spark, data_dir).select(KEY, "description_en"))
    split = descriptions.selectExpr(
        KEY, f"posexplode({sentences('description_en')}) AS (sentence_no, sentence)"
    )
    return _load_encoder(spark, data_dir).with_vectors(split, "sentence")


def _rank_sentences(
    pairs: DataFrame,
    encoder: WordVectors,
    keep: Sequence[str],
    threshold: float | None = None,
) -> DataFrame:
    split = spread(pairs).selectExpr("*", f"{sentences('description_en')} AS sentences")
    inputs = f"transform(sentences, sentence -> {encoder_input('sentence')})"
    return graphs.with_cosine_centrality(
        split, inputs, lambda texts: encoder.encode(texts)[1], keep, threshold
    )


def sentence_clusters(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Group each description's sentences into connected topics, and score each sentence within its topic."""
    ranked = _rank_sentences(
        _load_pairs(spark, data_dir), _load_encoder(spark, data_dir), [KEY], threshold
    )
    return graphs.explode_centrality(ranked, KEY).selectExpr(
        KEY,
        "sentence_no",
        "component_no AS cluster_no",
        "component_size AS cluster_size",
        "int(degree) AS degree",
        "centrality / component_size AS score",
    )


def with_summaries(
    pairs: DataFrame, encoder: WordVectors, keep: Sequence[str]
) -> DataFrame:
    """Add the most central sentences of `description_en`, most central first, and the `summary` they form."""
    return _rank_sentences(pairs, encoder, [*keep, "sentences"]).selectExpr(
        *keep,
        "size(sentences) AS n_sentences",
        f"{top_k_indices('centrality', SUMMARY_SENTENCES)} AS picked",
        "transform(picked, i -> sentences[i]) AS picked_sentences",
        "array_join(picked_sentences, ' ') AS summary",
    )


def summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Shorten each description to its five most central sentences, and store those with their vectors."""
    encoder = _load_encoder(spark, data_dir)
    summarised = materialize(
        with_summaries(_load_pairs(spark, data_dir), encoder, [KEY, "subset"])
    )
    chosen = summarised.selectExpr(
        KEY,
        "subset",
        "inline(arrays_zip(picked, picked_sentences)) AS (sentence_no, sentence)",
    )
    with Outputs(spark, output) as out:
        out.write(
            "summary_vectors", encoder.with_vectors(chosen, "sentence"), ["subset"]
        )
        out.write("summaries", summarised.drop("picked_sentences"), ["subset"])
    return summarised.select(KEY, "n_sentences", "picked", "summary")


def training_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Shuffled batches of title, summary and label examples for training an encoder."""
    train = _load_pairs(spark, data_dir).where(f"subset = 'train' AND {LABELLED}")
    examples = with_summaries(
        train, _load_encoder(spark, data_dir), [KEY, "title_en", "label"]
    ).selectExpr(
        KEY, "coalesce(title_en, '') AS title", "summary", "double(label) AS label"
    )
    batches = shuffled_batches(materialize(examples), KEY, batch_size, seed)
    with Outputs(spark, output) as out:
        return out.store(
            "training_batches",
            batches.select(KEY, "batch_no", "slot", "title", "summary", "label"),
        )


def _labelled_summaries(
    spark: SparkSession, data_dir: str, encoder: WordVectors
) -> DataFrame:
    return with_summaries(
        _load_pairs(spark, data_dir).where(LABELLED), encoder, [*EXAMPLE, "title_en"]
    )


def evaluate_similarity(scored: DataFrame) -> DataFrame:
    """Per subset: how close `similarity` comes to the label, and how well the two correlate."""
    return sql(
        """
        WITH errors AS (
            SELECT subset, avg(similarity) AS mean_similarity, avg(pow(similarity - label, 2)) AS mse
            FROM scored GROUP BY subset
        )
        SELECT subset, n, mean_similarity, mse, pearson, spearman FROM errors JOIN correlated USING (subset)
        """,
        scored=scored,
        correlated=label_correlations(scored, "similarity", "label", ["subset"]),
    )


def similarity_evaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure how well the cosine between title and summary matches the label, per subset."""
    encoder = _load_encoder(spark, data_dir)
    compared = encoder.with_similarity(
        _labelled_summaries(spark, data_dir, encoder), "title_en", "summary", EXAMPLE
    )
    scored = compared.selectExpr(*EXAMPLE, "round(similarity, 9) AS similarity")
    with Outputs(spark, output) as out:
        return out.store(
            "results/similarity",
            evaluate_similarity(out.store("pair_similarities", scored)),
        )


def _validation_scores(
    val: DataFrame, candidates: Sequence[PairSimilarity]
) -> dict[int, float | None]:
    """The Spearman correlation with the label after each epoch from 1, all from one scan and one sort."""
    epochs = list(range(1, len(candidates) + 1))
    scored = with_predictions(
        val, Panel(epochs, list(candidates)), "by_epoch array<double>", keep=["label"]
    )
    cells = materialize(scored).selectExpr(
        "label", "posexplode(by_epoch) AS (i, similarity)"
    )
    found = {
        row.i + 1: row.spearman
        for row in label_correlations(cells, "similarity", "label", ["i"]).collect()
    }
    return {epoch: found.get(epoch) for epoch in epochs}


def similarity_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Tune the encoder so that the cosine of title and summary predicts whether their subcategories match."""
    encoder = _load_encoder(spark, data_dir)
    summarised = _labelled_summaries(spark, data_dir, encoder)
    encoded = materialize(
        encoder.with_pair_features(summarised, "title_en", "summary", EXAMPLE)
    )
    train = encoded.where("subset = 'train'").withColumnRenamed(KEY, "id")
    candidates = tune_similarity(
        TrainingSet(train, 2 * encoder.width, seed=seed), epochs
    )
    scores = _validation_scores(encoded.where("subset = 'val'"), candidates)
    best = max(
        (epoch for epoch in scores if scores[epoch] is not None),
        key=scores.get,
        default=len(candidates),
    )
    with Outputs(spark, output) as out:
        out.write(
            "validation_scores",
            create_local_df(spark, scores.items(), "epoch int, spearman double"),
        )
        tuned = out.save_and_reload(
            TUNED_ENCODER, ModelStage.of(candidates[best - 1], "similarity double")
        )
        scored = materialize(tuned.transform(encoded).drop("features"))
        out.write(
            "results/tuned_similarity",
            evaluate_similarity(scored.where("subset = 'test'")),
        )
        return scored.withColumnRenamed("similarity", "tuned_similarity")


def pair_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    weights_dir: str | None = None,
    load_encoder: Callable[[], Encoder] | None = None,
    tuned_dir: str | None = None,
) -> DataFrame:
    """Score every pair, labelled or not, by the dot product, distance and cosine of its title and its summary.

    Texts are encoded with the word vectors of the table `model_weights` in `weights_dir`, by default the input's.
    `load_encoder` may give any other model for the title and the finished summary; it is called on the executors.
    `tuned_dir` is the output folder of an earlier `similarity_training`, whose correction is then applied.
    """
    words = _load_encoder(spark, weights_dir or data_dir)
    tuning = (
        ModelStage.load(f"{tuned_dir}/{TUNED_ENCODER}").model if tuned_dir else None
    )

    def load() -> Callable[..., list[np.ndarray]]:
        supplied = load_encoder() if load_encoder else None

        def encode(texts: pa.Array) -> np.ndarray:
            vectors = (
                np.asarray(supplied(texts.to_pylist()), float)
                if supplied
                else words.encode(texts)[1]
            )
            return tuning.correct(vectors) if tuning else vectors

        return lambda *sides: list(map(encode, sides))

    unread = set(StructType.fromDDL(SCHEMAS["job_ad_pairs"]).names) - {
        KEY,
        "title_en",
        "description_en",
    }
    summarised = with_summaries(
        read_table(spark, data_dir, "job_ad_pairs", unread), words, [KEY, "title_en"]
    )
    inputs = [
        f"coalesce({text}, '')" if load_encoder else encoder_input(text)
        for text in ("title_en", "summary")
    ]
    encoded = apply_model(
        summarised, load, inputs, "title array<double>, summary array<double>", [KEY]
    )
    measures = {
        "title_norm": norm("title"),
        "summary_norm": norm("summary"),
        **{
            measure.__name__: measure("title", "summary")
            for measure in (dot, euclidean, cosine)
        },
    }
    measured = with_expressions(encoded, measures).drop("title", "summary")
    scores = with_expressions(
        measured, {name: zero_if_close(name, 1e-12) for name in measures}
    )
    with Outputs(spark, output) as out:
        return out.store("pair_scores", scores)


def components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of job ads that pairs chain together, which a split into train and test should not cut."""
    graph = Graph.of(
        _load_pairs(spark, data_dir), "job_id_title_en", "job_id_description_en"
    )
    members = with_component_numbers(connected_components(graph))
    return members.selectExpr(
        "node AS job_id", "component AS component_id", "component_size", "component_no"
    )


def hashed_vectors(
    spark: SparkSession, data_dir: str, slots: int = NUM_HASH_BUCKETS
) -> DataFrame:
    """Encode whole titles and descriptions as sparse unit vectors without any supplied weights, and compare them."""
    sides = ("title", "description")
    pairs = spread(_load_pairs(spark, data_dir))
    for side in sides:
        pairs = HashingEncoder(f"{side}_en", side, slots).transform(pairs)
    parts = (
        part
        for side in sides
        for part in (
            f"{side}.terms AS {side}_slots",
            f"{side}.weights AS {side}_weights",
        )
    )
    return pairs.selectExpr(KEY, *parts, f"{sparse_dot(*sides)} AS cosine")


JOBS = (
    column_audit,
    key_audit,
    length_profile,
    sentence_vectors,
    sentence_clusters,
    summaries,
    training_batches,
    similarity_evaluation,
    similarity_training,
    pair_scores,
    components,
    hashed_vectors,
)
