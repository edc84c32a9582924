from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyforge import cli
from tallyforge.plans import job_ads, job_ads_sql
from tests.by_hand import text
from tests.by_hand.graphs import find_connected_components
from tests.support import (
    assert_matches_sql,
    assert_rows,
    correlation,
    collect_dicts,
    samples,
    read_output_rows,
)

REFERENCE_SQL = {
    job_ads.column_audit: job_ads_sql.COLUMN_AUDIT_SQL,
    job_ads.key_audit: job_ads_sql.KEY_AUDIT_SQL,
    job_ads.length_profile: job_ads_sql.LENGTH_PROFILE_SQL,
}


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables.dir), tables, REFERENCE_SQL[job])


def test_sentence_vectors(spark, tables):
    expected = [
        (pair["pair_id"], sentence_no, sentence, *text.encode(tables, sentence))
        for pair in tables.rows("job_ad_pairs")
        for sentence_no, sentence in enumerate(text.sentences(pair["description_en"]))
    ]
    assert_rows(job_ads.sentence_vectors(spark, tables.dir), expected)


@pytest.mark.parametrize("threshold", [0.0, 0.3])
def test_sentence_clusters(spark, tables, threshold):
    expected = []
    for pair in tables.rows("job_ad_pairs"):
        if vectors := [
            text.encode(tables, sentence)[1]
            for sentence in text.sentences(pair["description_en"])
        ]:
            nonzero = np.any(vectors, axis=1)
            adjacency = (text.cosine_matrix(vectors) >= threshold) & np.outer(
                nonzero, nonzero
            )
            np.fill_diagonal(adjacency, True)
            degree = adjacency.sum(axis=1)
            for cluster_no, members in enumerate(text.components(adjacency)):
                centrality = degree / degree[members].sum()
                expected += [
                    (
                        pair["pair_id"],
                        i,
                        cluster_no,
                        len(members),
                        degree[i],
                        centrality[i],
                    )
                    for i in members
                ]
    assert_rows(job_ads.sentence_clusters(spark, tables.dir, threshold), expected)


@pytest.mark.parametrize("threshold", [-0.1, 1.0])
def test_sentence_clusters_reject_out_of_range_threshold(spark, tiny, threshold):
    with pytest.raises(ValueError, match="threshold"):
        job_ads.sentence_clusters(spark, tiny.dir, threshold)


def test_summaries(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyforge.operators.graphs.STRIP_VALUES", 50)
    expected = [
        (p["pair_id"], *text.summarise(tables, p["description_en"]))
        for p in tables.rows("job_ad_pairs")
    ]
    assert_rows(job_ads.summaries(spark, tables.dir, str(tmp_path)), expected)
    vectors = read_output_rows(tmp_path, "summary_vectors")
    assert len(vectors) == sum(len(selected) for _, _, selected, _ in expected)
    assert vectors[0]["vector"] == pytest.approx(
        text.encode(tables, vectors[0]["sentence"])[1]
    )


def test_summaries_read_csv_subsets_and_reject_schema_mismatch(spark, tiny, tmp_path):
    (csv_dir := tmp_path / "job_ad_pairs").mkdir()
    (tmp_path / "model_weights.parquet").symlink_to(
        tiny.folder / "model_weights.parquet"
    )
    for subset, subset_pdf in (
        tiny.arrow("job_ad_pairs")
        .to_pandas(integer_object_nulls=True)
        .groupby("subset")
    ):
        subset_pdf.drop(columns="subset").to_csv(
            csv_dir / f"{subset}.csv", index=False, encoding="utf-8-sig"
        )
    assert_rows(
        job_ads.summaries(spark, str(tmp_path)),
        collect_dicts(job_ads.summaries(spark, tiny.dir)),
    )
    subset_pdf.drop(columns=["subset", "label"]).to_csv(
        csv_dir / "val.csv", index=False
    )
    with pytest.raises(ValueError, match="label"):
        job_ads.summaries(spark, str(tmp_path))


@pytest.mark.usefixtures("cluster_like")
def test_training_batches_are_full_shuffled_and_deterministic(spark, sample, tmp_path):
    rows = collect_dicts(
        job_ads.training_batches(spark, sample.dir, str(tmp_path / "out"))
    )
    expected = [
        (
            p["pair_id"],
            p["title_en"] or "",
            text.summarise(sample, p["description_en"])[2],
            float(p["label"]),
        )
        for p in sample.rows("job_ad_pairs")
        if p["subset"] == "train" and p["label"] in (0, 1)
    ]
    assert_rows(
        [(row["pair_id"], row["title"], row["summary"], row["label"]) for row in rows],
        expected,
    )
    written = [
        (row["batch_no"], row["slot"])
        for row in read_output_rows(tmp_path / "out", "training_batches")
    ]
    assert written == [divmod(position, 16) for position in range(len(rows))]
    assert (
        abs(
            correlation(
                [row["batch_no"] for row in rows],
                [row["pair_id"] for row in rows],
                ranked=True,
            )
        )
        < 0.2
    )
    assert_rows(
        job_ads.training_batches(
            spark, sample.changed(tmp_path / "in", "job_ad_pairs", reversed).dir
        ),
        rows,
    )


@pytest.mark.usefixtures("cluster_like")
def test_similarity_evaluation(spark, tables):
    subsets, expected = defaultdict(list), []
    for pair in tables.rows("job_ad_pairs"):
        if pair["label"] in (0, 1):
            subsets[pair["subset"]].append(
                (round(text.pair_similarity(tables, pair), 9), pair["label"])
            )
    for subset, pairs in subsets.items():
        x, y = np.transpose(pairs)
        expected.append(
            (
                subset,
                len(x),
                x.mean(),
                ((x - y) ** 2).mean(),
                correlation(x, y),
                correlation(x, y, True),
            )
        )
    assert_rows(job_ads.similarity_evaluation(spark, tables.dir), expected)


def test_fine_tuning_reduces_mse_and_keeps_best_validation_epoch(
    spark, sample, tmp_path
):
    rows = collect_dicts(job_ads.similarity_training(spark, sample.dir, str(tmp_path)))
    labelled = [pair for pair in sample.rows("job_ad_pairs") if pair["label"] in (0, 1)]
    expected = [
        (p["pair_id"], p["subset"], p["label"], text.pair_similarity(sample, p))
        for p in labelled
    ]
    assert_rows([tuple(row.values())[:-1] for row in rows], expected)

    def get_labels_and_scores(subset):
        return np.transpose(
            [tuple(row.values())[2:] for row in rows if row["subset"] == subset]
        )

    label, base, tuned = get_labels_and_scores("train")
    assert (
        np.abs(tuned).max() <= 1
        and ((tuned - label) ** 2).mean() < ((base - label) ** 2).mean()
    )
    label, _, tuned = get_labels_and_scores("val")
    best_spearman = max(
        row["spearman"] for row in read_output_rows(tmp_path, "validation_scores")
    )
    assert correlation(tuned, label, ranked=True) == pytest.approx(best_spearman)
    rescored_df = job_ads.pair_scores(spark, sample.dir, tuned_dir=str(tmp_path))
    cosines = dict(rescored_df.select("pair_id", "cosine").collect())
    assert [cosines[row["pair_id"]] for row in rows] == pytest.approx(
        [row["tuned_similarity"] for row in rows]
    )


def test_fine_tuning_on_large_sample_reduces_test_mse(spark):
    test_df = job_ads.similarity_training(spark, samples("sf0.1").dir).where(
        "subset = 'test'"
    )
    label, base, tuned = np.transpose(
        test_df.select("label", "base_similarity", "tuned_similarity").collect()
    )
    assert ((tuned - label) ** 2).mean() <= 0.95 * ((base - label) ** 2).mean()


def expected_scores(tables, encode) -> list[tuple]:
    expected = []
    for pair in tables.rows("job_ad_pairs"):
        u, v = (
            np.array(encode(doc), float)
            for doc in (pair["title_en"] or "", expected_summary(tables, pair))
        )
        norms = np.linalg.norm(u), np.linalg.norm(v)
        expected.append(
            (
                pair["pair_id"],
                *norms,
                u @ v,
                np.linalg.norm(u - v),
                u @ v / (np.prod(norms) or 1),
            )
        )
    return expected


def expected_summary(tables, pair: dict) -> str:
    return text.summarise(tables, pair["description_en"])[2]


def test_pair_scores(spark, tables):
    expected = expected_scores(tables, lambda doc: text.encode(tables, doc)[1])
    assert_rows(job_ads.pair_scores(spark, tables.dir), expected)


def load_letter_counts():
    """Return a stub encoder that maps each text to a three-dimensional vector of letter counts."""
    return lambda texts: [[doc.count(letter) for letter in "aeo"] for doc in texts]


def test_pair_scores_use_cli_specified_encoder(spark, awkward, tmp_path):
    io_args = ["--input", awkward.dir, "--output", str(tmp_path)]
    cli.main(
        [
            "job_ads.pair_scores",
            *io_args,
            "--load-encoder",
            "tests.test_job_ads:load_letter_counts",
        ]
    )
    expected = expected_scores(awkward, lambda doc: load_letter_counts()([doc])[0])
    assert_rows(read_output_rows(tmp_path, "results/job_ads.pair_scores"), expected)


def test_key_audit_writes_all_violating_pairs(spark, sample, tmp_path):
    audit = collect_dicts(job_ads.key_audit(spark, sample.dir, str(tmp_path)))
    assert (
        len(read_output_rows(tmp_path, "violating_pairs"))
        == sum(row["n_violations"] for row in audit)
        > 0
    )


def test_connected_components_of_linked_ads(spark, tables):
    edges = [
        (pair["job_id_title_en"], pair["job_id_description_en"])
        for pair in tables.rows("job_ad_pairs")
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge} - {None},
        [edge for edge in edges if None not in edge],
    )
    expected = [
        (node, members[0], len(members), i)
        for i, members in enumerate(components)
        for node in members
    ]
    assert_rows(job_ads.components(spark, tables.dir), expected)


def test_hashed_vectors_preserve_word_count_cosine_similarity(spark, tables):
    pairs = {pair["pair_id"]: pair for pair in tables.rows("job_ad_pairs")}
    n_mismatches = 0
    actual = collect_dicts(job_ads.hashed_vectors(spark, tables.dir))
    assert sorted(row["pair_id"] for row in actual) == sorted(pairs)
    for row in actual:
        bags, vectors = [], []
        for field in ("title", "description"):
            bags.append(Counter(text.words(pairs[row["pair_id"]][f"{field}_en"])))
            vectors.append(
                dict(zip(row[f"{field}_slots"], row[f"{field}_weights"], strict=True))
            )
            assert row[f"{field}_slots"] == sorted(vectors[-1]) and all(
                0 <= slot < 1 << 18 for slot in vectors[-1]
            )
            assert np.linalg.norm(row[f"{field}_weights"]) == pytest.approx(
                int(bool(bags[-1]))
            )
        assert row["cosine"] == pytest.approx(
            sum(w * vectors[1].get(slot, 0) for slot, w in vectors[0].items())
        )
        exact_cosine = text.cosine_matrix(
            np.array([[bag[word] for word in bags[0] | bags[1]] for bag in bags])
        )[0, 1]
        n_mismatches += abs(exact_cosine - row["cosine"]) > 0.01
    assert n_mismatches <= 1 + len(pairs) / 200
