from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyforge.models import validated_networks
from tallyforge.plans import motifs
from tallyforge.plans.molecules_sql import SCORE_TIERS_SQL, STRING_ENCODING_SQL
from tests.by_hand.molecules import get_latest_records, network_outputs
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_dicts,
    report,
    read_output_rows,
)


def test_score_tiers_match_sql(spark, tables):
    assert_matches_sql(motifs.score_tiers(spark, tables.dir), tables, SCORE_TIERS_SQL)


def test_string_encoding_matches_sql_and_writes_one_hot_matrices(
    spark, tables, tmp_path
):
    encoded_df = motifs.encode_strings(spark, tables.dir, str(tmp_path))
    assert_matches_sql(encoded_df, tables, STRING_ENCODING_SQL)
    valid_rows = {
        row["mol_name"]: row
        for row in collect_dicts(encoded_df)
        if row["status"] == "kept"
    }
    assert len(report(tmp_path, "rejected_strings")) == len(
        tables.rows("molecule_strings")
    ) - len(valid_rows)
    matrices = read_output_rows(tmp_path, "molecule_matrices")
    assert len(matrices) == len(valid_rows)
    for row in matrices:
        matrix = np.frombuffer(row["matrix"], np.uint8).reshape(row["shape"])
        assert (
            matrix
            == np.equal.outer(valid_rows[row["mol_name"]]["channels"], np.arange(42))
        ).all()
    assert report(tmp_path, "longest_string") == [
        {"n_chars": max(row["n_chars"] for row in valid_rows.values())}
    ]


def test_network_scores(spark, tables):
    expected = [
        (name, x.max(axis=0), score)
        for name, (x, score) in network_outputs(tables).items()
    ]
    assert_rows(motifs.network_scores(spark, tables.dir), expected)


def test_scoring_retains_unscored_new_molecules(spark, tables):
    scores = {name: score for name, (_, score) in network_outputs(tables).items()}
    expected = [
        (name, scores.get(name))
        for mol_set, name in get_latest_records(tables)
        if mol_set == "new"
    ]
    assert_rows(motifs.score_new_molecules(spark, tables.dir), expected)


def test_predicted_tiers(spark, tables):
    scores = {name: score for name, (_, score) in network_outputs(tables).items()}
    p5 = np.percentile(list(scores.values()), 5)
    mean = np.mean(list(scores.values()))
    expected = [
        (name, s, 10 if s <= p5 else 5 if s <= mean else 1)
        for name, s in scores.items()
    ]
    assert_rows(motifs.predicted_tiers(spark, tables.dir), expected)


def expected_hits(tables) -> list[tuple]:
    tiers = {
        row["mol_name"]: row["tier"]
        for row in tables.query(SCORE_TIERS_SQL).to_pylist()
    }
    activations = np.array([network_outputs(tables)[name][0] for name in tiers])
    peaks = activations.max(axis=1)
    z = (peaks - peaks.mean(axis=0)) / np.where(
        peaks.std(axis=0) < 1e-4, np.inf, peaks.std(axis=0)
    )
    return [
        (
            name,
            f,
            tier,
            z[i, f],
            int(np.flatnonzero(activations[i, :, f] >= peaks[i, f] - 1e-9)[0]),
        )
        for i, (name, tier) in enumerate(tiers.items())
        for f in range(64)
        if z[i, f] >= 2.58
    ]


def expected_top_hits(hits: list[tuple]) -> list[tuple]:
    top_hits = []
    for tier in (1, 5, 10):
        pixels_by_filter = defaultdict(list)
        for _, filter_no, hit_tier, _, pixel in hits:
            if hit_tier == tier:
                pixels_by_filter[filter_no].append(pixel)
        ranked = sorted(
            pixels_by_filter.items(), key=lambda item: (-len(item[1]), item[0])
        )[:10]
        top_hits += [
            (tier, rank, f, len(pixels), min(pixels), max(pixels))
            for rank, (f, pixels) in enumerate(ranked, start=1)
        ]
    return top_hits


def expected_spans(tables) -> list[tuple]:
    hits = expected_hits(tables)
    spans_by_molecule = defaultdict(list)
    top_filters = {
        (tier, filter_no) for tier, _, filter_no, *_ in expected_top_hits(hits)
    }
    for name, filter_no, tier, _, pixel in sorted(hits, key=lambda hit: hit[-1]):
        if (tier, filter_no) in top_filters:
            spans = spans_by_molecule[name, tier]
            if not spans or pixel - 14 > spans[-1][-1][1] + 14 + 5:
                spans.append([])
            spans[-1].append((filter_no, pixel))
    return [
        (
            name,
            span_no,
            tier,
            span[0][1] - 14,
            span[-1][1] + 14,
            *(sorted(set(values)) for values in zip(*span)),
        )
        for (name, tier), spans in spans_by_molecule.items()
        for span_no, span in enumerate(spans)
    ]


def test_filter_hits(spark, tables, tmp_path):
    hits = expected_hits(tables)
    assert_rows(motifs.filter_hits(spark, tables.dir, str(tmp_path)), hits)
    assert (
        sum(len(row["filters"]) for row in read_output_rows(tmp_path, "strong_filters"))
        == len(hits)
        > 0
    )


def test_top_and_shared_filters(spark, tables, tmp_path):
    top_hits = expected_top_hits(expected_hits(tables))
    assert_rows(motifs.top_filters(spark, tables.dir, str(tmp_path)), top_hits)
    assert len(read_output_rows(tmp_path, "top_filter_members")) == sum(
        row[3] for row in top_hits
    )
    shared = [
        (a[2], a[0], b[0], a[3], b[3])
        for a, b in combinations(top_hits, 2)
        if a[2] == b[2]
    ]
    assert_rows(motifs.shared_filters(spark, tables.dir), shared)


def test_spans(spark, tables):
    assert_rows(motifs.motif_spans(spark, tables.dir), expected_spans(tables))


def test_spans_merge_when_gap_is_at_most_five(spark):
    hits_df = spark.createDataFrame(
        [
            ("m", 1, 7, 20),
            ("m", 1, 3, 53),
            ("m", 1, 3, 87),
            ("m", 1, 4, 200),
            ("m", 1, 5, 200),
        ],
        "mol_name string, tier int, filter_no int, pixel int",
    )
    expected = [
        (6, 67, [3, 7], [20, 53]),
        (73, 101, [3], [87]),
        (186, 214, [4, 5], [200]),
    ]
    assert_rows(
        motifs.merge_hits(hits_df),
        [("m", span_no, 1, *span) for span_no, span in enumerate(expected)],
    )


def test_fragments(spark, tables):
    smiles = {row["mol_name"]: row["smiles"] for row in tables.rows("molecule_strings")}
    latest, expected = get_latest_records(tables), []
    for name, span_no, tier, lo, hi, *_ in expected_spans(tables):
        positions = [
            i
            for i, symbol in enumerate(smiles[name])
            if "A" <= symbol <= "Z" and symbol != "H"
        ]
        atoms = [
            atom for atom, position in enumerate(positions) if lo <= position <= hi
        ]
        record = latest.get(("library", name))
        n_bonds = record and sum(
            int(a) - 1 in atoms and int(b) - 1 in atoms for _, a, b, *_ in record.bonds
        )
        expected.append(
            (
                name,
                span_no,
                tier,
                lo,
                hi,
                smiles[name][max(lo, 0) : hi + 1],
                atoms,
                n_bonds,
            )
        )
    assert_rows(motifs.motif_fragments(spark, tables.dir), expected)


def test_training_beats_median_baseline_and_skips_completed_folds_on_resume(
    spark, sample, tmp_path, monkeypatch
):
    rows = collect_dicts(motifs.train_network(spark, sample.dir, str(tmp_path)))
    fold_sizes = Counter(row["fold"] for row in rows)
    assert len(rows) == sample.query(SCORE_TIERS_SQL).num_rows and fold_sizes.pop(
        None
    ) == np.ceil(len(rows) / 5)
    assert (
        sorted(fold_sizes) == [0, 1, 2, 3, 4] and np.ptp(list(fold_sizes.values())) <= 1
    )
    median = np.median([row["score"] for row in rows if row["subset"] == "train"])
    y_true, y_pred = np.transpose(
        [(row["score"], row["predicted"]) for row in rows if row["subset"] == "test"]
    )
    assert np.abs(y_pred - y_true).mean() <= 0.9 * np.abs(median - y_true).mean()
    assert len(report(tmp_path, "network_errors")) == 6

    trained_folds = []
    train_networks = validated_networks.train_networks

    def train_and_record_folds(data, fits, validation_df):
        trained_folds.extend(fit.held_out for fit in fits)
        return train_networks(data, fits, validation_df)

    def fail_after_first_batch(data, fits, validation_df):
        if trained_folds:
            raise InterruptedError("stop made up for the test")
        return train_and_record_folds(data, fits, validation_df)

    monkeypatch.setattr(validated_networks, "train_networks", fail_after_first_batch)
    with pytest.raises(InterruptedError):
        motifs.train_network(spark, sample.dir, str(tmp_path / "stopped"))
    assert trained_folds == [0, 1]
    (success_marker,) = tmp_path.glob("stopped/network_heads/*/fold_1/_SUCCESS")
    success_marker.unlink()
    monkeypatch.setattr(validated_networks, "train_networks", train_and_record_folds)
    assert_rows(
        motifs.train_network(spark, sample.dir, str(tmp_path / "stopped")), rows
    )
    assert trained_folds == [0, 1, 1, 2, 3, 4, -1]


def test_screening_uses_saved_final_head_without_docking_scores(
    spark, awkward, tmp_path
):
    test_rows = collect_dicts(
        motifs.train_network(spark, awkward.dir, str(tmp_path), epochs=3).where(
            "subset = 'test'"
        )
    )
    (final_head,) = read_output_rows(next(tmp_path.glob("network_heads/*")), "all_rows")
    assert final_head["best_epoch"] == final_head["losses"][-1]["epoch"]
    test_mae = np.mean([abs(row["predicted"] - row["score"]) for row in test_rows])
    assert final_head["losses"][-1]["val_loss"] == pytest.approx(test_mae)

    undocked = awkward.changed(tmp_path / "in", "docking_lines", lambda rows: [])
    actual = collect_dicts(
        motifs.screen(
            spark, undocked.dir, str(tmp_path / "out"), model_dir=str(tmp_path)
        )
    )
    smiles = {
        row["mol_name"]: row["smiles"]
        for row in awkward.rows("molecule_strings")
        if row["smiles"]
    }
    peaks = {
        row["mol_name"]: row["peaks"]
        for row in collect_dicts(
            motifs.network_scores(spark, awkward.dir, str(tmp_path))
        )
    }
    assert {
        row["mol_name"] for row in report(tmp_path, "too_long")
    } == smiles.keys() - peaks.keys()
    expected = []
    for mol_set, name in (latest := get_latest_records(awkward)):
        if name in peaks:
            peers = np.array(
                [
                    peaks[other]
                    for other_set, other in latest
                    if other_set == mol_set and other in peaks
                ]
            )
            is_strong = (peers.std(axis=0) >= 1e-4) & (
                peaks[name] - peers.mean(axis=0) > 2.58 * peers.std(axis=0)
            )
            expected.append((mol_set, name, "scored", np.flatnonzero(is_strong)))
        else:
            expected.append(
                (mol_set, name, "too_long" if name in smiles else "no_string", None)
            )
    scores = {row["mol_name"]: row.pop("predicted_score") for row in actual}
    assert_rows(actual, expected)
    matched = [row for row in test_rows if row["mol_name"] in scores]
    assert matched and [scores[row["mol_name"]] for row in matched] == pytest.approx(
        [row["predicted"] for row in matched]
    )
    assert len(report(tmp_path / "out", "skipped_molecules")) == sum(
        row["status"] != "scored" for row in actual
    )
