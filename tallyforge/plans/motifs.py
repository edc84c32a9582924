"""Convolutional network jobs on SMILES strings: score prediction, binding tiers and motif extraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.arrays import collect_ordered_list
from tallyforge.functions.literals import column_list_prefix, literal
from tallyforge.functions.numeric import is_below
from tallyforge.models import convnet
from tallyforge.models.networks import NetworkLearner
from tallyforge.models.stages import ModelStage, with_predictions
from tallyforge.models.training import TrainingSet
from tallyforge.models.validated_networks import fit_validated_networks
from tallyforge.operators.intervals import with_span_numbers
from tallyforge.operators.metrics import regression_errors
from tallyforge.operators.quantiles import quantiles
from tallyforge.operators.relational import concat, lookup, shared_items, top_per_group
from tallyforge.operators.sampling import holdout_with_folds
from tallyforge.plans import molecules
from tallyforge.runtime import concurrently, materialize, spread, sql
from tallyforge.sources import mol2
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.tables import read_table
from tallyforge.sources.weights import load_tensors

INHIBITOR = 10
WEAK_INHIBITOR = 5
NON_INHIBITOR = 1
INHIBITOR_SHARE = 0.05
# Minimum z-score for an activation to count as a hit. Filters with near-zero peak variance never produce hits.
HIT_Z_THRESHOLD = 2.58
MIN_STD = 1e-4
TOP_FILTERS = 10
SPAN_GAP = 5
TRAINED_HEAD = "trained_head"
# Matches the uppercase letters that denote heavy atoms in a SMILES string.
HEAVY_ATOM = "[A-GI-Z]"


def _load_smiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "molecule_strings").select("mol_name", "smiles")


def _load_network(spark: SparkSession, data_dir: str) -> convnet.ConvNet:
    return convnet.ConvNet.load(read_table(spark, data_dir, "model_weights"))


def _load_scored_smiles(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = molecules.docking_scores(spark, data_dir).select("mol_name", "score")
    return materialize(
        _load_smiles(spark, data_dir)
        .where(convnet.has_valid_length("smiles"))
        .join(scores, "mol_name")
    )


def encode_strings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode SMILES strings as fixed-size network inputs, rejecting those that are empty or too long."""
    symbols = load_tensors(read_table(spark, data_dir, "model_weights"), "symbols")[
        "symbols"
    ].tokens
    encoded = sql(
        f"""
        SELECT mol_name, coalesce(length(smiles), 0) AS n_chars,
               CASE WHEN n_chars = 0 THEN 'empty' WHEN {convnet.has_valid_length("smiles")} THEN 'kept' ELSE 'too_long' END
                   AS status,
               if(status = 'kept', {convnet.channels("smiles", symbols)}, NULL) AS channels,
               n_chars - array_size(array_remove(channels, -1)) AS n_unknown
        FROM strings
        """,
        strings=spread(_load_smiles(spark, data_dir)),
    )
    valid = encoded.where("status = 'kept'")
    vocab_size = len(symbols)
    with Outputs(spark, output) as out:
        shape = literal([convnet.INPUT_LENGTH, vocab_size])
        matrix = convnet.matrix_bytes("channels", vocab_size)
        out.write(
            "molecule_matrices",
            valid.selectExpr("mol_name", f"{shape} AS shape", f"{matrix} AS matrix"),
        )
        out.report(
            "rejected_strings",
            encoded.where("status != 'kept'").select("mol_name", "n_chars", "status"),
        )
        out.report("longest_string", valid.selectExpr("max(n_chars) AS n_chars"))
    return encoded


def network_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run batch inference with the pretrained network, returning scores and pooled filter activations."""
    smiles = _load_smiles(spark, data_dir)
    valid = spread(smiles.where(convnet.has_valid_length("smiles")))
    with Outputs(spark, output) as out:
        lengths = smiles.selectExpr("mol_name", "length(smiles) AS n_chars")
        out.report("too_long", lengths.where(f"n_chars > {convnet.INPUT_LENGTH}"))
        scored = _load_network(spark, data_dir).transform(
            valid, "smiles", keep=["mol_name"]
        )
        return out.store("network_scores", scored.drop("pixels"))


def score_new_molecules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the 'new' molecule set with the network. A missing, empty or overlong SMILES gives a null score."""
    records = mol2.parse_records(
        read_table(spark, data_dir, "mol2_files").where(molecules.NEW)
    )
    names = materialize(
        molecules.filter_valid_records(records).select("mol_name").distinct()
    )
    smiles = _load_smiles(spark, data_dir).where(convnet.has_valid_length("smiles"))
    new_smiles = spread(smiles.join(names, "mol_name", "left_semi"), source=smiles)
    scored = (
        _load_network(spark, data_dir)
        .transform(new_smiles, "smiles", keep=["mol_name"])
        .drop("peaks", "pixels")
    )
    with Outputs(spark, output) as out:
        return out.store(
            "new_molecule_network_scores", names.join(scored, "mol_name", "left")
        )


def train_network(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 1200,
    seed: int = 7,
) -> DataFrame:
    """Train a new head on the network's peak activations, with five-fold cross-validation and a held-out test set.

    Training molecules get out-of-fold predictions; test molecules are scored by a head fitted on all folds.
    Training stops at convergence or after `epochs` epochs.
    """
    network = _load_network(spark, data_dir)
    scored = _load_scored_smiles(spark, data_dir)
    dataset = holdout_with_folds(
        scored, "mol_name", molecules.TEST_SHARE, molecules.FOLDS, seed
    )
    activations = materialize(
        network.transform(spread(dataset), "smiles", keep=["mol_name", "score", "fold"])
    )
    examples = activations.selectExpr(
        "mol_name AS id", "peaks AS features", "score AS label", "fold"
    )
    training_set = TrainingSet(
        examples.where("fold IS NOT NULL"), network.filters, molecules.FOLDS, seed
    )
    learner = NetworkLearner(
        (32,),
        "absolute",
        epochs,
        rate=0.01,
        penalty=0.001,
        batch_rows=70,
        centre_labels=True,
        tolerance=2e-3,
    )
    with Outputs(spark, output) as out:
        heads = fit_validated_networks(
            training_set, examples.where("fold IS NULL"), learner, out, "network_heads"
        )
        out.save(
            TRAINED_HEAD,
            ModelStage.of(heads.members[-1], "predicted_score double", "peaks"),
        )
        scored = with_predictions(
            activations, heads, "by_head array<double>", "peaks"
        ).selectExpr(
            "mol_name",
            "score",
            "if(fold IS NULL, 'test', 'train') AS subset",
            "fold",
            f"by_head[coalesce(fold, {training_set.folds})] AS predicted",
        )
        scored = materialize(scored)
        errors = regression_errors(
            scored, "score", "predicted", ["subset", "fold"]
        ).selectExpr(
            "*",
            "avg(mae) OVER (PARTITION BY subset) AS mean_mae",
            "stddev_pop(mae) OVER (PARTITION BY subset) AS std_mae",
        )
        out.report("network_errors", errors)
        return scored


def screen(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    seed: int = 7,
) -> DataFrame:
    """Score each molecule with the trained head and list the filters it activates unusually strongly for its set.

    `model_dir` is the output directory of a previous `train_network` run. If omitted, the head is trained first.
    """
    with Outputs(spark, output) as out:
        if model_dir is None:
            train_network(spark, data_dir, model_dir := out.folder, seed=seed)
        records = molecules.filter_valid_records(
            mol2.parse_records(read_table(spark, data_dir, "mol2_files"))
        )
        inputs = (
            records.select("mol_set", "mol_name")
            .distinct()
            .join(_load_smiles(spark, data_dir), "mol_name", "left")
        )
        status = f"if({convnet.has_valid_length('smiles')}, 'scored', if(smiles != '', 'too_long', 'no_string'))"
        inputs = materialize(
            inputs.selectExpr("mol_set", "mol_name", f"{status} AS status", "smiles")
        )
        valid = inputs.where("status = 'scored'")
        skipped = inputs.where("status != 'scored'").drop("smiles")
        out.report("skipped_molecules", skipped)
        out.report("longest_string", valid.selectExpr("max(length(smiles)) AS n_chars"))

        activations = _load_network(spark, data_dir).transform(
            spread(valid), "smiles", keep=skipped.columns
        )
        head = ModelStage.load(f"{model_dir}/{TRAINED_HEAD}")
        scored = materialize(
            head.transform(activations.select(*skipped.columns, "peaks"))
        )
        stats = _peak_stats(
            scored.selectExpr("mol_set", "posexplode(peaks) AS (filter_no, peak)"),
            ["mol_set"],
        )
        stats_expr = collect_ordered_list("struct(filter_no, mean, std)", "filter_no")
        stats_by_set = sql(
            f"SELECT mol_set, {stats_expr} AS usual FROM by_filter GROUP BY mol_set",
            by_filter=stats,
        )
        hits_expr = f"filter(usual, u -> {_z_score('peaks[u.filter_no]', 'u.mean', 'u.std')} > {literal(HIT_Z_THRESHOLD)})"
        screened = lookup(
            scored, stats_by_set, ["mol_set"], spread_by=["mol_name"]
        ).selectExpr(
            *skipped.columns,
            "predicted_score",
            f"{hits_expr}.filter_no AS strong_filters",
        )
        return out.store("screened_molecules", concat(screened, skipped), ["mol_set"])


def _peak_stats(responses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return sql(
        f"SELECT {column_list_prefix(by)} filter_no, avg(peak) AS mean, stddev_pop(peak) AS std FROM responses GROUP BY ALL",
        responses=responses,
    )


def _z_score(peak: str, mean: str, deviation: str) -> str:
    return f"if({deviation} < {literal(MIN_STD)}, 0D, ({peak} - {mean}) / {deviation})"


def binding_tier(
    scored: DataFrame, column: str = "score", inclusive: bool = False
) -> str:
    """Build the tier SQL expression: inhibitors score below the 5th percentile, weak inhibitors below the mean.

    With `inclusive`, a score equal to a threshold is assigned to the stronger tier.
    """
    scores = scored.selectExpr("0 AS pool", f"{column} AS value")
    percentile, (mean,) = concurrently(
        scored.sparkSession,
        lambda: quantiles(scores, "value", ["pool"], {"cut": INHIBITOR_SHARE}).first(),
        lambda: scores.selectExpr("avg(value)").first(),
    )
    is_strong, is_weak = (
        (
            f"NOT {is_below(threshold, column)}"
            if inclusive
            else is_below(column, threshold)
        )
        for threshold in (
            literal(percentile.cut if percentile else None),
            literal(mean),
        )
    )
    return f"CASE WHEN {is_strong} THEN {INHIBITOR} WHEN {is_weak} THEN {WEAK_INHIBITOR} ELSE {NON_INHIBITOR} END"


def score_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the docked molecules as inhibitors, weak inhibitors or non-inhibitors."""
    scored = _load_scored_smiles(spark, data_dir)
    return scored.selectExpr("mol_name", "score", f"{binding_tier(scored)} AS tier")


def predicted_tiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign molecules, docked or not, to binding tiers based on the network's predicted score."""
    scored = network_scores(spark, data_dir, output).drop("peaks")
    return scored.selectExpr(
        "*", f"{binding_tier(scored, 'predicted_score', inclusive=True)} AS tier"
    )


def _find_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    network = _load_network(spark, data_dir)
    scored = _load_scored_smiles(spark, data_dir)
    activations, tier_expr = concurrently(
        spark,
        lambda: materialize(
            network.transform(spread(scored), "smiles", keep=["mol_name", "score"])
        ),
        lambda: binding_tier(scored),
    )
    responses = activations.selectExpr(
        "*", f"{tier_expr} AS tier", "posexplode(peaks) AS (filter_no, peak)"
    )
    standardised = lookup(
        responses, _peak_stats(responses), ["filter_no"], spread_by=["mol_name"]
    ).selectExpr(
        "mol_name",
        "filter_no",
        "tier",
        f"{_z_score('peak', 'mean', 'std')} AS z",
        "pixels[filter_no] AS pixel",
    )
    return materialize(standardised.where(f"z >= {literal(HIT_Z_THRESHOLD)}"))


def filter_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each molecule's filter activations that reach the z-score threshold, with their SMILES positions."""
    hits = _find_hits(spark, data_dir)
    strong_filters = sql(
        "SELECT mol_name, sort_array(collect_list(filter_no)) AS filters FROM hits GROUP BY mol_name",
        hits=hits.where(f"z > {literal(HIT_Z_THRESHOLD)}"),
    )
    with Outputs(spark, output) as out:
        out.write("strong_filters", strong_filters)
    return hits


def rank_filters(hits: DataFrame) -> DataFrame:
    """Return the top ten filters by hit count in each tier."""
    hit_counts = sql(
        """
        SELECT tier, filter_no, count(*) AS n_molecules, min(pixel) AS min_pixel, max(pixel) AS max_pixel
        FROM hits GROUP BY ALL
        """,
        hits=hits,
    )
    top = top_per_group(
        hit_counts, ["tier"], "n_molecules DESC, filter_no", TOP_FILTERS
    )
    return top.selectExpr("tier", "place", "* EXCEPT (tier, place)")


def _top_filter_hits(hits: DataFrame, top: DataFrame) -> DataFrame:
    return lookup(
        hits,
        top.select("tier", "filter_no"),
        ["tier", "filter_no"],
        ["mol_name"],
        how="inner",
    )


def top_filters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each tier's top filters by hit count, and write the molecules that activate them."""
    hits = _find_hits(spark, data_dir)
    top = materialize(rank_filters(hits))
    with Outputs(spark, output) as out:
        out.write("top_filter_members", _top_filter_hits(hits, top))
    return top


def shared_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filters that rank in the top ten of two tiers and therefore do not discriminate between them."""
    pairs = shared_items(
        rank_filters(_find_hits(spark, data_dir)), "tier", "filter_no", "n_molecules"
    )
    return pairs.toDF("filter_no", "tier_a", "tier_b", "n_a", "n_b")


def merge_hits(hits: DataFrame) -> DataFrame:
    """Expand each hit to its filter's receptive field, and merge overlapping or nearby intervals into spans."""
    radius = convnet.RECEPTIVE_RADIUS
    intervals = hits.selectExpr(
        "*", f"pixel - {radius} AS lo", f"pixel + {radius} AS hi"
    )
    return sql(
        """
        SELECT mol_name, span_no, tier, min(lo) AS lo, max(hi) AS hi,
               sort_array(collect_set(filter_no)) AS filters, sort_array(collect_set(pixel)) AS pixels
        FROM numbered GROUP BY ALL
        """,
        numbered=with_span_numbers(intervals, ["mol_name"], SPAN_GAP),
    )


def motif_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the hits of each tier's top filters back to spans of the SMILES strings."""
    hits = _find_hits(spark, data_dir)
    return merge_hits(_top_filter_hits(hits, rank_filters(hits)))


def motif_fragments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the molecular fragments that activate each binding tier's top filters."""
    hits = _find_hits(spark, data_dir)
    top = materialize(rank_filters(hits))
    spans = materialize(merge_hits(_top_filter_hits(hits, top)))
    records = mol2.parse_records(
        read_table(spark, data_dir, "mol2_files").where(molecules.LIBRARY)
    )
    matched = lookup(
        records,
        spans.where("span_no = 0").select("mol_name"),
        ["mol_name"],
        ["file_id"],
        how="inner",
    )
    structures = molecules.latest_molecules(
        molecules.filter_valid_records(matched, "bond_lines")
    )
    fragments = sql(
        f"""
        WITH located AS (
            SELECT mol_name, span_no, tier, lo, hi, {mol2.BONDS_EXPR} AS all_bonds,
                   substr(left(smiles, hi + 1), greatest(lo, 0) + 1) AS fragment,
                   regexp_count(left(smiles, lo), '{HEAVY_ATOM}') AS first_atom,
                   regexp_count(left(smiles, hi + 1), '{HEAVY_ATOM}') AS end_atom
            FROM spans JOIN strings USING (mol_name) LEFT JOIN structures USING (mol_name)
        )
        SELECT mol_name, span_no, tier, lo, hi, fragment,
               if(first_atom < end_atom, sequence(first_atom, end_atom - 1), array()) AS atoms,
               filter(all_bonds, bond -> bond.from_atom > first_atom AND bond.from_atom <= end_atom
                                     AND bond.to_atom > first_atom AND bond.to_atom <= end_atom) AS bonds,
               array_size(bonds) AS n_bonds
        FROM located
        """,
        spans=spans,
        strings=_load_smiles(spark, data_dir),
        structures=structures,
    )
    with Outputs(spark, output) as out:
        out.write("filter_hits", hits)
        out.write("top_filters", top)
        return out.store("motif_fragments", fragments, ["tier"]).drop("bonds")


JOBS = (
    encode_strings,
    network_scores,
    score_new_molecules,
    train_network,
    screen,
    score_tiers,
    predicted_tiers,
    filter_hits,
    top_filters,
    shared_filters,
    motif_spans,
    motif_fragments,
)
