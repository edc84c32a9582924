"""Align motion-study text files by line number, and train and apply activity recognition models."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.arrays import arg_max, is_finite_vector, one_hot
from tallyforge.functions.literals import array, is_in, literal
from tallyforge.functions.numeric import parse_id
from tallyforge.functions.text import SPACE, parse_numbers, strip
from tallyforge.models.gaussian import naive_bayes
from tallyforge.models.linear import MarginLearner, RadialKernel, fit_margin_models
from tallyforge.models.moments import Moments, grouped_moments
from tallyforge.models.networks import NetworkLearner, train_networks
from tallyforge.models.recurrent import BidirectionalLstm
from tallyforge.models.stages import ModelStage, Panel
from tallyforge.models.training import FitSpec, TrainingSet
from tallyforge.operators import metrics
from tallyforge.operators.encoding import distinct_levels
from tallyforge.operators.relational import lookup
from tallyforge.runtime import concurrently, create_local_df, materialize, spread, sql
from tallyforge.sources import files
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.tables import read_table

WINDOW_KEYS = ("study_id", "subset", "line_no")
WINDOW_ID_EXPR = "struct(study_id, line_no)"
TRAIN = "subset = 'train'"
TEST = "subset = 'test'"
N_FEATURES = 24
N_STEPS = 32
# The file kinds of the six raw signals, in channel order.
CHANNELS = (
    "body_acc_x",
    "body_acc_y",
    "body_acc_z",
    "body_gyro_x",
    "body_gyro_y",
    "body_gyro_z",
)
KERNEL_CLASSIFIER = "kernel_classifier"
SEQUENCE_CLASSIFIER = "sequence_classifier"
PARSED_ID_EXPR = parse_id(strip("line_text"))


def _read_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines")


def parse_lookup_table(lines: DataFrame, kind: str) -> DataFrame:
    """Parse the `id name` lines of one file kind into (study_id, id, name), keeping the last line per study and id."""
    entry_pattern = literal(rf"(?s)\A([0-9]{{1,9}}){SPACE}++(.+)")
    return sql(
        f"""
        SELECT study_id, try_cast(regexp_extract(entry, {entry_pattern}, 1) AS int) AS id,
               max_by(regexp_extract(entry, {entry_pattern}, 2), struct(line_no, subset)) AS name
        FROM (SELECT *, {strip("line_text")} AS entry FROM study_lines WHERE file_kind = {literal(kind)})
        WHERE entry RLIKE {entry_pattern} GROUP BY ALL
        """,
        study_lines=lines,
    )


def join_window_files(
    lines: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per window with its `activity_id`, its `activity` if the study names it, and the given columns.

    `columns` maps a column name to a file kind and the expression that parses its `line_text`. Lines are parsed
    map-side and merged in one aggregation regardless of the number of files, so work is never partitioned by study.
    """
    columns = {**columns, "activity_id": ("y", PARSED_ID_EXPR)}
    parsed = spread(
        lines.where(is_in("file_kind", [kind for kind, _ in columns.values()]))
    ).selectExpr(
        *WINDOW_KEYS,
        *(
            f"if(file_kind = '{kind}', {parse_expr}, NULL) AS {name}"
            for name, (kind, parse_expr) in columns.items()
        ),
    )
    aggregates_sql = ", ".join(f"any_value({name}, true) AS {name}" for name in columns)
    windows = sql(
        f"SELECT study_id, subset, line_no, {aggregates_sql} FROM parsed GROUP BY ALL",
        parsed=parsed,
    )
    activities = parse_lookup_table(lines, "activity_labels").toDF(
        "study_id", "activity_id", "activity"
    )
    return lookup(
        windows, activities, ["study_id", "activity_id"], spread_by=["line_no"]
    )


def _build_feature_windows(lines: DataFrame) -> DataFrame:
    columns = {
        "features": ("X", parse_numbers("line_text", N_FEATURES)),
        "subject_id": ("subject", PARSED_ID_EXPR),
    }
    valid_windows = join_window_files(lines, columns).where(
        is_finite_vector("features")
    )
    return valid_windows.select(
        *WINDOW_KEYS, "features", "activity_id", "activity", "subject_id"
    )


def feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the feature files, and align them by line number with labels, subjects and activity names."""
    lines = _read_sensor_lines(spark, data_dir)
    is_valid_expr = is_finite_vector(parse_numbers("line_text", N_FEATURES))
    with Outputs(spark, output) as out:
        out.write(
            "unreadable_feature_lines",
            lines.where(f"file_kind = 'X' AND NOT {is_valid_expr}"),
        )
        out.write("feature_dictionary", parse_lookup_table(lines, "features"))
        return out.store("sensor_features", _build_feature_windows(lines), ["subset"])


def _build_signal_windows(lines: DataFrame) -> DataFrame:
    """Return every window with its `faulty_channels` and its `signal`, which is null if any channel is faulty."""
    windows = join_window_files(
        lines,
        {
            channel: (channel, parse_numbers("line_text", N_STEPS))
            for channel in CHANNELS
        },
    )
    faulty_channels_expr = array(
        f"if({is_finite_vector(channel)}, NULL, '{channel}')" for channel in CHANNELS
    )
    timestep_expr = array(f"float({channel}[i])" for channel in CHANNELS)
    return windows.selectExpr(
        *WINDOW_KEYS,
        f"array_compact({faulty_channels_expr}) AS faulty_channels",
        f"if(size(faulty_channels) = 0, transform(sequence(0, {N_STEPS - 1}), i -> {timestep_expr}), NULL) AS signal",
        "if(activity IS NULL, NULL, activity_id) AS activity_id",
        "activity",
    )


def window_tensors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stack the six signal files into one steps-by-channels matrix per window, with a one-hot encoded label."""
    windows = materialize(_build_signal_windows(_read_sensor_lines(spark, data_dir)))
    complete_windows = windows.where("signal IS NOT NULL")
    target_expr = one_hot(
        "activity_id", distinct_levels(complete_windows.where(TRAIN), "activity_id")
    )
    with Outputs(spark, output) as out:
        out.write(
            "incomplete_windows",
            windows.where("signal IS NULL").select(*WINDOW_KEYS, "faulty_channels"),
        )
        tensors = complete_windows.selectExpr(
            *WINDOW_KEYS, "signal", "activity_id", f"{target_expr} AS target"
        )
        return out.store("sensor_windows", tensors, ["subset"])


def _encode_signal_windows(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    lines = _read_sensor_lines(spark, data_dir)
    weights = read_table(spark, data_dir, "model_weights")
    encoder, windows = concurrently(
        spark, lambda: BidirectionalLstm(weights), lambda: _build_signal_windows(lines)
    )
    complete_windows = spread(
        windows.where(f"size(faulty_channels) = 0 AND {condition}"), source=lines
    )
    return (
        encoder.transform(
            complete_windows, "signal", keep=[*WINDOW_KEYS, "activity_id", "activity"]
        ),
        encoder.width,
    )


def window_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every complete window with a bidirectional LSTM using the supplied weights."""
    encoded, _ = _encode_signal_windows(spark, data_dir)
    return encoded.select(*WINDOW_KEYS, "encoding")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window count, window share and distinct subject count per activity in the train and test sets."""
    return sql(
        """
        WITH by_subject AS (
            SELECT subset, coalesce(activity, 'unknown') AS activity, study_id, subject_id, count(*) AS n
            FROM windows WHERE activity_id IS NOT NULL GROUP BY ALL
        )
        SELECT subset, activity, sum(n) AS n_windows,
               sum(n) / sum(sum(n)) OVER (PARTITION BY subset) AS window_share, count(subject_id) AS n_subjects
        FROM by_subject GROUP BY subset, activity
        """,
        windows=join_window_files(
            _read_sensor_lines(spark, data_dir),
            {"subject_id": ("subject", PARSED_ID_EXPR)},
        ),
    )


def _read_labeled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _build_feature_windows(_read_sensor_lines(spark, data_dir)).where(
            "activity IS NOT NULL"
        )
    )


def confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a naive Bayes baseline: confusion matrix, recall and F1 per class, accuracy and macro F1."""
    windows = _read_labeled_windows(spark, data_dir)
    moments_by_activity = grouped_moments(
        windows.where(TRAIN), "features", ["activity_id"]
    )
    class_moments = {
        activity_id: moments for (activity_id,), moments in moments_by_activity.items()
    }
    prediction_expr = (
        naive_bayes(class_moments).likeliest("features")
        if class_moments
        else "int(NULL)"
    )
    predictions = windows.where(TEST if class_moments else "false").selectExpr(
        "activity_id", f"{prediction_expr} AS predicted"
    )
    counts = metrics.confusion_counts(predictions, "activity_id")
    overall_scores, matrix = concurrently(
        spark,
        lambda: metrics.overall_scores(counts).first(),
        lambda: metrics.confusion_matrix(counts),
    )
    return matrix.withColumnsRenamed(
        {"actual": "actual_id", "predicted": "predicted_id"}
    ).selectExpr(
        "*",
        *(
            f"double({literal(score)}) AS {name}"
            for name, score in overall_scores.asDict().items()
        ),
    )


def _build_training_set(
    windows: DataFrame, features: str, label: str, width: int, seed: int
) -> TrainingSet:
    columns = [
        f"{WINDOW_ID_EXPR} AS id",
        f"{features} AS features",
        f"{label} AS label",
    ]
    return TrainingSet(windows.where(TRAIN).selectExpr(*columns), width, seed=seed)


def _save_and_evaluate_classifier(
    scorer: ModelStage, classes: list[int], windows: DataFrame, out: Outputs, name: str
) -> DataFrame:
    """Save a classifier that predicts the argmax of `probabilities`, write its metrics, and return test predictions."""
    prediction_sql = f"SELECT *, {literal(classes)}[{arg_max('probabilities')}] AS predicted_id FROM __THIS__"
    classifier = PipelineModel([scorer, SQLTransformer(statement=prediction_sql)])
    out.save(name, classifier)
    scored = classifier.transform(windows.where(TEST))
    predictions = materialize(
        scored.select(
            "study_id", "line_no", "activity_id", "probabilities", "predicted_id"
        )
    )
    counts = metrics.confusion_counts(predictions, "activity_id", "predicted_id")
    out.report(f"{name}_scores", metrics.overall_scores(counts))
    named_matrix = sql(
        """
        WITH usual AS (
            SELECT activity_id, min_by(activity, struct(-n, activity)) AS name
            FROM (SELECT activity_id, activity, count(*) AS n FROM windows GROUP BY ALL) GROUP BY ALL
        )
        SELECT a.name AS actual_activity, p.name AS predicted_activity, matrix.*
        FROM matrix JOIN usual AS a ON actual = a.activity_id JOIN usual AS p ON predicted = p.activity_id
        """,
        matrix=metrics.confusion_matrix(counts),
        windows=windows,
    )
    out.write(f"{name}_confusion", named_matrix)
    return predictions


def _create_empty_predictions(spark: SparkSession) -> DataFrame:
    schema = "study_id bigint, line_no bigint, activity_id int, probabilities array<double>, predicted_id int"
    return create_local_df(spark, [], schema)


def kernel_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landmarks: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Fit a one-vs-rest RBF-kernel SVM per activity on the features, and predict test windows."""
    windows = _read_labeled_windows(spark, data_dir)
    training_set = _build_training_set(
        windows, "features", "activity_id", N_FEATURES, seed
    )
    if not (class_moments := training_set.class_moments()):
        return _create_empty_predictions(spark).drop("probabilities")
    pooled = Moments.merge(class_moments.values())
    variance = pooled.variance.mean() + pooled.mean.var()
    kernel = RadialKernel(
        1 / (N_FEATURES * variance) if variance else 1.0, landmarks, standardize=False
    )
    fit_specs = [
        FitSpec(MarginLearner("hinge", kernel=kernel, positive=label, tolerance=1e-3))
        for label in class_moments
    ]
    model = ModelStage.of(
        Panel(list(class_moments), fit_margin_models(training_set, fit_specs)),
        "probabilities array<double>",
    )
    with Outputs(spark, output) as out:
        return _save_and_evaluate_classifier(
            model, list(class_moments), windows, out, KERNEL_CLASSIFIER
        ).drop("probabilities")


def sequence_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 150,
    seed: int = 0,
) -> DataFrame:
    """Encode the raw signals with the LSTM, train a classification head on the encodings, and predict test windows.

    Training stops on convergence or after `epochs` epochs.
    """
    encoded, width = _encode_signal_windows(spark, data_dir, "activity_id IS NOT NULL")
    windows = materialize(encoded)
    if not (classes := distinct_levels(windows.where(TRAIN), "activity_id")):
        return _create_empty_predictions(spark)
    class_index_expr = f"array_position({literal(classes)}, activity_id) - 1"
    learner = NetworkLearner(
        (128,),
        "softmax",
        epochs,
        rate=0.003,
        outputs=len(classes),
        batch_rows=32,
        tolerance=2e-3,
    )
    eval_set = windows.where(f"{TEST} AND {is_in('activity_id', classes)}").selectExpr(
        f"{WINDOW_ID_EXPR} AS id",
        "encoding AS features",
        f"{class_index_expr} AS label",
    )
    (history,) = train_networks(
        _build_training_set(windows, "encoding", class_index_expr, width, seed),
        [FitSpec(learner)],
        eval_set,
    )
    with Outputs(spark, output) as out:
        losses = create_local_df(
            spark, history.losses, "epoch int, train_loss double, test_loss double"
        )
        out.write("sequence_losses", losses)
        head = ModelStage.of(history[-1], "probabilities array<double>", "encoding")
        return _save_and_evaluate_classifier(
            head, classes, windows, out, SEQUENCE_CLASSIFIER
        )


def label_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Predict the activity of every valid window, labeled or not, with both saved classifiers.

    `model_dir` is the output directory of `kernel_classifier` and `sequence_classifier`. If it is omitted, both
    are trained first, and a classifier with no labeled training windows yields null predictions.
    """
    with Outputs(spark, output) as out:
        if model_dir is None:
            concurrently(
                spark,
                lambda: kernel_classifier(spark, data_dir, out.folder, seed=seed),
                lambda: sequence_classifier(spark, data_dir, out.folder, seed=seed),
            )

        def predict(
            windows: DataFrame, name: str, presence_col: str, prediction_col: str
        ) -> DataFrame:
            model_path = f"{model_dir or out.folder}/{name}"
            if not model_dir and not files.exists(spark, model_path):
                return windows.selectExpr(
                    *WINDOW_KEYS,
                    f"true AS {presence_col}",
                    f"int(NULL) AS {prediction_col}",
                )
            predictions = PipelineModel.load(model_path).transform(windows)
            return predictions.selectExpr(
                *WINDOW_KEYS,
                f"true AS {presence_col}",
                f"predicted_id AS {prediction_col}",
            )

        kernel_predictions, sequence_predictions = concurrently(
            spark,
            lambda: predict(
                _build_feature_windows(_read_sensor_lines(spark, data_dir)),
                KERNEL_CLASSIFIER,
                "has_features",
                "kernel_id",
            ),
            lambda: predict(
                _encode_signal_windows(spark, data_dir)[0],
                SEQUENCE_CLASSIFIER,
                "has_signal",
                "sequence_id",
            ),
        )
        joined = kernel_predictions.join(
            sequence_predictions, list(WINDOW_KEYS), "full"
        ).fillna(False)
        prediction_exprs = [
            "kernel_id",
            "sequence_id",
            "kernel_id = sequence_id AS agree",
        ]
        return out.store(
            "window_labels",
            joined.selectExpr(
                *WINDOW_KEYS, "has_features", "has_signal", *prediction_exprs
            ),
        )


JOBS = (
    feature_table,
    window_tensors,
    window_encodings,
    class_balance,
    confusion_report,
    kernel_classifier,
    sequence_classifier,
    label_windows,
)
