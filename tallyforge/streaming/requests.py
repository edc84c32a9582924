"""Streaming jobs that validate requests, quarantine failures and score records with the saved survival model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyforge.models.stages import ModelStage
from tallyforge.plans import requests, survival
from tallyforge.runtime import materialize, sql
from tallyforge.sources import files
from tallyforge.sources.bucketed_table import BucketedTable
from tallyforge.sources.outputs import Outputs
from tallyforge.streaming.inbox import Inbox

VALIDATION_RESULT_SCHEMA = (
    "request_id bigint, record_no int, valid boolean, errors array<string>"
)
FAILURE_SCHEMA = (
    "request_id bigint, failures array<struct<record_no: int, errors: array<string>>>"
)
PREDICTION_SCHEMA = "request_id bigint, record_no int, errors array<string>, probability double, answer string"


def _read_deduplicated_requests(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """Deduplicate requests by ID. No watermark, as duplicates can be arbitrarily late; state is one ID per request."""
    return (
        inbox.read(spark, "score_requests")
        .select("request_id", "body")
        .dropDuplicates(["request_id"])
    )


def _build_quarantine_rows(validated_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return one row per request with invalid records, including its raw body and per-record errors in `failures`."""
    return sql(
        """
        SELECT request_id, failures, body
        FROM (
            SELECT request_id, sort_array(collect_list(struct(record_no, errors))) AS failures
            FROM checked WHERE NOT valid GROUP BY request_id
        ) JOIN batch USING (request_id)
        """,
        checked=validated_df,
        batch=batch_df,
    )


def start_validation(spark: SparkSession, inbox: Inbox, output: str) -> StreamingQuery:
    """Start a query that validates incoming requests and writes valid records and failures separately."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        validated_df = requests.validate_records(requests.parse_requests(batch_df))
        with Outputs(batch_df.sparkSession, output) as writer:
            writer.write(
                f"valid_records/batch={batch_id}",
                validated_df.where("valid").drop("malformed"),
            )
            writer.write(
                f"failed_records/batch={batch_id}",
                _build_quarantine_rows(validated_df, batch_df),
            )

    return inbox.start(
        _read_deduplicated_requests(spark, inbox),
        process_batch,
        f"{output}/progress/validation",
    )


def read_validation_results(spark: SparkSession, output: str) -> DataFrame:
    """Read the result for every record processed by the validation stream."""
    valid_df = files.read_complete_tables(
        spark, f"{output}/valid_records/batch=*", VALIDATION_RESULT_SCHEMA
    )
    quarantine_df = files.read_complete_tables(
        spark, f"{output}/failed_records/batch=*", FAILURE_SCHEMA
    )
    return valid_df.unionByName(
        quarantine_df.selectExpr("request_id", "false AS valid", "inline(failures)")
    )


def start_scoring(
    spark: SparkSession, inbox: Inbox, model_dir: str, output: str
) -> StreamingQuery:
    """Score incoming requests with the ensemble and ticket counts that `prepare_service` saved in `model_dir`."""
    ensemble = ModelStage.load(f"{model_dir}/{survival.ENSEMBLE}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, session = materialize(batch_df), batch_df.sparkSession
        validated_df = materialize(
            requests.validate_records(requests.parse_requests(batch_df))
        )
        ticket_counts = BucketedTable.open(
            session, f"{model_dir}/{requests.TICKET_COUNTS_TABLE}"
        )
        with Outputs(session, output) as writer:
            writer.write(
                f"unanswered_records/batch={batch_id}",
                _build_quarantine_rows(validated_df, batch_df),
            )
            writer.write(
                f"answers/batch={batch_id}",
                requests.answer(validated_df, ticket_counts, ensemble),
            )

    return inbox.start(
        _read_deduplicated_requests(spark, inbox),
        process_batch,
        f"{output}/progress/scoring",
    )


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read every record processed by the scoring stream, with its prediction or validation errors."""
    return files.read_complete_tables(
        spark, f"{output}/answers/batch=*", PREDICTION_SCHEMA
    )
