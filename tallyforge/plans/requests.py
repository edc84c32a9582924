"""Parse, validate and score requests to the survival scoring service.

The transformations work on any batch of requests. `tallyforge.streaming.requests` reuses them on a stream.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.arrays import vector
from tallyforge.functions.literals import array, is_in
from tallyforge.models.stages import ModelStage
from tallyforge.operators.relational import concat, lookup
from tallyforge.plans import survival
from tallyforge.plans.passengers import (
    CLASSES,
    MODEL_FEATURES,
    PORTS,
    SEXES,
    with_group_features,
)
from tallyforge.runtime import concurrently, materialize, spread
from tallyforge.sources.bucketed_table import BucketedTable
from tallyforge.sources.json_records import (
    ALLOW_DUPLICATE_KEYS_CONF,
    extract_typed_field,
    explode_json_records,
)
from tallyforge.sources.outputs import Outputs
from tallyforge.sources.tables import read_table

TICKET_COUNTS_TABLE = "ticket_counts"


class RequestField(NamedTuple):
    """A request field's JSON key, data type and optional allowed values."""

    key: str
    kind: str
    allowed: tuple = ()

    @property
    def rule(self) -> str:
        """The SQL predicate that validates this field's column."""
        return (
            is_in(self.key.lower(), self.allowed)
            if self.allowed
            else f"{self.key.lower()} IS NOT NULL"
        )


# The service's input validation rules, in the order errors are reported.
REQUEST_FIELDS = (
    RequestField("Pclass", "double", CLASSES),
    RequestField("Sex", "string", SEXES),
    RequestField("Age", "double"),
    RequestField("SibSp", "double", tuple(range(9))),
    RequestField("Parch", "double", tuple(range(7))),
    RequestField("Ticket", "string"),
    RequestField("Fare", "double"),
    RequestField("Embarked", "string", PORTS),
)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse deduplicated requests into one typed row per record, or one `malformed` row if a body yields no records.

    The service keeps the last value of a duplicate JSON key, so this enables that behavior in the job's session.
    """
    requests.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    return explode_json_records(requests, "body", ["request_id"]).selectExpr(
        "request_id",
        "record_no",
        "record IS NULL AS malformed",
        *(
            f"{extract_typed_field('record', field.key, field.kind)} AS {field.key.lower()}"
            for field in REQUEST_FIELDS
        ),
    )


def validate_records(parsed: DataFrame) -> DataFrame:
    """Add an `errors` column listing the fields that fail validation, and a `valid` flag."""
    invalid_fields_expr = array(
        f"if({field.rule}, NULL, '{field.key}')" for field in REQUEST_FIELDS
    )
    errors_expr = (
        f"if(malformed, array('body'), array_compact({invalid_fields_expr})) AS errors"
    )
    return parsed.selectExpr("*", errors_expr, "size(errors) = 0 AS valid")


def write_ticket_counts(
    spark: SparkSession, data_dir: str, out: Outputs
) -> BucketedTable:
    """Write passenger counts bucketed by ticket, so requests avoid a full scan of the passengers or the counts."""
    passengers = read_table(spark, data_dir, "passengers").where("ticket IS NOT NULL")
    counts = (
        passengers.groupBy("ticket").count().withColumnRenamed("count", "n_passengers")
    )
    return BucketedTable.store(out, TICKET_COUNTS_TABLE, counts, "ticket")


def with_features(valid_records: DataFrame, ticket_counts: BucketedTable) -> DataFrame:
    """Add the model's `features`. A ticket's group is its stored passengers plus its records in the same request.

    Records from other requests are excluded, so each request's predictions are independent of the others.
    """
    counted = valid_records.selectExpr(
        "*", "count(*) OVER (PARTITION BY request_id, ticket) AS n_records"
    )
    joined = lookup(
        counted,
        ticket_counts.rows_for(valid_records),
        ["ticket"],
        spread_by=["request_id"],
    )
    enriched = with_group_features(
        joined.selectExpr("*", "n_records + coalesce(n_passengers, 0) AS shared_with")
    )
    return enriched.selectExpr(
        "*", f"{vector(list(MODEL_FEATURES.values()))} AS features"
    )


def answer(
    checked: DataFrame, ticket_counts: BucketedTable, members: ModelStage
) -> DataFrame:
    """Return every record with its validation errors, adding the ensemble's probability and prediction if valid."""
    columns = ["request_id", "record_no", "errors"]
    valid_records = checked.where("valid")
    scored = survival.soft_vote(
        with_features(valid_records, ticket_counts).select(*columns, "features"),
        members,
    ).selectExpr(
        *columns,
        "probability",
        "if(probability > 0.5, 'survived', 'not survived') AS answer",
    )
    return concat(scored, checked.where("NOT valid").select(*columns))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logged requests, in envelope or columnar format, into typed passenger records."""
    requests = read_table(spark, data_dir, "score_requests")
    return parse_requests(
        spread(requests.select("request_id", "body").distinct(), source=requests)
    )


def features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the 14 model features per valid record, sizing ticket groups from stored passengers and the request."""
    with Outputs(spark, output) as out:
        ticket_counts = write_ticket_counts(spark, data_dir, out)
    valid_records = materialize(
        validate_records(records(spark, data_dir)).where("valid")
    )
    return with_features(valid_records, ticket_counts).select(
        "request_id", "record_no", "shared_with", "features"
    )


def prepare_service(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: int = survival.FULL_BUDGET,
) -> DataFrame:
    """Train the ensemble and save it with the ticket counts for the scoring stream. Return the ensemble's scores."""
    with Outputs(spark, output) as out:
        scores, _ = concurrently(
            spark,
            lambda: survival.refit_best(spark, data_dir, out.folder, budget),
            lambda: write_ticket_counts(spark, data_dir, out),
        )
        return scores


JOBS = (records, features, prepare_service)
