"""Stream docking summary lines into a table of the latest score per molecule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyforge.sources import docking
from tallyforge.sources.merged_table import MergedTable
from tallyforge.sources.outputs import Outputs
from tallyforge.streaming.inbox import Inbox


def _get_score_table(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(spark, f"{output}/docking_scores", docking.latest_scores)


def start_score_keeping(
    spark: SparkSession, inbox: Inbox, output: str
) -> StreamingQuery:
    """Start a query that upserts each micro-batch into the score table and quarantines unparseable lines.

    The latest score is determined by line number rather than arrival time, so file order does not matter.
    """
    score_table = _get_score_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Outputs(batch_df.sparkSession, output) as writer:
            writer.write(
                f"unreadable_lines/batch={batch_id}",
                batch_df.where(f"NOT {docking.IS_PARSEABLE_EXPR}"),
            )
            score_table.add(batch_id, docking.parse_scores(batch_df))

    return inbox.start(
        inbox.read(spark, "docking_lines"), process_batch, f"{output}/progress/docking"
    )


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the current snapshot of the score table."""
    return _get_score_table(spark, output).read(docking.SCORE_SCHEMA)
