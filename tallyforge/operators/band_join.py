"""Joining rows that have equal keys and values that lie close together."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.literals import literal, names, quote
from tallyforge.functions.numeric import finite
from tallyforge.operators.ordering import running_totals
from tallyforge.operators.relational import LookupTable, concat, lookup
from tallyforge.runtime import materialize, spread, sql

ROWS_PER_BUCKET = 64
TILES_PER_TASK = 2048


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    values: tuple[str, str],
    ids: tuple[str, str],
    lower: float | None = None,
    upper: float | None = None,
) -> DataFrame:
    """Each pair of rows with equal `keys` whose right value lies from `lower` to `upper` above the left, both included.

    The rows come as the structs `left` and `right`. `values` and `ids` name a column of each side; ids need only vary
    among rows that are otherwise alike. A bound of None leaves that side open. A null key matches nothing. A left row
    whose value is null or not finite skips the range test, and only such a row matches a right one without a value.

    The right rows of a key are cut, in order of value, into buckets of a fixed size, so a crowded value fills many
    buckets. A left row is joined to the buckets that its band touches, and the band is then tested. So at most two
    buckets are read in vain for it, however wide the band and however the values are spread. The left rows of
    a bucket are dealt into parts of the same size, so a right row is copied once per part, and not once per pair.
    """
    if lower is not None and upper is not None and lower > upper:
        raise ValueError(f"the band from {lower} to {upper} is empty")
    same = [f"key_{number}" for number in range(len(keys) or 1)]

    def side(df: DataFrame, name: str, value: str, row_id: str) -> DataFrame:
        # A missing value is NaN here, which equals itself and sorts above infinity.
        at = f"coalesce({finite(f'double({quote(value)})')}, double('nan')) AS at"
        renamed = (
            f"{key} AS {own}"
            for key, own in zip(map(quote, keys) if keys else ["0"], same)
        )
        return df.selectExpr(
            f"struct(*) AS {name}", *renamed, at, f"xxhash64({quote(row_id)}) AS lot"
        ).where(" AND ".join(f"{key} IS NOT NULL" for key in same))

    asking, offered = map(side, (left, right), ("left", "right"), values, ids)
    asking = spread(materialize(asking)).withColumnRenamed("at", "centre")
    low = f"nanvl(centre + {literal(-math.inf if lower is None else float(lower))}, double('-inf'))"
    high = f"centre + {literal(math.inf if upper is None else float(upper))}"
    ends = (
        asking.select(*same, "centre")
        .distinct()
        .selectExpr("*", f"stack(2, -1, {low}, 1, {high}) AS (side, at)")
    )
    events = concat(
        offered.selectExpr("*", "0 AS side", "1L AS n"), ends.selectExpr("*", "0L AS n")
    )
    placed = materialize(running_totals(events, same, ["at", "side", "lot"], ["n"]))
    reach = sql(
        f"""
        SELECT {names(*same)}, centre, min(n_before) DIV {ROWS_PER_BUCKET} AS first_bucket,
               (max(n_before) - 1) DIV {ROWS_PER_BUCKET} AS last_bucket
        FROM placed WHERE side != 0 GROUP BY ALL HAVING min(n_before) < max(n_before)
        """,
        placed=placed,
    )
    visits = lookup(asking, reach, [*same, "centre"], ["lot"], "inner").selectExpr(
        "* EXCEPT (first_bucket, last_bucket)",
        "explode(sequence(first_bucket, last_bucket)) AS bucket",
    )
    buckets = placed.where("side = 0").selectExpr(
        *same, f"n_before DIV {ROWS_PER_BUCKET} AS bucket", "at", "right"
    )
    paired = _join_in_tiles(visits, buckets, [*same, "bucket"])
    return paired.where(f"at >= {low} AND at <= {high}").select("left", "right")


def _join_in_tiles(visits: DataFrame, buckets: DataFrame, keys: list[str]) -> DataFrame:
    """Pair each visit with the rows of its bucket. A task gets a bounded number of tiles: a bucket and some visits."""
    needed = (
        visits.groupBy(*keys)
        .count()
        .selectExpr(*keys, f"ceil(count / {ROWS_PER_BUCKET}) AS parts")
    )
    loads = LookupTable(needed, keys)
    (n_tiles,) = loads.rows.selectExpr("coalesce(sum(parts), 0)").first()
    tasks = max(
        2 * visits.sparkSession.sparkContext.defaultParallelism,
        n_tiles // TILES_PER_TASK,
    )
    dealt = loads.attach_to(visits, ["lot"], "inner").selectExpr(
        "*", "pmod(xxhash64(lot, centre), parts) AS part"
    )
    copies = buckets.join(loads.rows.hint("merge"), keys).selectExpr(
        "*", "explode(sequence(0L, parts - 1)) AS part"
    )
    dealt, copies = (
        side.drop("parts").repartition(tasks, *keys, "part") for side in (dealt, copies)
    )
    return dealt.join(copies.hint("merge"), [*keys, "part"])
