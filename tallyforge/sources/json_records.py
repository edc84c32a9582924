"""Parse records from JSON payloads: either a `data` envelope or a columnar object of scalars and arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.literals import column_list_prefix, literal, quote
from tallyforge.runtime import sql

JSON_OBJECT_TYPE = "map<string, variant>"
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def explode_json_records(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Explode JSON payloads into one row per record, with a zero-based `record_no` and a `record` map of variants.

    In columnar payloads, all arrays must have the same length. Each index yields one record, and other values are
    repeated in every record. An invalid payload yields a single row with `record_no` -1 and a null record. Duplicate
    keys make a payload invalid unless the session enables `ALLOW_DUPLICATE_KEYS_CONF`, which keeps the last value.
    """
    payload = quote(column)
    # Spark's parser ignores content after the first JSON value. Parse [payload, "<md5>"] to detect trailing content.
    wrapped_expr = (
        f"""try_parse_json(concat('[', {payload}, ',"', md5({payload}), '"]'))"""
    )
    return sql(
        f"""
        WITH objects AS (
            SELECT {column_list_prefix(keep)}
                   if(try_variant_get(framed, '$[1]', 'string') = md5({payload}),
                      try_variant_get(framed, '$[0]', '{JSON_OBJECT_TYPE}'), NULL) AS members
            FROM (SELECT *, {wrapped_expr} AS framed FROM df)
        ), shapes AS (
            SELECT *, transform_values(members, (k, v) -> try_cast(v AS array<variant>)) AS lists,
                   array_distinct(transform(array_compact(map_values(lists)), items -> size(items))) AS lengths
            FROM objects
        ), unpacked AS (
            SELECT {column_list_prefix(keep)}
                   CASE WHEN size(members) = 1 THEN transform(lists['data'], item -> try_cast(item AS {JSON_OBJECT_TYPE}))
                        WHEN size(members) > 1 AND size(lengths) <= 1 THEN transform(
                            array_repeat(0, coalesce(get(lengths, 0), 1)),
                            (zero, i) -> transform_values(members, (k, v) -> coalesce(get(lists[k], i), v)))
                   END AS found,
                   coalesce(forall(found, item -> item IS NOT NULL), false) AS is_sound
            FROM shapes
        )
        SELECT {column_list_prefix(keep)} if(is_sound, i, -1) AS record_no, record
        FROM unpacked LATERAL VIEW posexplode(if(is_sound, found, array(cast(NULL AS {JSON_OBJECT_TYPE})))) AS i, record
        """,
        df=df,
    )


def extract_typed_field(record: str, key: str, data_type: str) -> str:
    """Build a SQL expression that extracts a JSON string (`data_type` 'string') or number ('double') from a record.

    The result is null if the field is missing or has a different JSON type.
    """
    value_expr = f"{record}[{literal(key)}]"
    type_check = (
        "= 'STRING'" if data_type == "string" else "NOT IN ('STRING', 'BOOLEAN')"
    )
    return f"if(schema_of_variant({value_expr}) {type_check}, try_cast({value_expr} AS {data_type}), NULL)"
