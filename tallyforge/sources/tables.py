"""Schemas and readers for the input tables, which may be stored as Parquet, CSV or raw files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources import delimited, files, text_files

SCHEMAS = {
    "produce_prices": """
        obs_id bigint, week_date string, average_price double, total_volume double, plu_4046 double,
        plu_4225 double, plu_4770 double, total_bags double, small_bags double, large_bags double,
        xlarge_bags double, kind string, sale_year int, market string""",
    "passengers": """
        passenger_id bigint, subset string, survived int, pclass int, full_name string, sex string, age double,
        sibsp int, parch int, ticket string, fare double, cabin string, embarked string""",
    "score_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "biopsies": """
        sample_id bigint, diagnosis string, radius double, texture double, perimeter double, area double,
        smoothness double, compactness double, concavity double, concave_points double, symmetry double,
        fractal_dimension double""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "mol2_files": "file_id bigint, mol_set string, mol2_text string",
    "molecule_strings": "mol_name string, smiles string, tpsa double",
    "docking_lines": "line_no bigint, line_text string",
    "sensor_lines": "study_id bigint, subset string, file_kind string, line_no bigint, line_text string",
    "job_ad_pairs": """
        pair_id bigint, subset string, row_index_title_en bigint, job_id_title_en bigint,
        subcategory_id_title_en bigint, subcategory_title_en string, title_en string,
        row_index_description_en bigint, job_id_description_en bigint, subcategory_id_description_en bigint,
        subcategory_description_en string, description_en string, label int, label_title string""",
    "documents": "doc_id bigint, text string",
    "user_questions": "question_id bigint, question string, query_literal string, model_reply string",
    "field_catalog": "entity_name string, field_name string, field_type string, field_note string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "model_weights": "tensor string, row_no bigint, token string, weights array<double>",
    "language_model": """
        token_id bigint, token string, decay array<double>, input_weights array<double>,
        output_weights array<double>, bias double""",
}

# These tables have no free-text columns, so large CSV files can be read in parallel splits.
SINGLE_LINE_CSV_TABLES = ("produce_prices", "biopsies", "molecule_strings")
# These tables may be a directory of `train.csv`, `val.csv` and so on, which must have the same columns.
SUBSET_TABLES = ("job_ad_pairs",)


def read_passenger_lists(
    spark: SparkSession, folder: str, multi_line: bool = True
) -> DataFrame:
    """Read `train.csv`, `test.csv` and any other passenger lists in `folder`. Only the label column is optional."""
    passengers_df = delimited.read_csv_subsets(
        spark, folder, SCHEMAS["passengers"], multi_line, optional=["survived"]
    )
    return delimited.normalize_missing_values(passengers_df)


FOLDER_READERS = {
    "passengers": read_passenger_lists,
    "mol2_files": text_files.read_molecule_files,
    "docking_lines": text_files.read_summary_lines,
    "sensor_lines": text_files.read_study_files,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read an input table from `<name>.parquet`, falling back to `<name>.csv`, then a `<name>` directory of raw files.

    CSV files may omit only the `optional` columns, such as a label the job does not use; these are filled with null.
    """
    path = f"{data_dir}/{name}"
    if files.exists(spark, f"{path}.parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{path}.parquet")
    if files.exists(spark, f"{path}.csv"):
        return delimited.read_csv(
            spark,
            f"{path}.csv",
            SCHEMAS[name],
            name not in SINGLE_LINE_CSV_TABLES,
            optional,
        )
    if name in SUBSET_TABLES and files.exists(spark, path):
        return delimited.read_csv_subsets(spark, path, SCHEMAS[name], optional=optional)
    if name in FOLDER_READERS and files.exists(spark, path):
        return FOLDER_READERS[name](spark, path)
    raise FileNotFoundError(f"{data_dir} holds no table {name}")
