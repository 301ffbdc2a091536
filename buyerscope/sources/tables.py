"""Table readers for data folders, sources that need column mapping, and in-memory Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, struct, to_json, when
from pyspark.sql.types import StructType

from buyerscope.errors import MissingColumnsError, TableNotFoundError
from buyerscope.sources.files import join_path
from buyerscope.sources.schemas import BUSINESS_COLUMNS, SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a data folder: ``<name>.parquet``, either a single file or a folder of files."""
    return join_path(data_dir, f"{name}.parquet")


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet file or folder, inferring the schema if none is given."""
    try:
        return spark.read.load(str(path), format="parquet", schema=schema)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise TableNotFoundError(path) from error
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that ``df`` lacks, ignoring case."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"missing column(s) {', '.join(missing)}; the input has {', '.join(df.columns)}"
        )


def scan_transactions(
    spark: SparkSession,
    source: str | DataFrame,
    column_map: Mapping[str, str] | None = None,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Read purchase lines, renaming and casting the columns to the schema that the operators expect.

    A value that fails its cast becomes null, so the quality checks reject its row.

    Args:
        source: A Parquet path or a DataFrame.
        column_map: Maps target column names to source column names. The business columns and ``purchase_id``, if
            present, default to their own names. Additional entries are passed through without a cast.
        keep_unreadable: Add an ``unreadable`` column holding the values that failed their cast, as JSON.
    """
    df = source if isinstance(source, DataFrame) else read_parquet(spark, source)
    expected_names = [*BUSINESS_COLUMNS, *({"purchase_id"} & set(df.columns))]
    source_names = {name: name for name in expected_names} | dict(column_map or {})
    require_columns(df, source_names.values())
    raw_cols = {
        name: col(f"`{source_name}`") for name, source_name in source_names.items()
    }
    typed_cols = raw_cols | {
        name: raw_cols[name].try_cast(dtype) for name, dtype in BUSINESS_COLUMNS.items()
    }
    if keep_unreadable:
        failed_casts = [
            when(typed_cols[name].isNull(), raw_cols[name]).alias(name)
            for name in BUSINESS_COLUMNS
        ]
        typed_cols["unreadable"] = nullif(
            to_json(struct(*failed_casts), {"ignoreNullFields": "true"}), lit("{}")
        )
    return df.select(*(column.alias(name) for name, column in typed_cols.items()))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows. Using Arrow gives the optimizer size statistics for it."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: pa.array([row[index] for row in rows])
        for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def lookup_table(
    spark: SparkSession, lookup: DataFrame | Mapping, name: str
) -> DataFrame:
    """Build the ``price_bands`` or ``region_metadata`` lookup table from a DataFrame or a mapping.

    A mapping is keyed by the table's first column, with the remaining columns given by position or by name:
    ``{"Kettle": (20, 60)}`` or ``{"Kettle": {"price_low": 20, "price_high": 60}}``.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    if not isinstance(lookup, Mapping):
        require_columns(lookup, schema.names)
        return lookup.select(*schema.names)
    rows = [
        (
            key,
            *(
                [values[column] for column in schema.names[1:]]
                if isinstance(values, Mapping)
                else values
            ),
        )
        for key, values in lookup.items()
    ]
    return create_small_table(spark, rows, schema)
