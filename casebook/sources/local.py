"""Convert small tables between Spark DataFrames and local data on the driver."""

from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casebook.functions.sql import quoted

MAX_LOCAL_ROWS = 100_000


class TooManyRowsError(ValueError):
    """Raised instead of truncating a DataFrame that is too large to collect."""


def to_local(df: DataFrame, max_rows: int = MAX_LOCAL_ROWS) -> pd.DataFrame:
    """Collect a small DataFrame to pandas, preserving column types and nulls."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooManyRowsError(
            f"The table has more than {max_rows} rows; keep it in Spark"
        )
    return table.to_pandas(types_mapper=pd.ArrowDtype)


def from_local(
    spark: SparkSession, pdf: pd.DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Convert from pandas to Spark. NaN, NaT and NA become null regardless of session config."""
    arrow_schema = to_arrow_schema(schema) if schema else None
    table = pa.Table.from_pandas(pdf, arrow_schema, preserve_index=False)
    return spark.createDataFrame(table, schema)


def from_rows(spark: SparkSession, rows: Iterable[Sequence], columns: str) -> DataFrame:
    """Create a DataFrame from a few metadata rows and the DDL schema in `columns`."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    nulls = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema
    )
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
