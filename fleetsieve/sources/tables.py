"""Read input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetsieve.operators.projection import repartition_if_small
from fleetsieve.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which can be a single file or a directory."""
    return read_parquet_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it across all cores if it has very few files."""
    return repartition_if_small(read_table(spark, data_dir, table_name))


def read_parquet_with_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet with the schema of `table_name`, dropping undeclared partition columns."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)
