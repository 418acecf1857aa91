"""File stream helpers and side outputs for rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

from loadwright.frames import as_schema
from loadwright.warehouse import Warehouse, partition_label

DELIVERY_ID_COLUMN = "delivery_id"


def read_deliveries(
    spark: SparkSession, input_path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files as they arrive in ``input_path`` or its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_path)
    )


def catch_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()


class SideOutput:
    """A table of a stream's rejected rows. A replayed micro-batch overwrites its own partition."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType | str):
        table_schema = StructType([*as_schema(schema)]).add(
            DELIVERY_ID_COLUMN, LongType()
        )
        self.table = warehouse.table(
            name, table_schema, [DELIVERY_ID_COLUMN], gather=False
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the micro-batch's partition with ``rows``."""
        output_df = rows.withColumn(DELIVERY_ID_COLUMN, F.lit(batch_id))
        self.table.replace_partitions(output_df, [partition_label(batch_id)])
