"""A sales mart that grows with the fact table.

``incremental_mart`` reads newly arrived fact files as a stream, joins each
micro-batch to the dimensions as they stand (stream-static left joins, the
small dimensions broadcast) and appends the mart rows to a
Parquet sink. The sink's commit log and the query checkpoint make every
file count exactly once across stops and restarts, so after all files have
arrived the table equals a batch mart build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.mart import calendar_dim, sales_mart
from starmart.schemas import FACT_SALES
from starmart.sources.tables import Star

#: A stream's joins can't split the sales of one customer, so this bounds what one task reads, however much has arrived.
BATCH_BYTES = 256 << 20


def fact_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fact rows arriving as Parquet files under ``source``, with the fact table's schema.

    A micro-batch takes files of about ``BATCH_BYTES`` in all, or at most
    ``max_files_per_trigger`` files; the rest follows in further ones.
    """
    reader = spark.readStream.schema(FACT_SALES.struct())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(source)


def incremental_mart(
    sales_stream: DataFrame,
    dims: Star,
    path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending the mart rows of newly arrived sales to the Parquet table at ``path``.

    ``dims.fact_sales`` is ignored; the stream takes its place.
    """
    spark = sales_stream.sparkSession
    star = Star(sales_stream, dims.dim_customer, dims.dim_product, dims.dim_store)
    mart = sales_mart(star, calendar_dim(spark))
    writer = mart.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)
