"""Loading a category's rows into an external database table over JDBC.

The table is replaced as a whole with one schema for every batch; rows go in
batches of ``batchsize`` (2,500 by default, ``<= 0`` means the writer's own
default).  Nested values (structs, arrays, maps, variants) are written as JSON
text, which every database accepts.  The namespace (database schema) is
created on connect through the writer's ``sessionInitStatement``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BATCH = 2500


def _flat_column(field: T.StructField):
    nested = (T.StructType, T.ArrayType, T.MapType, T.VariantType)
    if isinstance(field.dataType, nested):
        return F.to_json(F.col(f"`{field.name}`")).alias(field.name)
    return F.col(f"`{field.name}`")


def load_jdbc_batched(df: DataFrame, url: str, namespace: str, table: str, properties: dict[str, str],
                      batchsize: int = DEFAULT_BATCH, num_partitions: int | None = None) -> DataFrame:
    """Replace ``namespace.table`` with ``df`` and return the table read back.

    ``num_partitions`` caps concurrent connections.  The overwrite drops and
    recreates the table, so it is not atomic for readers of the database.
    """
    flat = df.select(*[_flat_column(f) for f in df.schema.fields])
    if num_partitions:
        flat = flat.coalesce(num_partitions)
    qualified = f'"{namespace}"."{table}"'
    writer = (
        flat.write.mode("overwrite")
        .option("sessionInitStatement", f'CREATE SCHEMA IF NOT EXISTS "{namespace}"')
    )
    if batchsize > 0:
        writer = writer.option("batchsize", str(batchsize))
    writer.jdbc(url, qualified, properties=properties)
    return df.sparkSession.read.jdbc(url, qualified, properties=properties)
