"""The video_stats table in a relational database over JDBC.

Connection settings come from configuration, never from code: the Spark
settings ``spark.snapcount.jdbc.url``, ``.user``, ``.password`` and
``.driver`` (or the ``options`` argument).  When no URL is configured, the
job uses an embedded in-memory Derby database private to its own JVM, which
needs no server.

Writes append in batches (``batchsize``) from every partition in parallel;
reads split a numeric column into ``num_partitions`` ranges.  Text columns
used for equality (``video_id``) are declared ``VARCHAR`` on creation; Derby
cannot compare its default ``CLOB`` text type.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONF_PREFIX = "spark.snapcount.jdbc."


def connection_options(spark: SparkSession, options: dict | None = None) -> dict:
    """JDBC options from ``options`` or the session configuration."""
    opts = {}
    for name in ("url", "user", "password", "driver"):
        value = spark.conf.get(CONF_PREFIX + name, None)
        if value:
            opts[name] = value
    opts.update(options or {})
    if "url" not in opts:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError(f"set {CONF_PREFIX}url: an in-memory database would differ between executors")
        opts["url"] = f"jdbc:derby:memory:snapcount_{uuid.uuid4().hex[:10]};create=true"
        opts.setdefault("driver", "org.apache.derby.jdbc.EmbeddedDriver")
    return opts


def append_jdbc(df: DataFrame, table: str, options: dict, batch_size: int = 10_000, connections: int = 16,
                varchar_column: str | None = "video_id", varchar_size: int = 64) -> None:
    """Append rows over at most ``connections`` connections, creating the table on the first write.

    ``varchar_column`` is declared ``VARCHAR`` so the database can compare
    it.  Spark binds a NULL string with the text type of the dialect, which a
    ``VARCHAR`` column may refuse, so rows where that column is NULL are
    inserted without it and the database stores its NULL default.
    """
    def write(frame: DataFrame) -> None:
        writer = (frame.write.format("jdbc").mode("append").options(**options)
                  .option("dbtable", table).option("batchsize", str(batch_size))
                  .option("numPartitions", str(connections)))
        if varchar_column:
            writer = writer.option("createTableColumnTypes",
                                   f"{varchar_column} VARCHAR({varchar_size})")
        writer.save()

    if not varchar_column:
        write(df)
        return
    write(df.where(F.col(varchar_column).isNotNull()))
    write(df.where(F.col(varchar_column).isNull()).drop(varchar_column))


def read_jdbc(spark: SparkSession, table: str, options: dict, column: str,
              lower: int, upper: int, num_partitions: int = 8) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of ``column``."""
    return (spark.read.format("jdbc").options(**options).option("dbtable", table)
            .option("partitionColumn", column).option("lowerBound", str(lower))
            .option("upperBound", str(upper)).option("numPartitions", str(num_partitions))
            .load())
