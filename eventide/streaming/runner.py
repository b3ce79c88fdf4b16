"""Running streams to completion, and per-batch versioned state.

Streams here read folders of files (or a topic). By default a job ends once
everything available is processed. With the session setting
``spark.eventide.stream.every`` (``10 seconds``, say) it looks for new input that
often and runs until its query is stopped; its output folders grow meanwhile.

Jobs whose semantics need more than Spark's built-in per-batch watermark
keep their own state in ``foreachBatch``: every batch ``N`` reads the state
version written by the latest completed batch before ``N`` and writes
version ``N``, and writes its output to a folder of its own. A batch replayed
after a failure overwrites exactly what it wrote before, so outputs and state
are exactly-once together with the checkpointed source offsets.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


EVERY_CONF = "spark.eventide.stream.every"


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` and wait for its end: that of the available input, or a stop where the session sets an interval."""
    every = SparkSession.active().conf.get(EVERY_CONF, None)
    query = writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")
    return query


def check_order(order_col: str, low: int, last: int | None) -> None:
    if last is not None and low <= last:
        raise ValueError(f"{order_col} {low} arrived after {last}: the source's files must be read in the order of {order_col}")


def partition_progress(rows: DataFrame, before: DataFrame | None, ts_col: str, order_col: str,
                       partitions: int) -> tuple[DataFrame, int | None]:
    """Largest event time and highest arrival number per ``partition`` up to this batch, and the smallest such time.

    ``before`` is the table of the batch before. There is no smallest time until
    all ``partitions`` have spoken.
    """
    found = rows.groupBy("partition").agg(F.max(ts_col).alias("max_ts"), F.min(order_col).alias("low"),
                                          F.max(order_col).alias("last_order"))
    known = {r["partition"]: (r["max_ts"], r["last_order"]) for r in before.collect()} if before else {}  # a row per partition
    for r in found.collect():
        newest, last = known.get(r["partition"], (None, None))
        check_order(order_col, r["low"], last)
        known[r["partition"]] = (max(r["max_ts"], newest) if newest is not None else r["max_ts"], r["last_order"])
    table = rows.sparkSession.createDataFrame([(p, *v) for p, v in known.items()], "partition int, max_ts bigint, last_order bigint")
    return table, min(v[0] for v in known.values()) if len(known) >= partitions else None


def in_order(batch: DataFrame, order_col: str, last: int | None) -> int | None:
    """The highest ``order_col`` up to and with this batch.

    Results that depend on arrival order would silently lose rows if files
    were read out of order, so a batch that reaches back behind ``last``, the
    highest number of earlier batches, is refused.
    """
    low, high = batch.agg(F.min(order_col), F.max(order_col)).first()
    if low is None:
        return last
    check_order(order_col, low, last)
    return high


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class BatchVersions:
    """Folders ``<root>/<name>/batch=<N>`` written by micro-batch ``N``."""

    _pat = re.compile(r"batch=(\d+)$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.root, name, f"batch={batch_id}")

    def completed(self, name: str) -> list[int]:
        """Batch ids whose folder of ``name`` was fully written."""
        fs, p = _fs(self.spark, os.path.join(self.root, name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            m = self._pat.search(st.getPath().getName())
            if m and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def latest_before(self, name: str, batch_id: int) -> str | None:
        ids = [b for b in self.completed(name) if b < batch_id]
        return self.path(name, ids[-1]) if ids else None

    def latest(self, name: str) -> str | None:
        ids = self.completed(name)
        return self.path(name, ids[-1]) if ids else None

    def write(self, df: DataFrame, name: str, batch_id: int) -> str:
        path = self.path(name, batch_id)
        df.write.mode("overwrite").parquet(path)
        return path

    def publish(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write a folder that streams may read: it is filled elsewhere and appears as a whole."""
        path, filling = self.path(name, batch_id), os.path.join(self.root, f"_filling_{name}", f"batch={batch_id}")
        df.write.mode("overwrite").parquet(filling)
        fs, target = _fs(self.spark, path)
        fs.mkdirs(target.getParent())
        if not fs.rename(_fs(self.spark, filling)[1], target):
            raise OSError(f"could not move {filling} to {path}")

    def write_at_end(self, df: DataFrame, name: str) -> None:
        """Rows of ``name`` that hold if no more input comes.

        They replace those of an earlier end and leave the state of the batches
        alone, so a job that is run again later goes on as if it had never ended.
        """
        df.write.mode("overwrite").parquet(os.path.join(self.root, name, "at_end"))

    def read_all(self, name: str, schema: str) -> DataFrame:
        """Union of every completed batch folder of ``name`` and what was written at the end of input."""
        paths = [self.path(name, b) for b in self.completed(name)]
        end = os.path.join(self.root, name, "at_end")
        fs, p = _fs(self.spark, os.path.join(end, "_SUCCESS"))
        paths += [end] if fs.exists(p) else []
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
