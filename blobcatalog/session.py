"""Session settings suited to catalog jobs: large binary rows, skewed keys, UTC times."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  Payload rows can be megabytes, so columnar and
# Arrow batches are kept to a few hundred rows; adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and turns small join sides into broadcasts at
# run time; times are computed in UTC.  Streaming state (latest cells, seen put ids) can
# outgrow memory, so it is kept in RocksDB on local disk and checkpointed to shared storage.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def catalog_session(app_name: str = "blobcatalog", *, master: str | None = None,
                    shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                    extra: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings.

    `checkpoint_dir` must name storage every executor can reach (HDFS, S3, a shared
    volume); the jobs keep their checkpoints and resumable state there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
