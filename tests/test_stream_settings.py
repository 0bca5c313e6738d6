"""Tests for the Spark session configuration used by streaming aggregations."""

from ledgerflow.streaming.runner import for_each_batch


def test_stream_inherits_checkpoint_dir_set_after_context_startup(spark, tmp_path):
    session = spark.newSession()
    shared_dir = str(tmp_path / "shared")
    # Mimic how SparkSession.builder applies config to an existing session.
    session._jconf.setConfString("spark.checkpoint.dir", shared_dir)
    session.range(3).write.parquet(f"{tmp_path}/source")
    counts_df = (
        session.readStream.schema("id long")
        .parquet(f"{tmp_path}/source")
        .groupBy()
        .count()
    )
    observed = []

    def record_batch(batch_df, label):
        settings = map(
            batch_df.sparkSession.conf.get,
            ["spark.checkpoint.dir", "spark.sql.shuffle.partitions"],
        )
        observed.append((batch_df.collect()[0]["count"], *settings))

    for_each_batch(
        counts_df,
        f"{tmp_path}/checkpoint",
        record_batch,
        state_settings={"spark.sql.shuffle.partitions": "2"},
    )
    assert observed == [(3, shared_dir, "2")]
