from strata.sources import sinks
from strata.sources.sinks import fingerprint


def test_publish_is_idempotent_and_ignores_uncommitted_attempts(spark, tmp_path):
    root = str(tmp_path / "table")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    first = sinks.publish(df, root, "key1")
    # a stopped attempt: files written, no commit record
    df.write.parquet(f"{root}/data/key=key2/attempt=stopped")
    assert sinks.committed_path(spark, root, "key2") is None
    second = sinks.publish(df.union(df), root, "key1")
    assert first == second
    assert sorted(tuple(r) for r in sinks.read_committed(spark, root, "key1").collect()) == [(1, "a"), (2, "b")]
    third = sinks.publish(df.limit(1), root, "key2")
    assert third != first and sinks.read_committed(spark, root, "key2").count() == 1


def test_fingerprint_follows_every_input_table(spark, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    spark.range(3).write.parquet(first)
    spark.range(3).write.parquet(second)
    read = lambda: fingerprint(spark.read.parquet(first), spark.read.parquet(second), job="x")
    before = read()
    assert before == read()
    spark.range(5).write.mode("overwrite").parquet(second)
    assert read() != before
