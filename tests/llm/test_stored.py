"""What intermediate tables leave on disk."""

from pyspark.sql import functions as F

from rallypoint.llm.stored import partitioned, stored


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {f for i in range(files.size()) if (f := files.apply(i).getName()).startswith("shuffle_")}


def test_written_tables_leave_no_shuffle_files(spark):
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("key")).count()
    for write in (lambda: stored(counts, "counts"), lambda: partitioned(counts, "key", "counts-by-key")):
        before = shuffle_files(spark)
        table = write()
        assert shuffle_files(spark) <= before
        assert table.count() == 100
