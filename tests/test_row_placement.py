"""How rows are shared out among tasks while retried copies are dropped."""

from pyspark.sql import functions as F

from agroweather.operators.normals import yearly_rain_maxima
from agroweather.operators.quality import bad_cells
from agroweather.operators.readings import BLOCK_ROWS, without_copies
from rows import landed_rows


def test_no_task_sorts_all_rows_and_neighbours_stay_together(spark):
    rows = spark.range(50 * BLOCK_ROWS).select(F.col("id").alias("row_no"), F.lit("a.xlsx").alias("source_file"))
    kept = without_copies(rows.unionAll(rows)).withColumn("task", F.spark_partition_id()).cache()
    assert kept.count() == kept.select("row_no").distinct().count() == 50 * BLOCK_ROWS
    assert kept.groupBy("task").count().agg(F.max("count")).first()[0] < 25 * BLOCK_ROWS
    blocks = kept.groupBy(F.floor(F.col("row_no") / BLOCK_ROWS)).agg(F.count_distinct("task").alias("tasks"))
    assert blocks.filter("tasks > 1").isEmpty()
    kept.unpersist()


def test_bad_cells_are_shared_out(spark):
    # Unreadable temperatures, made up for the test.
    raw = landed_rows(spark, [("2024-01-01 00:00:00", f"bad {i}", "50", "0", "0", "0", "1") for i in range(200)])
    found = bad_cells(raw.unionAll(raw)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == 200
    assert len(found) > 1


def test_rain_sums_keep_the_partitions_of_the_session(spark):
    readings = spark.createDataFrame([], "station_id long, ts timestamp_ntz, rain_mm double")
    assert "REPARTITION_BY_NUM" in yearly_rain_maxima(readings)._jdf.queryExecution().executedPlan().toString()
