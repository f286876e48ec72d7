"""Registry admission writes: seeds cover every tracked key, and a second run changes nothing."""

from pyspark.sql import functions as F

from tickerlens.plans import tracking
from tickerlens.session import new_run_folder


def test_ticker_admission_seeds_and_is_repeatable(spark, odd):
    run = new_run_folder(spark, "test_tracking")
    registry_path, cells_path = f"{run}/tracked_tickers", f"{run}/serving_cells"
    accepted = tracking.track_tickers(spark, odd, registry_path, cells_path)
    n = accepted.count()
    seeded = spark.read.parquet(cells_path)
    keys = {r.k for r in seeded.select(F.col("row_key").cast("string").alias("k")).distinct().collect()}
    assert {r.ticker for r in accepted.collect()} <= keys
    assert {r.store for r in seeded.select("store").distinct().collect()} <= {"batch_quotes", "speed_quotes"}
    assert {r.v for r in seeded.select(F.col("value").cast("string").alias("v")).distinct().collect()} <= {"computing"}
    assert spark.read.parquet(registry_path).count() == n
    cells_before = seeded.count()
    # The same run again (as after a crash at the very end) seeds nothing new.
    tracking.track_tickers(spark, odd, f"{run}/other_registry", cells_path)
    assert spark.read.parquet(cells_path).count() == cells_before
