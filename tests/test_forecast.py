"""The pre-pandemic forecast: what it may know, and how well it does."""

from pyspark.sql import functions as F

from curbside.operators.evaluate import probability_auc
from curbside.operators.encode import keyed_split
from curbside.plans.forecast_jobs import pre_pandemic_delivery_forecast
from curbside.plans.model_jobs import keyed_train_test_split
from curbside.session import run_folder
from curbside.sources.tables import TABLE_NAMES, read_table

from .conftest import data_dir, rows_of


def test_every_test_business_is_scored_better_than_by_chance(spark):
    root = data_dir("sf0.1")
    got = pre_pandemic_delivery_forecast(spark, root).cache()
    assert got.columns == ["business_id", "label", "probability", "prediction"]
    wanted = keyed_train_test_split(spark, root).where("split = 'test'")
    assert sorted(r[0] for r in got.select("business_id").collect()) == sorted(r[0] for r in wanted.select("business_id").collect())
    assert got.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").count() == 0
    assert probability_auc(got, "probability", "label").first().auc >= 0.6


def test_later_activity_and_test_flags_change_no_probability(spark):
    root, changed = data_dir("odd"), run_folder(spark, "changed-tables")
    for name in TABLE_NAMES:
        table = read_table(spark, root, name)
        if name in ("review", "tip", "checkin"):
            # The same activity once more, as if it had come later or at no real time.
            for date in ("2020-03-01 00:00:00", "2020-02-30 10:00:00"):
                table = table.unionByName(read_table(spark, root, name).withColumn("date", F.lit(date)))
        if name == "covid_flags":
            table = keyed_split(table, "business_id").withColumn("delivery_or_takeout", F.when(
                F.col("split") == "test", F.lit("TRUE")).otherwise(F.col("delivery_or_takeout"))).drop("bucket", "split")
        table.write.parquet(f"{changed}/{name}.parquet")
    before, after = (pre_pandemic_delivery_forecast(spark, r).select("business_id", "probability") for r in (root, changed))
    assert rows_of(map(tuple, before.collect())) == rows_of(map(tuple, after.collect()))
