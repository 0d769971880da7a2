"""Tire wear jobs: fit, store and apply the forecast of each car's time loss."""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import tires
from pitwall.session import output_path
from pitwall.sources.tables import path_exists, read_table, write_table


def tire_wear_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Each lap's forecast loss on the next lap and whether a stop would pay.

    The fitted model and its errors by split are stored; a stored model is used again.
    """
    forces = tires.lap_forces(read_table(spark, source, "telemetry_readings"), read_table(spark, source, "lap_marks"))
    rows = tires.wear_rows(read_table(spark, source, "lap_sections"), forces).checkpoint()
    path = output_path(spark, source, "models", "tire_wear")
    if not path_exists(spark, f"{path}/errors/_SUCCESS"):
        model = tires.fit_wear(rows)
        model.write().overwrite().save(f"{path}/model")
        write_table(tires.wear_errors(tires.forecasts(model, rows)), f"{path}/errors")
    return tires.forecasts(GBTRegressionModel.load(f"{path}/model"), rows)
