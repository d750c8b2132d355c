"""Models over the listings: price per m² prediction and location clusters.

Both fit on the executors: the price model with DataFrame aggregations, the
clusters with Spark ML. Held-out rows never take part in fitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import located, trim_ws
from hearth.operators import cleaning as C
from hearth.operators import dedup as D
from hearth.runtime import ensure_checkpoint_dir, job_dir, stored
from hearth.schema import ORDER_COL, RESIDENTIAL_SALE
from hearth.sources.tables import read_listings, table_path


def model_rows(listings: DataFrame) -> DataFrame:
    """Residential sales with a price per m², the first such row per ID."""
    df = listings.where(F.col("SaleType") == RESIDENTIAL_SALE)
    df = df.withColumn("ppsm", C.ratio_long(F.col("Price"), F.col("LivingArea"), False, "ppsm")).where(F.col("ppsm").isNotNull())
    return D.dedup_by_key(df.select("ID", "ppsm", "PostalCode", "Condition", "PropertySubType", "LivingArea", "Facades", ORDER_COL))


FACTORS = ["PostalCode", "condition", "subtype", "area_bin", "facades"]


def _factor_columns(df: DataFrame) -> DataFrame:
    """Categorical factors of a listing row; missing values form their own level."""
    return df.select(
        "ID", "ppsm",
        F.coalesce(F.col("PostalCode"), F.lit("?")).alias("PostalCode"),
        F.coalesce(F.upper(trim_ws("Condition")), F.lit("?")).alias("condition"),
        F.coalesce(F.col("PropertySubType"), F.lit("?")).alias("subtype"),
        F.coalesce(F.floor(F.log(C.missing_to_null("LivingArea")) * 4).cast("string"), F.lit("?")).alias("area_bin"),
        F.coalesce(C.missing_to_null("Facades").cast("string"), F.lit("?")).alias("facades"),
    )


def fit_median_polish(train: DataFrame, factors: list[str], target: str = "y", rounds: int = 3) -> dict[str, DataFrame]:
    """Robust additive model: target ~ sum of one effect per factor level.

    Each round sets every factor's effects to the median residual of its
    levels given the other factors (median polish). Medians are approximate
    (bounded memory per level), which a robust fit tolerates. Returns one
    small (level, effect) table per factor, each materialised by a checkpoint.
    """
    cur = train.select(*factors, target)
    for f in factors:
        cur = cur.withColumn(f"e_{f}", F.lit(0.0))
    effects: dict[str, DataFrame] = {}
    for _ in range(rounds):
        for f in factors:
            others = sum((F.col(f"e_{g}") for g in factors if g != f), F.lit(0.0))
            eff = cur.groupBy(f).agg(F.percentile_approx(F.col(target) - others, 0.5, 10000).alias(f"e_{f}"))
            effects[f] = eff.checkpoint()
            cur = cur.drop(f"e_{f}").join(effects[f], f, "left")
        cur = cur.checkpoint()
    return effects


def apply_median_polish(rows: DataFrame, effects: dict[str, DataFrame], default: float) -> DataFrame:
    """Add ``fitted`` = sum of effects (unknown levels add 0; an unknown first
    factor uses ``default``)."""
    out = rows
    first = next(iter(effects))
    for f, eff in effects.items():
        out = out.join(eff, f, "left")
    total = F.coalesce(F.col(f"e_{first}"), F.lit(default))
    for f in effects:
        if f != first:
            total = total + F.coalesce(F.col(f"e_{f}"), F.lit(0.0))
    return out.withColumn("fitted", total).drop(*[f"e_{f}" for f in effects])


def price_prediction(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Predict price per living m² for held-out listings (ID divisible by 5).

    The model is a median polish of log price per m² over postal code,
    condition, subtype, living-area band and facade count, fitted on the
    other listings. It saves the effect tables and a metrics table (model MAE
    beside the baseline that predicts each postal code's training median)
    under ``model_dir``.
    """
    ensure_checkpoint_dir(spark)
    listings = read_listings(spark, table_path(base, "listings"))
    rows = _factor_columns(model_rows(listings)).withColumn(
        "y", F.log(F.greatest(F.col("ppsm").cast("double"), F.lit(1.0))))
    test_mask = (F.col("ID") % 5) == 0
    train = rows.where(~test_mask)
    test = rows.where(test_mask)

    effects = fit_median_polish(train, FACTORS)
    level = effects["PostalCode"].agg(F.percentile_approx("e_PostalCode", 0.5, 10000)).first()[0] or 0.0
    scored = apply_median_polish(test, effects, level).withColumn("predicted", F.exp("fitted"))

    overall = train.agg(F.percentile(F.col("ppsm").cast("double"), F.lit(0.5))).first()[0] or 0.0
    postal = train.groupBy("PostalCode").agg(F.percentile(F.col("ppsm").cast("double"), F.lit(0.5)).alias("baseline"))
    scored = scored.join(postal, "PostalCode", "left").withColumn("baseline", F.coalesce("baseline", F.lit(overall)))

    target = model_dir or job_dir(spark, "price_model")
    for f, eff in effects.items():
        eff.write.mode("overwrite").parquet(f"{target}/effects/{f}")
    scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("predicted") - F.col("ppsm"))).alias("mae_model"),
        F.avg(F.abs(F.col("baseline") - F.col("ppsm"))).alias("mae_baseline"),
    ).write.mode("overwrite").parquet(f"{target}/metrics")
    return scored.select("ID", F.col("ppsm").alias("actual"), "predicted")


def location_clusters(spark: SparkSession, base: str, k: int = 12, seed: int = 7) -> DataFrame:
    """Cluster listing locations (first row per ID with a valid point) into ``k``
    spatial groups with k-means on longitude and latitude."""
    listings = read_listings(spark, table_path(base, "listings"))
    df = D.dedup_by_key(listings.select("ID", "Latitude", "Longitude", ORDER_COL))
    df = stored(df.select("ID", located("Longitude", "Latitude")), "location_clusters")  # every pass of the fit reads the points again
    assembler = VectorAssembler(inputCols=["x", "y"], outputCol="features")
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, km]).fit(df)
    return model.transform(df).select("ID", "x", "y", F.col("cluster").cast("int").alias("cluster"))
