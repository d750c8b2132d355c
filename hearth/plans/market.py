"""Supply of homes over time, and what goes with their price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.columns import day_written, missing_to_null, trim_ws
from hearth.operators import cleaning as C
from hearth.operators import dedup as D
from hearth.operators.sequence import in_chunks, running_totals
from hearth.runtime import ensure_checkpoint_dir
from hearth.schema import CONDITION_CODES, ORDER_COL, RESIDENTIAL_SALE
from hearth.sources.tables import read_listings, table_path


# Supply ---------------------------------------------------------------------------

def monthly_stock(spells: DataFrame, group: str) -> DataFrame:
    """Per group and calendar month: spells ``opened``, ``ended`` and still ``active`` on its last day.

    ``spells`` have a ``start`` and an ``end`` (NULL when open). The calendar runs
    from the first start's month to the last one's over all groups, without gaps.
    Starts and ends are counted per month first, so the running sum sees at most
    one row per group and month.
    """
    ensure_checkpoint_dir(spells.sparkSession)
    events = F.explode(F.array(
        F.struct(F.trunc("start", "month").alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("ended")),
        F.struct(F.trunc("end", "month").alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("ended"))))
    counts = spells.select(group, events.alias("e")).select(group, "e.*").where("month IS NOT NULL")
    counts = counts.groupBy(group, "month").agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended")).checkpoint()
    first, last = counts.where("opened > 0").agg(F.min("month"), F.max("month")).first()
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    empty = counts.select(group).distinct().select(group, F.explode(calendar).alias("month"), F.lit(0).alias("opened"), F.lit(0).alias("ended"))
    months = counts.where(F.col("month") <= F.lit(last)).unionByName(empty).groupBy(group, "month").agg(
        F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))
    active = F.sum(F.col("opened") - F.col("ended")).over(Window.partitionBy(group).orderBy("month"))
    return months.withColumn("active", active)


def market_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Residential sales per region and month: opened, ended and still on the market."""
    sales = read_listings(spark, table_path(base, "listings")).where(F.col("SaleType") == RESIDENTIAL_SALE).select(
        "ID", "Region", "ListingCreateDate", "ListingCloseDate", "ListingExpirationDate", ORDER_COL)
    spells = D.dedup_by_key(sales).select(
        F.upper(trim_ws("Region")).alias("region"), day_written("ListingCreateDate").alias("start"),
        F.least(day_written("ListingCloseDate"), day_written("ListingExpirationDate")).alias("end"))
    spells = spells.where("start IS NOT NULL AND (end IS NULL OR end >= start)")
    return monthly_stock(spells, "region").select("region", "month", "opened", "ended", "active")


# Correlation ------------------------------------------------------------------------

def rank_correlations(rows: DataFrame, features: list[str], target: str) -> DataFrame:
    """Spearman's correlation of each feature with ``target`` over the rows where the feature is not NULL.

    Equal values share their mean rank. Rows are first summed up to distinct
    (feature, value, target) triples. Ranks come from counts of distinct values,
    summed up in order over spread chunks, so neither a long column nor a common
    value meets in one task. NULL when either side is constant.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features]))
    pairs = rows.select(values.alias("v"), F.col(target).cast("double").alias("y")).select("v.feature", "v.x", "y").where("x IS NOT NULL")
    pairs = pairs.groupBy("feature", "x", "y").agg(F.count("*").alias("n")).checkpoint()
    totals = pairs.groupBy("feature").agg(F.sum("n").alias("total"))  # one row per feature
    ranked = pairs.join(F.broadcast(totals), "feature")
    for side in ("x", "y"):
        counts = in_chunks(pairs.groupBy("feature", side).agg(F.sum("n").alias("held")), "feature", [side])
        ranks = running_totals(counts, "feature", [side], {"so_far": "held"})
        ranked = ranked.join(ranks.select("feature", side, (F.col("so_far") - (F.col("held") - 1) / 2).alias(f"{side}_rank")), ["feature", side])
    x, y = (F.col(f"{s}_rank") - (F.col("total") + 1) / 2 for s in "xy")
    found = ranked.groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * x * y).alias("xy"), F.sum(F.col("n") * x * x).alias("xx"), F.sum(F.col("n") * y * y).alias("yy"))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))).alias("correlation"))


def price_drivers(spark: SparkSession, base: str, as_of_year: int | None = None) -> DataFrame:
    """How closely each feature of residential sales goes with their price per living m².

    Amenities, outdoor areas and counters count as 0 when missing; construction
    years more than ten years after ``as_of_year`` (by default this year) as missing.
    """
    as_given, zero = ["LivingArea", "BedroomCount", "Facades"], [
        "TerraceArea", "GardenArea", "Furnished", "Fireplace", "Terrace", "Garden", "SwimmingPool", "ViewCount", "bookmarkCount"]
    features = [*as_given, "ConstructionYear", "EnergyConsumptionPerSqm", *zero, "Condition"]
    sales = C.filter_residential(read_listings(spark, table_path(base, "listings")))
    sales = sales.withColumn("ppsm", C.ratio_long(F.col("Price"), F.col("LivingArea"), False, "ppsm")).where("ppsm IS NOT NULL")
    sales = D.dedup_by_key(sales.select("ID", "ppsm", *features, ORDER_COL))
    year = F.lit(as_of_year) if as_of_year is not None else C.current_year()
    codes = {name.upper(): code for name, code in CONDITION_CODES.items()}
    sales = C.fill_zero(sales, zero).withColumns({
        **{c: missing_to_null(c) for c in as_given},
        "ConstructionYear": F.when(missing_to_null("ConstructionYear") <= year + 10, F.col("ConstructionYear")),
        "EnergyConsumptionPerSqm": F.greatest(missing_to_null("EnergyConsumptionPerSqm"), F.when(C.present("EnergyConsumptionPerSqm"), F.lit(0.0))),
        "Condition": C.code_lookup(F.upper("Condition"), codes).cast("double"),
    })
    return rank_correlations(sales, features, "ppsm")
