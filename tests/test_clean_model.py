"""The cleaning and outlier steps on hand-worked, made-up listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hearth.plans.pipeline import clean, model
from hearth.schema import LISTING_COLUMNS, LISTING_TYPES


def listing(**values):
    row = {c: None for c in LISTING_COLUMNS}
    row.update(SaleType="residential_sale", Price=300000.0, LivingArea=100.0, PropertySubType="HOUSE")
    row.update(values)
    return row


def frame(spark, rows, extra=None):
    extra = extra or {}
    schema = ", ".join(f"`{c}` {t}" for c, t in LISTING_TYPES)
    data = [tuple(r[c] for c in LISTING_COLUMNS) for r in rows]
    df = spark.createDataFrame(data, schema)
    df = df.withColumn("_row_order", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    df = df.withColumn("point", F.struct(F.lit(4.35).alias("x"), F.lit(50.85).alias("y")))
    df = df.withColumn("cd_munty_refnis", F.lit(21004).cast("long"))
    for name, value in {"Refnis": 21004, **extra}.items():
        df = df.withColumn(name, F.lit(value))
    return df.coalesce(1)


def test_clean_steps_in_order(spark):
    rows = [
        listing(ID=1, City="LI�GE ", Condition="AS_NEW", KitchenType="USA_HYPER_EQUIPPED", EPCScore="A_A+",
                ConstructionYear=2036.0, PostalCode="4000.0", Garden=None, GardenArea=None, TerraceArea=20.0,
                EnergyConsumptionPerSqm=-5.0, ListingCreateDate="2024-03-01T00:30:00.000+02:00",
                ListingCloseDate="20240401", BedroomCount=2.5, Facades=3.5, PropertyUrl="u1"),
        listing(ID=1, Price=1.0, PropertyUrl="later copy of ID 1"),           # same ID later: dropped
        listing(ID=2, Price=None),                                             # no price: dropped
        listing(ID=3, Condition=" GOOD ", KitchenType="NOT_SPECIFIED", PostalCode="1000", PropertyUrl="u3",
                EnergyConsumptionPerSqm=float("nan"), ConstructionYear=2034.0),
        listing(ID=4, Condition=" GOOD ", KitchenType="NOT_SPECIFIED", PostalCode="1000", PropertyUrl="u3",
                EnergyConsumptionPerSqm=float("nan"), ConstructionYear=2034.0),  # relisting of ID 3: dropped
        listing(ID=5, SaleType="Residential_Sale", PropertyUrl="u5"),          # wrong case: dropped
        listing(ID=6, BidStylePricing=1.0, PropertyUrl="u6"),                  # bidding: dropped
        listing(ID=7, BidStylePricing=float("nan"), LivingArea=0.0, PropertyUrl="u7"),  # kept; ratio NULL
    ]
    out = {r["ID"]: r for r in clean(frame(spark, rows), strict=False, as_of_year=2024).collect()}
    assert sorted(out) == [1, 3, 7]
    a = out[1]
    assert a["City"] == "LieGe "                      # title case, then U+FFFD -> e, no trim
    assert (a["Condition"], a["Condition#"]) == ("As_New", 5)
    assert (a["KitchenType"], a["KitchenType#"]) == ("Usa_Hyper_Equipped", 1)
    assert a["EPCScore"] == "A"
    assert a["ConstructionYear"] is None               # 2036 > 2024 + 10
    assert a["PostalCode"] == 4000
    assert a["BedroomCount"] == 2 and a["Facades"] == 4  # half to even
    assert a["Garden"] == 0 and a["GardenArea"] == 0.0
    assert a["EnergyConsumptionPerSqm"] == 0.0
    assert a["ListingCreateDate"] == dt.date(2024, 3, 1)
    assert a["ListingCloseDate"] == dt.date(2024, 4, 1)
    assert a["TotalArea"] == 120.0
    assert a["PricePerLivingSquareMeter"] == 3000
    assert a["PricePerTotalSquareMeter"] == 2500
    for gone in ("PropertyUrl", "Street", "HouseNumber", "Box", "Floor", "SaleType", "BidStylePricing", "PropertyUrlOld"):
        assert gone not in a.asDict()
    b = out[3]
    assert b["Condition"] == " Good " and b["Condition#"] is None   # padded label finds no code
    assert b["KitchenType#"] is None
    assert b["EnergyConsumptionPerSqm"] is None
    assert b["ConstructionYear"] == 2034
    assert out[7]["PricePerLivingSquareMeter"] is None


def test_model_fences_per_group(spark):
    prices = [100.0, 110.0, 120.0, 1000.0]               # 1000 is above q3 + 1.5 iqr
    rows = [listing(ID=i, Price=p * 100, PropertyUrl=f"a{i}") for i, p in enumerate(prices)]
    rows += [listing(ID=10 + i, Price=p * 100, PropertySubType="VILLA", PropertyUrl=f"b{i}")
             for i, p in enumerate([100.0, 5000.0, 120.0])]  # three rows: nothing removed
    rows += [listing(ID=20, PropertySubType=None, PropertyUrl="c")]  # no subtype: left out
    cleaned = clean(frame(spark, rows), strict=False, as_of_year=2024)
    kept = sorted(r["ID"] for r in model(cleaned).collect())
    assert kept == [0, 1, 2, 10, 11, 12]
    no_density = clean(frame(spark, rows[:4]).withColumn("Refnis", F.lit(None).cast("long")), strict=False)
    assert model(no_density).count() == 0
