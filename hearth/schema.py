"""Column names, types and category dictionaries of the listing tables."""

from __future__ import annotations

# The 39 listing columns as the scraper delivers them, in delivery order, with
# the type each one has once read (PostalCode and the coordinates stay text).
LISTING_TYPES: list[tuple[str, str]] = [
    ("ID", "bigint"),
    ("Latitude", "string"),
    ("Longitude", "string"),
    ("PostalCode", "string"),
    ("Price", "double"),
    ("LivingArea", "double"),
    ("TerraceArea", "double"),
    ("GardenArea", "double"),
    ("EnergyConsumptionPerSqm", "double"),
    ("ConstructionYear", "double"),
    ("BedroomCount", "double"),
    ("Facades", "double"),
    ("Furnished", "double"),
    ("Fireplace", "double"),
    ("Terrace", "double"),
    ("Garden", "double"),
    ("SwimmingPool", "double"),
    ("ViewCount", "double"),
    ("bookmarkCount", "double"),
    ("SaleType", "string"),
    ("BidStylePricing", "double"),
    ("PropertyUrl", "string"),
    ("PropertyUrlOld", "string"),
    ("Street", "string"),
    ("HouseNumber", "string"),
    ("Box", "string"),
    ("Floor", "double"),
    ("City", "string"),
    ("Region", "string"),
    ("District", "string"),
    ("Province", "string"),
    ("PropertyType", "string"),
    ("PropertySubType", "string"),
    ("KitchenType", "string"),
    ("Condition", "string"),
    ("EPCScore", "string"),
    ("ListingCreateDate", "string"),
    ("ListingExpirationDate", "string"),
    ("ListingCloseDate", "string"),
]
LISTING_COLUMNS: list[str] = [name for name, _ in LISTING_TYPES]
LISTING_TYPE_OF: dict[str, str] = dict(LISTING_TYPES)

# Hidden column that carries file order (file path, row position) from the scan.
ORDER_COL = "_row_order"

# Columns where a blank means "none" (amenity flags, outdoor areas, bid flag, counters).
ZERO_FILL_COLUMNS = [
    "Furnished", "Fireplace", "Terrace", "TerraceArea", "Garden", "GardenArea",
    "SwimmingPool", "BidStylePricing", "ViewCount", "bookmarkCount",
]

# Columns the analysis does not use.
UNUSED_COLUMNS = [
    "PropertyUrl", "Street", "HouseNumber", "Box", "Floor", "SaleType",
    "BidStylePricing", "PropertyUrlOld",
]

# Place and category text columns that are title-cased and trimmed.
TEXT_COLUMNS = [
    "City", "Region", "District", "Province", "PropertyType", "PropertySubType",
    "KitchenType", "Condition", "EPCScore",
]

# Measures kept as doubles.
DOUBLE_COLUMNS = ["Price", "LivingArea", "TerraceArea", "GardenArea", "EnergyConsumptionPerSqm"]

# Ids, codes, counts, years and flags stored as nullable integers.
ROUNDED_LONG_COLUMNS = [
    "ID", "PostalCode", "ConstructionYear", "BedroomCount", "Furnished", "Fireplace",
    "Terrace", "Garden", "Facades", "SwimmingPool", "bookmarkCount", "ViewCount",
]

DATE_COLUMNS = ["ListingCreateDate", "ListingExpirationDate", "ListingCloseDate"]

# Building condition labels (after title-casing) and their ordinal code. A
# literal 'nan' label would be title-cased to 'Nan' first and never match, so
# it has no entry; any unknown or missing label gives NULL.
CONDITION_CODES = {
    "To_Be_Done_Up": 2,
    "To_Renovate": 1,
    "Just_Renovated": 4,
    "As_New": 5,
    "Good": 3,
    "To_Restore": 0,
}

# Kitchen labels (after title-casing): 1 when a kitchen is installed, 0 when not.
KITCHEN_CODES = {
    "Installed": 1,
    "Not_Installed": 0,
    "Hyper_Equipped": 1,
    "Semi_Equipped": 1,
    "Usa_Installed": 1,
    "Usa_Hyper_Equipped": 1,
    "Usa_Semi_Equipped": 1,
    "Usa_Uninstalled": 0,
}

RESIDENTIAL_SALE = "residential_sale"

MUNICIPALITY_COLUMNS = ["cd_munty_refnis", "tx_munty_descr_nl", "tx_munty_descr_fr", "cd_dstr_refnis"]
