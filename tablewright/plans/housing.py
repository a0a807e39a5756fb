"""Property-sale cleaning: dates, address filling and splitting, flag recoding,
duplicate removal and column drops, plus audits and summaries built on them.

The cleaning steps are lazy ``DataFrame -> DataFrame`` functions that chain
with ``df.transform``; :func:`clean_rows` applies all seven in order and the
job writes the result once, as a new snapshot, instead of updating a table
in place seven times.

Each ``*_SQL`` constant states the same result for DuckDB over a table named
``property_sales``; the test-suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import calendar_date
from tablewright.functions.numbers import money
from tablewright.functions.text import split_chained, split_first, split_from_right
from tablewright.operators.peers import fill_from_peers, join_spread, peer_donors, peer_pairs
from tablewright.operators.relational import drop_columns, recode_values, sort_spread, value_counts
from tablewright.operators.sketches import approx_quantiles
from tablewright.operators.windows import dedupe_keep_first, median_from_counts, number_in_order
from tablewright.session import shared_dir

# Columns that identify one sale: rows equal in all five (NULL equal to NULL)
# record the same sale.
SALE_KEYS = ["ParcelID", "PropertyAddress", "SaleDate", "SalePrice", "LegalReference"]
# Raw columns the cleaned table no longer needs once they are split or converted.
RAW_COLUMNS = ["PropertyAddress", "SaleDate", "OwnerAddress"]
# Vacancy flag recoding: short forms to the long ones.
VACANCY_CODES = {"Y": "Yes", "N": "No"}


# --- the seven cleaning steps ---------------------------------------------------


def standardize_sale_date(h: DataFrame) -> DataFrame:
    """Add ``Sale_Date``, the calendar date of ``SaleDate``."""
    return h.withColumn("Sale_Date", calendar_date("SaleDate"))


def fill_addresses(h: DataFrame) -> DataFrame:
    """Fill NULL property addresses from the same parcel's smallest address."""
    return fill_from_peers(h, "ParcelID", "PropertyAddress")


def split_property_address(h: DataFrame, trim: bool = False) -> DataFrame:
    """Add ``Prop_Split_Address`` and ``Prop_Split_City``, cut at the first comma.

    The city keeps the space after the comma unless ``trim`` is set; without a
    comma the street is NULL and the city is the whole text.
    """
    street, city = split_first("PropertyAddress", trim=trim)
    return h.withColumns({"Prop_Split_Address": street, "Prop_Split_City": city})


def split_owner_address(h: DataFrame, trim: bool = False) -> DataFrame:
    """Add owner street, city and state, counted from the right of comma/dot parts."""
    state, city, street = split_from_right("OwnerAddress", 3, trim=trim)
    return h.withColumns({"Owner_Split_Address": street, "Owner_Split_City": city, "Owner_Split_State": state})


def normalize_vacancy(h: DataFrame) -> DataFrame:
    """Recode ``SoldAsVacant``: exactly ``'Y'`` to ``'Yes'`` and ``'N'`` to ``'No'``."""
    return recode_values(h, "SoldAsVacant", VACANCY_CODES)


def dedupe_sales(h: DataFrame) -> DataFrame:
    """Keep the smallest ``UniqueID`` of every group of identical sale records."""
    return dedupe_keep_first(h, SALE_KEYS, [F.col("UniqueID").asc()])


def drop_raw_columns(h: DataFrame) -> DataFrame:
    """Drop the raw address and timestamp columns."""
    return drop_columns(h, *RAW_COLUMNS)


def clean_rows(h: DataFrame) -> DataFrame:
    """All seven cleaning steps, each seeing the previous one's result.

    Duplicates are found after filling, so a copy that lacked its address
    before filling matches its twin; the raw columns go last because the
    duplicate test still needs them.
    """
    return (
        h.transform(standardize_sale_date)
        .transform(fill_addresses)
        .transform(split_property_address)
        .transform(split_owner_address)
        .transform(normalize_vacancy)
        .transform(dedupe_sales)
        .transform(drop_raw_columns)
    )


# --- previews and audits --------------------------------------------------------


def missing_addresses(h: DataFrame) -> DataFrame:
    """Sales without a property address, by parcel (NULL parcel first)."""
    return sort_spread(h.filter(F.col("PropertyAddress").isNull()), ["ParcelID"])


def address_candidates(h: DataFrame) -> DataFrame:
    """Each sale lacking an address paired with every other sale of its parcel."""
    pairs = peer_pairs(h, "ParcelID", "UniqueID", "PropertyAddress")
    return pairs.toDF("a_address", "a_parcel", "b_parcel", "b_address")


def owner_address_parts(h: DataFrame, trim: bool = False) -> DataFrame:
    """Alternative owner-address split by successive first commas (read-only)."""
    pin, city, state = split_chained("OwnerAddress", trim=trim)
    return h.select("UniqueID", "OwnerAddress", pin.alias("pin_point"), city.alias("city"), state.alias("state"))


def vacancy_counts(h: DataFrame) -> DataFrame:
    """How often each ``SoldAsVacant`` value occurs, rarest first."""
    return value_counts(h, "SoldAsVacant", "n")


def duplicate_sale_flags(h: DataFrame) -> DataFrame:
    """Position of each sale within its group of identical records (1 = kept)."""
    ids = h.select(*SALE_KEYS, "UniqueID")
    numbered = number_in_order(ids, SALE_KEYS, ["UniqueID"], "Row_Numb")
    return numbered.select("UniqueID", "ParcelID", "LegalReference", "Row_Numb")


def unfilled_addresses(h: DataFrame) -> DataFrame:
    """Sales whose address stays NULL after filling, with the reason."""
    missing = h.filter(F.col("PropertyAddress").isNull()).select("UniqueID", "ParcelID")
    no_parcel = missing.filter(F.col("ParcelID").isNull()).withColumn("reason", F.lit("no parcel"))
    donors = peer_donors(h, "ParcelID", "PropertyAddress", needed=True).select("ParcelID")
    without = join_spread(missing.filter(F.col("ParcelID").isNotNull()), donors, "ParcelID", "left_anti")
    no_donor = without.select("UniqueID", "ParcelID", F.lit("no donor").alias("reason"))
    return no_parcel.unionByName(no_donor)


def owner_split_disagreements(h: DataFrame) -> DataFrame:
    """Owner addresses where the right-aligned and chained splits disagree.

    Every part is trimmed before comparing; NULL equals NULL.
    """
    state_a, city_a, street_a = split_from_right("OwnerAddress", 3, trim=True)
    street_b, city_b, state_b = split_chained("OwnerAddress", trim=True)
    parts = h.filter(F.col("OwnerAddress").isNotNull()).select(
        "UniqueID",
        "OwnerAddress",
        street_a.alias("a_street"),
        city_a.alias("a_city"),
        state_a.alias("a_state"),
        street_b.alias("b_street"),
        city_b.alias("b_city"),
        state_b.alias("b_state"),
    )
    same = (
        F.col("a_street").eqNullSafe(F.col("b_street"))
        & F.col("a_city").eqNullSafe(F.col("b_city"))
        & F.col("a_state").eqNullSafe(F.col("b_state"))
    )
    return parts.filter(~same)


def parcel_sale_history(h: DataFrame) -> DataFrame:
    """Per parcel, its distinct sales numbered in time order with the previous sale."""
    parcels = h.filter(F.col("ParcelID").isNotNull())
    sales = dedupe_sales(parcels).select("UniqueID", "ParcelID", "SaleDate", "SalePrice")
    return number_in_order(
        sales,
        ["ParcelID"],
        ["SaleDate", "UniqueID"],
        "sale_number",
        {"previous_sale_date": "SaleDate", "previous_price": "SalePrice"},
    )


def parcel_resale_gain(h: DataFrame) -> DataFrame:
    """Each resale with the days since the parcel's previous sale and the price change.

    Built on :func:`parcel_sale_history`; a parcel's first sale has no
    previous one and is left out.  ``change_percent`` is NULL when the
    previous price is NULL or zero.
    """
    history = parcel_sale_history(h).filter(F.col("sale_number") > 1)
    change = F.col("SalePrice") - F.col("previous_price")
    return history.select(
        "UniqueID",
        "ParcelID",
        "sale_number",
        "SaleDate",
        "previous_sale_date",
        F.datediff(calendar_date("SaleDate"), calendar_date("previous_sale_date")).alias("days_held"),
        change.alias("price_change"),
        (F.try_divide(change, F.nullif(F.col("previous_price"), F.lit(0.0))) * 100).alias("change_percent"),
    )


def _city_year(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        F.trim("Prop_Split_City").alias("city"),
        F.year("Sale_Date").cast("int").alias("sale_year"),
        "SalePrice",
    )


def sales_by_city_year(cleaned: DataFrame) -> DataFrame:
    """Sales count, priced count, total and exact median price per city and year.

    Sales are counted once per (city, year, price), combining partial counts
    before the shuffle, and that much smaller table is checkpointed to the
    shared folder.  Counts and the exact decimal total follow from it by a
    second grouping; the median comes from running sums over its prices, so
    no task collects a city's prices, however large the city.
    """
    keys = ["city", "sale_year"]
    shared_dir(cleaned.sparkSession)
    counted = _city_year(cleaned).groupBy(*keys, "SalePrice").agg(F.count(F.lit(1)).alias("__n")).checkpoint()
    totals = counted.groupBy(*keys).agg(
        F.sum("__n").alias("sales"),
        F.sum(F.when(F.col("SalePrice").isNotNull(), F.col("__n")).otherwise(F.lit(0))).alias("priced"),
        F.sum(money("SalePrice") * F.col("__n")).cast("double").alias("total_price"),
    )
    medians = median_from_counts(counted.filter(F.col("SalePrice").isNotNull()), keys, "SalePrice", "__n", "median_price")
    # Grouping the union matches NULL cities the way the grouping above does.
    return (
        totals.unionByName(medians, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*[F.max(c).alias(c) for c in ("sales", "priced", "total_price", "median_price")])
    )


def land_use_price_summary(cleaned: DataFrame) -> DataFrame:
    """Per land use and sale year: sales, priced sales, and the exact medians of
    price and of price per acre (over sales with a price and acreage above 0).

    Sales are counted once per (land use, year, price, price per acre),
    combining partial counts before the shuffle, and that table is
    checkpointed to the shared folder, so the cleaning runs once.  Both
    medians come from running sums over counted values
    (:func:`median_from_counts`); no task collects a land use's prices.
    """
    keys = ["LandUse", "sale_year"]
    per_acre = F.when(F.col("Acreage") > 0, F.col("SalePrice") / F.col("Acreage"))
    rows = cleaned.select(
        "LandUse", F.year("Sale_Date").cast("int").alias("sale_year"), "SalePrice", per_acre.alias("price_per_acre")
    )
    shared_dir(cleaned.sparkSession)
    counted = rows.groupBy(*keys, "SalePrice", "price_per_acre").agg(F.count(F.lit(1)).alias("__n")).checkpoint()

    def value_counts_of(value: str) -> DataFrame:
        known = counted.filter(F.col(value).isNotNull())
        return known.groupBy(*keys, value).agg(F.sum("__n").alias("__n"))

    totals = counted.groupBy(*keys).agg(
        F.sum("__n").alias("sales"),
        F.sum(F.when(F.col("SalePrice").isNotNull(), F.col("__n")).otherwise(F.lit(0))).alias("priced"),
    )
    prices = median_from_counts(value_counts_of("SalePrice"), keys, "SalePrice", "__n", "median_price")
    acres = median_from_counts(
        value_counts_of("price_per_acre"), keys, "price_per_acre", "__n", "median_price_per_acre"
    )
    # Grouping the union matches NULL land uses the way the grouping above does.
    outputs = ("sales", "priced", "median_price", "median_price_per_acre")
    return (
        totals.unionByName(prices, allowMissingColumns=True)
        .unionByName(acres, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*[F.max(c).alias(c) for c in outputs])
    )


def approx_price_quantiles_by_city(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of sale price per city with the exact priced count.

    Rank error is at most ``1/accuracy`` of the city's priced sales.
    """
    rows = _city_year(cleaned)
    return approx_quantiles(rows, ["city"], "SalePrice", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], accuracy)


# --- reference SQL (DuckDB) -----------------------------------------------------

_FILLED_SQL = """
SELECT h.* REPLACE (COALESCE(h.PropertyAddress, d.a) AS PropertyAddress)
FROM property_sales h LEFT JOIN (
  SELECT ParcelID, MIN(PropertyAddress) AS a FROM property_sales
  WHERE ParcelID IS NOT NULL AND PropertyAddress IS NOT NULL GROUP BY ParcelID) d
ON h.ParcelID = d.ParcelID
"""

_PROP_SPLIT_SQL = (
    "CASE WHEN strpos(PropertyAddress, ',') > 0 "
    "THEN substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1) END AS Prop_Split_Address, "
    "CASE WHEN strpos(PropertyAddress, ',') > 0 "
    "THEN substr(PropertyAddress, strpos(PropertyAddress, ',') + 1) ELSE PropertyAddress END AS Prop_Split_City"
)


def _right_part_sql(k: int) -> str:
    parts = "string_split_regex(OwnerAddress, '[,.]')"
    return f"CASE WHEN OwnerAddress IS NOT NULL AND len({parts}) <= 4 THEN NULLIF({parts}[-{k}], '') END"


_OWNER_SPLIT_SQL = (
    f"{_right_part_sql(3)} AS Owner_Split_Address, {_right_part_sql(2)} AS Owner_Split_City, "
    f"{_right_part_sql(1)} AS Owner_Split_State"
)

_VACANCY_SQL = "CASE WHEN SoldAsVacant = 'Y' THEN 'Yes' WHEN SoldAsVacant = 'N' THEN 'No' ELSE SoldAsVacant END"

_ROW_NUMBER_SQL = (
    "ROW_NUMBER() OVER (PARTITION BY ParcelID, PropertyAddress, SaleDate, SalePrice, LegalReference "
    "ORDER BY UniqueID)"
)

STANDARDIZE_SALE_DATE_SQL = "SELECT *, CAST(SaleDate AS DATE) AS Sale_Date FROM property_sales"

MISSING_ADDRESSES_SQL = (
    "SELECT * FROM property_sales WHERE PropertyAddress IS NULL ORDER BY ParcelID ASC NULLS FIRST"
)

ADDRESS_CANDIDATES_SQL = """
SELECT a.PropertyAddress AS a_address, a.ParcelID AS a_parcel, b.ParcelID AS b_parcel,
       b.PropertyAddress AS b_address
FROM property_sales a JOIN property_sales b ON a.ParcelID = b.ParcelID AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL
"""

FILL_ADDRESSES_SQL = _FILLED_SQL

SPLIT_PROPERTY_ADDRESS_SQL = f"SELECT *, {_PROP_SPLIT_SQL} FROM property_sales"

SPLIT_OWNER_ADDRESS_SQL = f"SELECT *, {_OWNER_SPLIT_SQL} FROM property_sales"

_CHAINED_SQL = """
SELECT UniqueID, OwnerAddress,
  CASE WHEN strpos(OwnerAddress, ',') > 0 THEN substr(OwnerAddress, 1, strpos(OwnerAddress, ',') - 1) END AS pin_point,
  CASE WHEN strpos(rest, ',') > 0 THEN substr(rest, 1, strpos(rest, ',') - 1) END AS city,
  CASE WHEN strpos(rest, ',') > 0 THEN substr(rest, strpos(rest, ',') + 1) ELSE rest END AS state
FROM (SELECT *, CASE WHEN strpos(OwnerAddress, ',') > 0 THEN substr(OwnerAddress, strpos(OwnerAddress, ',') + 2)
                     WHEN OwnerAddress IS NOT NULL THEN '' END AS rest FROM property_sales)
"""

OWNER_ADDRESS_PARTS_SQL = _CHAINED_SQL

VACANCY_COUNTS_SQL = (
    "SELECT SoldAsVacant, COUNT(SoldAsVacant) AS n FROM property_sales GROUP BY SoldAsVacant ORDER BY n"
)

NORMALIZE_VACANCY_SQL = f"SELECT * REPLACE ({_VACANCY_SQL} AS SoldAsVacant) FROM property_sales"

DEDUPE_SALES_SQL = f"SELECT * EXCLUDE (rn) FROM (SELECT *, {_ROW_NUMBER_SQL} AS rn FROM property_sales) WHERE rn = 1"

DUPLICATE_SALE_FLAGS_SQL = (
    f"SELECT UniqueID, ParcelID, LegalReference, CAST({_ROW_NUMBER_SQL} AS INTEGER) AS Row_Numb FROM property_sales"
)

_CLEAN_SQL = f"""
SELECT * EXCLUDE (rn, PropertyAddress, SaleDate, OwnerAddress) FROM (
  SELECT * REPLACE ({_VACANCY_SQL} AS SoldAsVacant), CAST(SaleDate AS DATE) AS Sale_Date,
         {_PROP_SPLIT_SQL}, {_OWNER_SPLIT_SQL}, {_ROW_NUMBER_SQL} AS rn
  FROM ({_FILLED_SQL}))
WHERE rn = 1
"""

CLEAN_HOUSING_SQL = _CLEAN_SQL

UNFILLED_ADDRESSES_SQL = """
SELECT UniqueID, ParcelID, CASE WHEN ParcelID IS NULL THEN 'no parcel' ELSE 'no donor' END AS reason
FROM property_sales h WHERE PropertyAddress IS NULL AND (ParcelID IS NULL OR NOT EXISTS (
  SELECT 1 FROM property_sales d WHERE d.ParcelID = h.ParcelID AND d.PropertyAddress IS NOT NULL))
"""

OWNER_SPLIT_DISAGREEMENTS_SQL = f"""
WITH a AS (SELECT UniqueID, OwnerAddress, trim(Owner_Split_Address) AS a_street, trim(Owner_Split_City) AS a_city,
                  trim(Owner_Split_State) AS a_state FROM (SELECT *, {_OWNER_SPLIT_SQL} FROM property_sales)),
b AS (SELECT UniqueID, trim(pin_point) AS b_street, trim(city) AS b_city, trim(state) AS b_state
      FROM ({_CHAINED_SQL}))
SELECT a.UniqueID, a.OwnerAddress, a_street, a_city, a_state, b_street, b_city, b_state
FROM a JOIN b ON a.UniqueID = b.UniqueID
WHERE a.OwnerAddress IS NOT NULL AND (a_street IS DISTINCT FROM b_street OR a_city IS DISTINCT FROM b_city
      OR a_state IS DISTINCT FROM b_state)
"""

PARCEL_SALE_HISTORY_SQL = f"""
SELECT UniqueID, ParcelID, SaleDate, SalePrice,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS sale_number,
       LAG(SaleDate) OVER w AS previous_sale_date, LAG(SalePrice) OVER w AS previous_price
FROM ({DEDUPE_SALES_SQL}) WHERE ParcelID IS NOT NULL
WINDOW w AS (PARTITION BY ParcelID ORDER BY SaleDate, UniqueID)
"""

SALES_BY_CITY_YEAR_SQL = f"""
SELECT trim(Prop_Split_City) AS city, CAST(year(Sale_Date) AS INTEGER) AS sale_year,
       COUNT(*) AS sales, COUNT(SalePrice) AS priced,
       CAST(SUM(CAST(SalePrice AS DECIMAL(18,6))) AS DOUBLE) AS total_price,
       quantile_cont(SalePrice, 0.5) AS median_price
FROM ({_CLEAN_SQL}) GROUP BY 1, 2
"""

PARCEL_RESALE_GAIN_SQL = f"""
SELECT UniqueID, ParcelID, sale_number, SaleDate, previous_sale_date,
       CAST(date_diff('day', CAST(previous_sale_date AS DATE), CAST(SaleDate AS DATE)) AS INTEGER) AS days_held,
       SalePrice - previous_price AS price_change,
       (SalePrice - previous_price) / NULLIF(previous_price, 0) * 100 AS change_percent
FROM ({PARCEL_SALE_HISTORY_SQL}) WHERE sale_number > 1
"""

LAND_USE_PRICE_SUMMARY_SQL = f"""
SELECT LandUse, CAST(year(Sale_Date) AS INTEGER) AS sale_year, COUNT(*) AS sales, COUNT(SalePrice) AS priced,
       quantile_cont(SalePrice, 0.5) AS median_price,
       quantile_cont(CASE WHEN Acreage > 0 THEN SalePrice / Acreage END, 0.5) AS median_price_per_acre
FROM ({CLEAN_HOUSING_SQL}) GROUP BY 1, 2
"""
