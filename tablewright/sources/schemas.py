"""Declared schemas of the four raw tables.

Column names keep the source's spelling.  Counts that the exports store as
text stay text here; jobs read them as numbers where they need to.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEATH_PANEL = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("total_cases", T.DoubleType()),
        T.StructField("new_cases", T.DoubleType()),
        T.StructField("total_deaths", T.StringType()),
        T.StructField("new_deaths", T.StringType()),
    ]
)

VACCINATION_PANEL = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("new_tests", T.StringType()),
        T.StructField("total_tests", T.StringType()),
        T.StructField("new_vaccinations", T.StringType()),
        T.StructField("male_smokers", T.StringType()),
        T.StructField("female_smokers", T.StringType()),
    ]
)

PROPERTY_SALES = T.StructType(
    [
        T.StructField("UniqueID", T.LongType()),
        T.StructField("ParcelID", T.StringType()),
        T.StructField("LandUse", T.StringType()),
        T.StructField("PropertyAddress", T.StringType()),
        T.StructField("SaleDate", T.TimestampNTZType()),
        T.StructField("SalePrice", T.DoubleType()),
        T.StructField("LegalReference", T.StringType()),
        T.StructField("SoldAsVacant", T.StringType()),
        T.StructField("OwnerAddress", T.StringType()),
        T.StructField("Acreage", T.DoubleType()),
        T.StructField("TaxDistrict", T.StringType()),
        T.StructField("TotalValue", T.DoubleType()),
        T.StructField("YearBuilt", T.IntegerType()),
        T.StructField("Bedrooms", T.IntegerType()),
    ]
)

RETAIL_LINES = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
    ]
)

SCHEMAS = {
    "death_panel": DEATH_PANEL,
    "vaccination_panel": VACCINATION_PANEL,
    "property_sales": PROPERTY_SALES,
    "retail_lines": RETAIL_LINES,
}
