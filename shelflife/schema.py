"""Column names and schemas of the food-waste tables in their three forms.

raw        one row per discarded item as delivered, dates still strings (14 columns)
declared   the twelve typed fields the cleaning job is written against
processed  the cleaned, published layout with the derived days-until-expiry column
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = "id"
DATE_COLLECTED = "date_collected"
LABEL_DATE = "label_date"
RETAILER_TYPE = "retailer_type"
RETAILER_DETAIL = "retailer_detail"
FOOD_TYPE = "food_type"
FOOD_DETAIL = "food_detail"
LABEL_TYPE = "label_type"
LABEL_LANGUAGE = "label_language"
DOLLAR_VALUE = "approximate_dollar_value"
IMAGE_ID = "image_id"
LAT = "collection_lat"
LONG = "collection_long"
LABEL_EXPLANATION = "label_explanation"
# The published column name keeps its historical spelling so existing
# dashboards and tables keep working.
DAYS_TO_EXPIRY = "no_days_untill_expire"

DATE_COLUMNS = (DATE_COLLECTED, LABEL_DATE)

# Columns the cleaning job does not carry into the processed table.
UNUSED_COLUMNS = (IMAGE_ID, ID, LABEL_EXPLANATION)

# Columns whose text the cleaning job title-cases.
TITLE_CASED_COLUMNS = (RETAILER_TYPE, FOOD_TYPE, FOOD_DETAIL)

# The seven categorical columns the raw-data profile covers.
CATEGORICAL_COLUMNS = (
    RETAILER_TYPE,
    RETAILER_DETAIL,
    FOOD_TYPE,
    FOOD_DETAIL,
    LABEL_TYPE,
    LABEL_LANGUAGE,
    LABEL_EXPLANATION,
)

# The four food types a labelled item can carry after title-casing.
FOOD_TYPE_LABELS = ("Perishable", "Ready-to-eat", "Packaged", "Shelf Stable")

RAW_SCHEMA = T.StructType(
    [
        T.StructField(ID, T.LongType()),
        T.StructField(DATE_COLLECTED, T.StringType()),
        T.StructField(RETAILER_TYPE, T.StringType()),
        T.StructField(RETAILER_DETAIL, T.StringType()),
        T.StructField(FOOD_TYPE, T.StringType()),
        T.StructField(FOOD_DETAIL, T.StringType()),
        T.StructField(LABEL_TYPE, T.StringType()),
        T.StructField(LABEL_LANGUAGE, T.StringType()),
        T.StructField(LABEL_DATE, T.StringType()),
        T.StructField(DOLLAR_VALUE, T.DoubleType()),
        T.StructField(IMAGE_ID, T.StringType()),
        T.StructField(LAT, T.DoubleType()),
        T.StructField(LONG, T.DoubleType()),
        T.StructField(LABEL_EXPLANATION, T.StringType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

DECLARED_SCHEMA = T.StructType(
    [
        T.StructField(DATE_COLLECTED, T.DateType()),
        T.StructField(RETAILER_TYPE, T.StringType()),
        T.StructField(RETAILER_DETAIL, T.StringType()),
        T.StructField(FOOD_TYPE, T.StringType()),
        T.StructField(FOOD_DETAIL, T.StringType()),
        T.StructField(LABEL_TYPE, T.StringType()),
        T.StructField(LABEL_LANGUAGE, T.StringType()),
        T.StructField(LABEL_DATE, T.DateType()),
        T.StructField(DOLLAR_VALUE, T.DoubleType()),
        T.StructField(LAT, T.DoubleType()),
        T.StructField(LONG, T.DoubleType()),
        T.StructField(LABEL_EXPLANATION, T.StringType()),
    ]
)

PROCESSED_SCHEMA = T.StructType(
    [f for f in DECLARED_SCHEMA.fields if f.name != LABEL_EXPLANATION]
    + [T.StructField(DAYS_TO_EXPIRY, T.IntegerType())]
)
PROCESSED_COLUMNS = tuple(f.name for f in PROCESSED_SCHEMA.fields)

# Numeric raw columns; delivered text in them that is not a number becomes NULL.
NUMERIC_RAW_COLUMNS = {
    f.name: f.dataType for f in RAW_SCHEMA.fields if not isinstance(f.dataType, T.StringType)
}
