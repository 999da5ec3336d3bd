"""Declared schemas of the input tables and of the files the jobs exchange.

No reader infers a schema: every scan binds columns to these types.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


OBSERVATIONS = _schema(
    ("country_name", StringType()),
    ("country_code", StringType()),
    ("indicator_name", StringType()),
    ("indicator_code", StringType()),
    ("year", IntegerType()),
    ("value", DoubleType()),
    ("release_tag", StringType()),
    ("loaded_at", TimestampType()),
)

# Column order of the curated panel (one current row per economy, indicator, year).
PANEL = _schema(
    ("country_code", StringType()),
    ("country_name", StringType()),
    ("indicator_code", StringType()),
    ("indicator_name", StringType()),
    ("year", IntegerType()),
    ("value", DoubleType()),
    ("release_tag", StringType()),
    ("loaded_at", TimestampType()),
)

COUNTRIES = _schema(
    ("country_code", StringType()),
    ("short_name", StringType()),
    ("table_name", StringType()),
    ("long_name", StringType()),
    ("region", StringType()),
    ("income_group", StringType()),
    ("is_aggregate", BooleanType()),
    ("special_notes", StringType()),
)

INDICATOR_CATALOG = _schema(
    ("indicator_code", StringType()),
    ("indicator_name", StringType()),
    ("topic", StringType()),
    ("unit_kind", StringType()),
    ("periodicity", StringType()),
    ("long_definition", StringType()),
)

AREAS = _schema(
    ("area_code", StringType()),
    ("area_name", StringType()),
    ("country_code", StringType()),
    ("admin_level", StringType()),
    ("area_km2", DoubleType()),
)

ARTICLES = _schema(
    ("article_id", LongType()),
    ("outlet", StringType()),
    ("title", StringType()),
    ("body", StringType()),
    ("lang", StringType()),
    ("published_at", TimestampType()),
)

PROFILES = _schema(
    ("person_id", LongType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("num_friends", IntegerType()),
)

TABLES = {
    "observations": OBSERVATIONS,
    "countries": COUNTRIES,
    "indicator_catalog": INDICATOR_CATALOG,
    "areas": AREAS,
    "articles": ARTICLES,
    "profiles": PROFILES,
}

# JSON indicator extract: one record per observation, with the established field names.
SERIES_EXTRACT = _schema(
    ("CountryCode", StringType()),
    ("Country", StringType()),
    ("Year", LongType()),
    ("Value", DoubleType()),
)

# Headerless ';' trend rows: value;year;country_code;country.
TREND_ROWS = _schema(
    ("value", DoubleType()),
    ("year", IntegerType()),
    ("country_code", StringType()),
    ("country", StringType()),
)

# Headerless ',' friend records: person_id,name,age,num_friends.
FRIEND_RECORDS = _schema(
    ("person_id", LongType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("num_friends", IntegerType()),
)

# ';' tier report with a header; bound by position whatever the header says.
TIER_REPORT = _schema(
    ("country_code", StringType()),
    ("country_name", StringType()),
    ("measure", DoubleType()),
    ("cluster", IntegerType()),
)
