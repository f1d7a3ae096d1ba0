"""Declared schemas of the airline and lake tables.

Readers take these instead of inferring types, so that codes such as
``007`` keep their leading zeros and a stray ``NA`` cannot turn a numeric
column into text.
"""

from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FLIGHTS = _schema(("flight_number", StringType()), ("origin", StringType()),
                  ("destination", StringType()), ("date", DateType()),
                  ("capacity", IntegerType()))

PASSENGERS = _schema(("passenger_id", LongType()), ("flight_number", StringType()),
                     ("name", StringType()), ("nationality", StringType()),
                     ("fare", IntegerType()), ("booked_at", TimestampNTZType()))

FLIGHT_DELAYS = _schema(("flight_number", StringType()), ("origin", StringType()),
                        ("destination", StringType()), ("delay_minutes", IntegerType()))

FEEDBACK = _schema(("feedback_id", LongType()), ("flight_number", StringType()),
                   ("customer_id", StringType()), ("rating", IntegerType()),
                   ("submitted_at", TimestampNTZType()), ("comment", StringType()))

DEPARTURES = _schema(("departure_id", LongType()), ("flight_number", StringType()),
                     ("origin", StringType()), ("destination", StringType()),
                     ("scheduled_departure", TimestampNTZType()), ("price", DoubleType()),
                     ("distance_km", DoubleType()))

LANDING_FILES = _schema(("object_key", StringType()), ("modified_at", TimestampNTZType()),
                        ("content", StringType()))

INPUT_MANIFEST = _schema(("run_id", LongType()), ("run_date", DateType()),
                         ("object_key", StringType()))

PRODUCTS = _schema(("product_id", StringType()), ("category", StringType()),
                   ("name", StringType()), ("price", DecimalType(10, 2)),
                   ("stock", IntegerType()), ("tags", ArrayType(StringType())),
                   ("updated_at", TimestampNTZType()))

PRODUCT_CHANGES = _schema(("change_id", LongType()), ("batch_id", LongType()),
                          ("action", StringType()), ("product_id", StringType()),
                          ("category", StringType()), ("name", StringType()),
                          ("price", DecimalType(10, 2)), ("stock", IntegerType()),
                          ("tags", ArrayType(StringType())), ("color", StringType()),
                          ("changed_at", TimestampNTZType()))

COLUMN_SNAPSHOTS = _schema(("database_name", StringType()), ("table_name", StringType()),
                           ("column_name", StringType()), ("data_type", StringType()),
                           ("ordinal", IntegerType()), ("side", StringType()),
                           ("captured_at", TimestampNTZType()))

# Landed CSV layouts: the columns each kind of landed file carries.
LANDED_PASSENGERS = _schema(("passenger_id", LongType()), ("flight_number", StringType()),
                            ("name", StringType()), ("nationality", StringType()),
                            ("fare", IntegerType()))

LANDED_FEEDBACK = _schema(("feedback_id", LongType()), ("flight_number", StringType()),
                          ("customer_id", StringType()), ("rating", IntegerType()))

LANDED_FLIGHTS = FLIGHTS

# Items of a landed products JSON array.
LANDED_PRODUCTS = _schema(("product_id", StringType()), ("category", StringType()),
                          ("name", StringType()), ("price", DoubleType()),
                          ("tags", ArrayType(StringType())))

# Result shapes of the airline jobs.
OCCUPANCY = _schema(*[(f.name, f.dataType) for f in FLIGHTS.fields],
                    ("passenger_count", LongType()), ("occupancy_rate", DoubleType()))

DELAY_RATING_SUMMARY = _schema(*[(f.name, f.dataType) for f in FLIGHT_DELAYS.fields],
                               ("average_delay", DoubleType()), ("average_rating", DoubleType()))

STAMPED_SUMMARY = _schema(*[(f.name, f.dataType) for f in DELAY_RATING_SUMMARY.fields],
                          ("date_insert", TimestampNTZType()))

TABLES = {
    "flights": FLIGHTS,
    "passengers": PASSENGERS,
    "flight_delays": FLIGHT_DELAYS,
    "feedback": FEEDBACK,
    "departures": DEPARTURES,
    "landing_files": LANDING_FILES,
    "input_manifest": INPUT_MANIFEST,
    "products": PRODUCTS,
    "product_changes": PRODUCT_CHANGES,
    "column_snapshots": COLUMN_SNAPSHOTS,
}
