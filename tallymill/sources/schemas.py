"""Schema definitions for the standard tables and their source files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def build_double_schema(names: Iterable[str]) -> StructType:
    """Build a schema with a double column for each name."""
    return columns(**dict.fromkeys(names, DOUBLE))


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of ``schemas`` in order."""
    return StructType([field for schema in schemas for field in schema])


ORDER_DELIMITER = ";"

# The fields of an order file, in file order.
ORDER_FILE_SCHEMA = columns(
    ordernumber=BIGINT,
    quantityordered=INT,
    priceeach=DOUBLE,
    orderlinenumber=INT,
    sales=DOUBLE,
    orderdate=STRING,
    status=STRING,
    qtr_id=INT,
    month_id=INT,
    year_id=INT,
    productline=STRING,
    msrp=INT,
    productcode=STRING,
    customername=STRING,
    phone=STRING,
    addressline1=STRING,
    addressline2=STRING,
    city=STRING,
    state=STRING,
    postalcode=STRING,
    country=STRING,
    territory=STRING,
    contactlastname=STRING,
    contactfirstname=STRING,
    dealsize=STRING,
)

# Feature columns and file schemas for 2D and 3D points.
FEATURES_2D = ("a", "b")
FEATURES_3D = ("a", "b", "c")
LABELLED_POINT_FILE_SCHEMA = concat_schemas(
    build_double_schema(FEATURES_2D), columns(label=STRING)
)
POINT_3D_FILE_SCHEMA = build_double_schema(FEATURES_3D)

LINE_KEY_SCHEMA = columns(path=STRING, line_no=INT)
LINES_SCHEMA = concat_schemas(LINE_KEY_SCHEMA, columns(line=STRING))

TABLE_SCHEMAS = {
    "order_lines": concat_schemas(ORDER_FILE_SCHEMA, columns(chunk=INT)),
    "csv_lines": LINES_SCHEMA,
    "text_lines": LINES_SCHEMA,
    "documents": columns(doc_id=BIGINT, text=STRING),
    "weather_days": columns(
        station_id=BIGINT,
        date=DATE,
        temperaturemin=DOUBLE,
        temperaturemax=DOUBLE,
        precipitation=DOUBLE,
        avgwindspeed=DOUBLE,
        chunk=INT,
    ),
    "revenue_main": columns(shop_id=BIGINT, year=INT, euros=INT),
    "revenue_extra": columns(shop_id=BIGINT, source=STRING, year=INT, euros=INT),
    "xy_samples": columns(sample_id=BIGINT, x=DOUBLE, label=DOUBLE),
    "x_inputs": columns(input_id=BIGINT, x=DOUBLE),
    "points_2d": concat_schemas(columns(point_id=BIGINT), LABELLED_POINT_FILE_SCHEMA),
    "points_3d": concat_schemas(columns(point_id=BIGINT), POINT_3D_FILE_SCHEMA),
    "number_ranges": columns(range_id=BIGINT, first_n=INT, last_n=INT),
    "comparison_tuples": columns(
        case_id=BIGINT, side=STRING, v1=DOUBLE, v2=DOUBLE, v3=DOUBLE
    ),
}
