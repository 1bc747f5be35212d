"""Column lists and schemas of the inspection tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw flat inspection record, in file order. Every cell is text except line_no.
RAW_COLUMNS = [
    "src_file",
    "line_no",
    "station_name",
    "station_code",
    "employee_id",
    "vehicle_id",
    "inspection_date",
    "inspection_type",
    "verdict",
    "make",
    "model",
    "first_reg_year",
    "category",
    "body_type",
    "faults",
]

# Cleaning appends the combined make|model key.
CLEANED_COLUMNS = RAW_COLUMNS + ["make_model"]

# Text cells of a cleaned row that may hold a missing-value token. The
# delivered file name and the line number are never missing.
CLEANED_TEXT_COLUMNS = [c for c in CLEANED_COLUMNS if c not in ("src_file", "line_no")]

RAW_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "line_no" else T.StringType(), True)
        for c in RAW_COLUMNS
    ]
)

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "line_no" else T.StringType(), True)
        for c in CLEANED_COLUMNS
    ]
)

# Vehicle attributes carried by the vehicle dimension.
VEHICLE_ATTRIBUTES = ["make", "model", "first_reg_year", "category", "body_type"]

# The seven keyed tables of the normalised model, in build order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "vehicles": T.StructType(
        [
            T.StructField("vehicle_id", T.LongType()),
            T.StructField("make", T.StringType()),
            T.StructField("model", T.StringType()),
            T.StructField("first_reg_year", T.IntegerType()),
            T.StructField("category", T.StringType()),
            T.StructField("body_type", T.StringType()),
        ]
    ),
    "stations": T.StructType(
        [
            T.StructField("station_id", T.LongType()),
            T.StructField("station_name", T.StringType()),
            T.StructField("station_code", T.StringType()),
        ]
    ),
    "employees": T.StructType([T.StructField("employee_id", T.LongType())]),
    "station_employees": T.StructType(
        [
            T.StructField("station_employee_id", T.LongType()),
            T.StructField("employee_id", T.LongType()),
            T.StructField("station_id", T.LongType()),
        ]
    ),
    "inspections": T.StructType(
        [
            T.StructField("inspection_id", T.LongType()),
            T.StructField("station_employee_id", T.LongType()),
            T.StructField("vehicle_id", T.LongType()),
            T.StructField("verdict", T.StringType()),
            T.StructField("inspection_date", T.StringType()),
            T.StructField("inspection_type", T.StringType()),
        ]
    ),
    "faults": T.StructType(
        [
            T.StructField("fault_id", T.LongType()),
            T.StructField("fault_code", T.StringType()),
        ]
    ),
    "inspection_faults": T.StructType(
        [
            T.StructField("inspection_fault_id", T.LongType()),
            T.StructField("fault_id", T.LongType()),
            T.StructField("inspection_id", T.LongType()),
        ]
    ),
}

TABLE_NAMES = list(TABLE_SCHEMAS)
