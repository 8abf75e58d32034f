"""The sale and summary schemas, and their variants for each pipeline stage."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maximum length, in characters, of the fact table's region column.
MAX_REGION_LENGTH = 20


def with_fields(schema: StructType, **field_types: DataType) -> StructType:
    """Copy a schema, overriding the types of the given fields and appending any that are new."""
    merged = {field.name: field.dataType for field in schema} | field_types
    return StructType(
        [StructField(name, data_type) for name, data_type in merged.items()]
    )


SALE_SCHEMA = StructType(
    [
        StructField("sale_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("sale_date", DateType()),
        StructField("sale_amount", DoubleType()),
        StructField("region", StringType()),
    ]
)
DELIVERED_SALE_SCHEMA = with_fields(SALE_SCHEMA, run_date=DateType())
QUARANTINED_SALE_SCHEMA = with_fields(DELIVERED_SALE_SCHEMA, violations=StringType())
CLEAN_SALE_SCHEMA = with_fields(SALE_SCHEMA, sale_date=StringType())
HANDOVER_SALE_SCHEMA = with_fields(CLEAN_SALE_SCHEMA, run_date=DateType())
TEXT_SALE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in SALE_SCHEMA.names]
)
QUARANTINED_TEXT_SCHEMA = with_fields(TEXT_SALE_SCHEMA, violations=StringType())

SUMMARY_SCHEMA = StructType(
    [
        StructField("region", StringType()),
        StructField("product_id", LongType()),
        StructField("total_quantity", LongType()),
        StructField("total_amount", DoubleType()),
        StructField("average_sale_amount", DoubleType()),
        StructField("aggregation_date", TimestampNTZType()),
    ]
)

SALE_KEY = ("sale_id",)
SALE_VALUE_COLUMNS = (
    "customer_id",
    "product_id",
    "quantity",
    "sale_date",
    "sale_amount",
    "region",
)
GROUP_KEY = ("region", "product_id")
SNAPSHOT_KEY = (*GROUP_KEY, "aggregation_date")
METRIC_COLUMNS = ("total_quantity", "total_amount", "average_sale_amount")
