"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a table does not match its expected schema."""


def build_struct_type(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields from keyword arguments."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PARAM_VALUE = build_struct_type(
    string_value=StringType(), int_value=LongType(), double_value=DoubleType()
)

EVENTS = build_struct_type(
    shard_date=DateType(),
    event_date=StringType(),
    event_timestamp=LongType(),
    event_name=StringType(),
    user_pseudo_id=StringType(),
    platform=StringType(),
    event_params=ArrayType(build_struct_type(key=StringType(), value=PARAM_VALUE)),
    loaded_at=TimestampNTZType(),
)

# Events with the ID of their source export line, if any.
DELIVERED_EVENTS = StructType([*EVENTS, StructField("line_id", LongType())])

EXPORT_LINES = build_struct_type(
    line_id=LongType(), table_name=StringType(), payload=StringType()
)

QUARANTINE = build_struct_type(
    line_id=LongType(),
    table_name=StringType(),
    reason=StringType(),
    payload=StringType(),
)

CONTENT_RULES = build_struct_type(
    rule_id=LongType(), rule_set=StringType(), needle=StringType(), label=StringType()
)

STORE_STYLES = build_struct_type(store=StringType(), colour=StringType())

REPORT_REQUESTS = build_struct_type(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    start_date=DateType(),
    end_date=DateType(),
)


def describe_schema_mismatches(actual: StructType, expected: StructType) -> str:
    """Describe each expected column that is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            mismatches.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            mismatches.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return "; ".join(mismatches)
