"""Table schemas and up-front column checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The compact event log as delivered to every job.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_seq", T.LongType(), False),
        T.StructField("event_time", T.StringType(), False),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("product_id", T.LongType(), False),
        T.StructField("category_id", T.LongType(), False),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("user_session", T.StringType(), True),
    ]
)

# The nine fields of a delivered CSV line, in file order.
CSV_FIELDS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

# The cleaned log every analysis starts from.
CLEAN_EVENT_COLUMNS = [
    "event_seq",
    "event_time",
    "date",
    "hour",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

# Event types that count as a conversion (a cart or a purchase).
CONVERSION_TYPES = ("cart", "purchase")


def require_columns(df: DataFrame, required: dict[str, str], what: str = "input") -> None:
    """Fail fast when a column is missing or has an unexpected type.

    ``required`` maps column names to Spark simple type names such as
    ``bigint`` or ``string``.  Integer columns may be narrower than asked for
    (a compacted ``int`` column satisfies ``bigint``).
    """
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    widen = {"bigint": {"bigint", "int", "smallint", "tinyint"}, "double": {"double", "float"}}
    problems = []
    for name, kind in required.items():
        if name not in have:
            problems.append(f"missing column {name!r}")
        elif have[name] != kind and have[name] not in widen.get(kind, set()):
            problems.append(f"column {name!r} is {have[name]}, expected {kind}")
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))


RAW_EVENT_TYPES = {
    "event_seq": "bigint",
    "event_time": "string",
    "event_type": "string",
    "product_id": "bigint",
    "category_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "user_id": "bigint",
    "user_session": "string",
}
