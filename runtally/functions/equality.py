"""Exact comparison of values of any type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Normalize ``value`` into a grouping key that is equal only for equal values.

    Strings lose their collation, maps become sorted entry arrays, and variants become JSON. Spark's
    grouping already treats NaN as equal to NaN and -0.0 as equal to 0.0.
    """
    if isinstance(data_type, StringType):
        return value.cast("string")
    if isinstance(data_type, VariantType):
        return F.to_json(value)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(to_comparable(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, StructType):
        fields = [
            to_comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def fingerprint(value: Column, data_type: DataType) -> Column:
    """Compute a 64-bit hash of a value normalized by :func:`to_comparable`.

    Spark's built-in hash is not enough on its own, because it skips nulls and flattens nested arrays.
    """
    if isinstance(data_type, ArrayType):
        hash_inputs = [
            F.transform(
                value, lambda element: fingerprint(element, data_type.elementType)
            )
        ]
    elif isinstance(data_type, StructType):
        hash_inputs = [
            fingerprint(value[field.name], field.dataType) for field in data_type
        ]
    else:
        hash_inputs = [value]
    return F.xxhash64(value.isNull(), *hash_inputs)
