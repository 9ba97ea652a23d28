"""Schema inference and evolution for tables loaded from JSON objects."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    map_keys,
    schema_of_variant,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lakeworks.functions.json_text import object_fields, explode_non_null
from lakeworks.operators.batches import cached
from lakeworks.tables.versioned import Version, VersionedTable

# A double represents every integer up to this magnitude exactly; larger ones may lose precision.
_MAX_SAFE_INTEGER = 2**53
# Column metadata key that stores the original JSON field name.
_JSON_FIELD = "json_field"


def append_json(
    table: VersionedTable, lines_df: DataFrame, batch_id: str | None = None
) -> Version:
    """Append each ``line`` that is a JSON object, with its ``source_file``, adding a column for every new field.

    The schema is inferred before writing, so no values are lost from the file that introduces a field.
    """
    with cached(
        lines_df.select(
            "*", explode_non_null(object_fields(col("line"))).alias("fields")
        )
    ) as objects_df:
        schema = _evolve_schema(table, objects_df)
        return table.append(objects_df.select(*map(_column_value, schema)), batch_id)


def infer_field_types(objects_df: DataFrame) -> dict[str, DataType]:
    """Infer the type of each field with a non-null value, most frequent first. Nested values are typed as strings."""
    # VARIANT preserves JSON types, so it distinguishes the number 7 from the string "7". One sample per schema is
    # enough to infer the types. Objects with duplicate keys cannot be parsed as VARIANT and are grouped by raw line.
    variant = try_parse_json("line")
    schema_groups = objects_df.groupBy(
        coalesce(schema_of_variant(variant), "line").alias("shape")
    )
    samples_df = schema_groups.agg(
        first("line").alias("line"), count("*").alias("uses")
    ).withColumns(
        {
            "fields": object_fields(col("line")),
            "typed": variant.cast("map<string,variant>"),
        }
    )
    value = col("fields")[col("key")]
    inferred_type = (
        when(schema_of_variant(col("typed")[col("key")]) == "STRING", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike("^-?[0-9]+[.eE]"), "double")
        .when(value.try_cast("long").isNotNull(), "long")
        .otherwise("string")
    )
    entries_df = samples_df.withColumn(
        "key", explode(array_distinct(map_keys("fields")))
    ).filter(value.isNotNull())
    field_stats_df = entries_df.groupBy("key").agg(
        collect_set(inferred_type), F.sum("uses").alias("uses")
    )
    field_stats = field_stats_df.orderBy(desc("uses"), "key").collect()
    return {
        name: _common_type(*map(DataType.fromDDL, type_names))
        for name, type_names, _ in field_stats
    }


def _common_type(*types: DataType) -> DataType:
    if len(set(types)) == 1:
        return types[0]
    return DoubleType() if set(types) == {LongType(), DoubleType()} else StringType()


def _evolve_schema(table: VersionedTable, objects_df: DataFrame) -> StructType:
    """Evolve the table's schema to fit the incoming JSON fields, and return the new schema.

    Adding fields is a metadata-only change. Data is rewritten only if a column's type must be widened, such as when
    an integer field receives its first fractional value.
    """
    latest_version = table.latest()
    inferred_types = infer_field_types(objects_df)
    current_schema = (
        latest_version.schema
        if latest_version
        else StructType([StructField("source_file", StringType())])
    )
    known_fields = {
        column.metadata[_JSON_FIELD]: column
        for column in current_schema
        if _JSON_FIELD in column.metadata
    }
    types = {
        name: _common_type(
            dtype, known_fields[name].dataType if name in known_fields else dtype
        )
        for name, dtype in inferred_types.items()
    }

    # Fall back to string for fields with integers that would lose precision as doubles.
    double_fields = [name for name in types if types[name] == DoubleType()]
    lossy_fields = _find_unsafe_integer_columns(
        objects_df,
        {name: col("fields")[name].try_cast("long") for name in double_fields},
    )
    if long_fields := [
        name
        for name in double_fields
        if name in known_fields and known_fields[name].dataType == LongType()
    ]:
        lossy_fields += _find_unsafe_integer_columns(
            table.read(), {name: col(known_fields[name].name) for name in long_fields}
        )
    types |= dict.fromkeys(lossy_fields, StringType())

    widened_schema = StructType(
        [
            _with_type(column, types.get(column.metadata.get(_JSON_FIELD)))
            for column in current_schema
        ]
    )
    new_columns = StructType()
    used_names = {name.lower() for name in current_schema.names}
    for name in (name for name in types if name not in known_fields):
        new_columns.add(
            _make_unique_column_name(name, used_names),
            types[name],
            metadata={_JSON_FIELD: name},
        )
    if widened_schema != current_schema:
        table.overwrite(
            table.read().select(
                *(_cast_to_field(col(column.name), column) for column in widened_schema)
            ),
            "WIDEN COLUMNS",
        )
    if latest_version and new_columns.fields:
        table.add_columns(new_columns)
    return StructType(widened_schema.fields + new_columns.fields)


def _find_unsafe_integer_columns(
    df: DataFrame, columns: dict[str, Column]
) -> list[str]:
    """Return the names of the integer columns with values outside a double's safe integer range."""
    checks = [
        bool_or(~column.between(-_MAX_SAFE_INTEGER, _MAX_SAFE_INTEGER))
        for column in columns.values()
    ]
    return (
        [name for name, is_unsafe in zip(columns, df.agg(*checks).first()) if is_unsafe]
        if columns
        else []
    )


def _with_type(column: StructField, data_type: DataType | None) -> StructField:
    return StructField(
        column.name, data_type or column.dataType, metadata=column.metadata
    )


def _make_unique_column_name(json_field: str, used_names: set[str]) -> str:
    """Sanitize a JSON field name into a unique column name. Unlike JSON keys, column names are case-insensitive."""
    name = re.sub(r"[^0-9A-Za-z_]", "_", json_field) or "_"
    while name.lower() in used_names:
        name += "_"
    used_names.add(name.lower())
    return name


def _column_value(column: StructField) -> Column:
    json_field = column.metadata.get(_JSON_FIELD)
    return _cast_to_field(
        col(column.name) if json_field is None else col("fields")[json_field], column
    )


def _cast_to_field(value: Column, column: StructField) -> Column:
    return value.try_cast(column.dataType).alias(column.name, metadata=column.metadata)
