"""Schema inference for arbitrarily nested JSON documents, without sampling."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tillcast.functions.json_text import json_elements, json_members
from tillcast.operators.columns import (
    union_all,
    with_column_no_pushdown,
    with_parsed_json,
)
from tillcast.scratch import materialize

_LEVELS_PER_PLAN = 6


def widest_type(data_type: Column) -> Column:
    """Aggregate type names to their narrowest common supertype, widening mixed types to ``double`` or ``string``."""
    return (
        F.when(F.every(data_type == "bigint"), "bigint")
        .when(F.every(data_type.isin("bigint", "double")), "double")
        .when(F.every(data_type == "boolean"), "boolean")
        .otherwise("string")
    )


def _one_document_per_shape(
    documents: DataFrame, body_col: str, date_col: str
) -> DataFrame:
    """Deduplicate documents by schema. Those with the same schema share paths and types, so only one is traversed."""
    with_schema = with_column_no_pushdown(
        with_parsed_json(documents, "value", F.col(body_col)),
        "shape",
        F.schema_of_variant("value"),
    )
    # A mixed-type array is reported as VARIANT, which hides its element types, so deduplicate those documents by body.
    dedup_key = F.when(F.col("shape").contains("VARIANT"), F.col(body_col)).otherwise(
        F.col("shape")
    )
    return (
        with_schema.filter(F.col("shape").startswith("OBJECT"))
        .groupBy(F.sha2(dedup_key, 256).alias("shape_id"))
        .agg(
            F.any_value(body_col).alias("body"),
            F.count("*").alias("n_documents"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
    )


def _explode_children(nodes: DataFrame) -> DataFrame:
    """Explode object members and array elements into rows. A null in ``steps`` denotes an array element."""
    value = F.col("value")
    elements = F.transform(
        json_elements(value),
        lambda item: F.struct(
            F.lit(None).cast("string").alias("key"), item.alias("value")
        ),
    )
    exploded = nodes.withColumn(
        "child", F.explode(F.coalesce(F.map_entries(json_members(value)), elements))
    )
    path_segment = F.coalesce(F.concat(F.lit("."), "child.key"), F.lit("[]"))
    return exploded.withColumns(
        {
            "steps": F.concat("steps", F.array("child.key")),
            "path": F.concat("path", path_segment),
            "value": F.col("child.value"),
        }
    ).drop("child")


def infer_scalar_paths(documents: DataFrame, body_col: str, date_col: str) -> DataFrame:
    """Return one row per ``field_path`` that holds a number, string or boolean in any JSON object body.

    Each row has the path's ``steps`` and ``data_type``, plus ``n_documents``, ``first_date`` and ``last_date``
    for the documents that contain it.
    """
    representatives = materialize(
        _one_document_per_shape(documents, body_col, date_col), "shapes"
    )
    root_columns = {
        "steps": F.array().cast("array<string>"),
        "path": F.lit(""),
        "value": F.parse_json("body"),
    }
    nodes = representatives.withColumns(root_columns).drop("body")
    variant_type = F.schema_of_variant("value")
    is_container = variant_type.startswith("OBJECT") | variant_type.startswith("ARRAY")
    leaves_by_level = []
    while not leaves_by_level or not nodes.isEmpty():
        nodes = _explode_children(nodes)
        if len(leaves_by_level) % _LEVELS_PER_PLAN == _LEVELS_PER_PLAN - 1:
            nodes = materialize(nodes, "nodes")
        leaves_by_level.append(nodes.filter(~is_container & (variant_type != "VOID")))
        nodes = nodes.filter(is_container)

    value_type = F.when(
        variant_type.isin("BIGINT", "STRING", "BOOLEAN"), F.lower(variant_type)
    ).otherwise("double")
    paths_per_shape = (
        union_all(*leaves_by_level)
        .groupBy(
            "shape_id",
            "n_documents",
            "first_date",
            "last_date",
            F.substr("path", F.lit(2)).alias("field_path"),
        )
        .agg(widest_type(value_type).alias("data_type"), F.min("steps").alias("steps"))
    )
    return paths_per_shape.groupBy("field_path").agg(
        widest_type(F.col("data_type")).alias("data_type"),
        F.sum("n_documents").alias("n_documents"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("steps").alias("steps"),
    )


def build_nested_schema(
    leaves: Iterable[tuple[Sequence[str | None], StructField]],
) -> StructType:
    """Build a nested schema from ``(steps, field)`` pairs, preserving their order.

    A path with conflicting types, such as both a number and an object, falls back to string. If keys differ
    only in case, the first is kept, because column names in Spark tables are case-insensitive.
    """
    leaves_by_key = {}
    for steps, field in leaves:
        name, child_leaves = leaves_by_key.setdefault(steps[0].lower(), (steps[0], []))
        if name == steps[0]:
            child_leaves.append((steps[1:], field))
    fields = []
    for name, child_leaves in leaves_by_key.values():
        leaf_metadata = [field.metadata for _, field in child_leaves]
        shared_metadata = (
            leaf_metadata[0]
            if all(metadata == leaf_metadata[0] for metadata in leaf_metadata)
            else None
        )
        fields.append(
            StructField(
                name, _build_nested_type(child_leaves), metadata=shared_metadata
            )
        )
    return StructType(fields)


def _build_nested_type(
    leaves: list[tuple[Sequence[str | None], StructField]],
) -> DataType:
    if all(not steps for steps, _ in leaves):
        return leaves[0][1].dataType
    if all(steps and steps[0] is None for steps, _ in leaves):
        return ArrayType(
            _build_nested_type([(steps[1:], field) for steps, field in leaves])
        )
    if all(steps and steps[0] is not None for steps, _ in leaves):
        return build_nested_schema(leaves)
    return StringType()
