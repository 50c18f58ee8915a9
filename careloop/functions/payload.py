"""Column expressions for reading and updating event payloads.

A payload is a JSON string holding an object that maps each data element UID to a cell such as
``{"value": "151", "created": "...", "lastUpdated": "...", "providedElsewhere": false}``.
Every table stores it as a string, so rows that a job does not edit are never parsed. Updates copy
whole cells, which preserves unknown fields. A string that is not a JSON object is treated as
having no cells.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    create_map,
    flatten,
    json_object_keys,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from careloop.functions import ColumnOrName, as_column
from careloop.functions.dates import format_iso_timestamp
from careloop.functions.json_text import (
    may_contain_string,
    protect_numbers,
    restore_numbers,
    quote_numeric_values,
)

_CELL_MAP_TYPE = "map<string,variant>"


def data_value(payload: ColumnOrName, element: str) -> Column:
    """Return a data element's value as a string, or null if the cell or its value is missing."""
    return try_variant_get(
        try_parse_json(quote_numeric_values(payload)), f'$["{element}"].value', "string"
    )


def has_data_element(payload: ColumnOrName, element: str) -> Column:
    """Check whether the payload has a cell for the data element, regardless of its value. Never null."""
    is_present = may_contain_string(payload, element) & array_contains(
        json_object_keys(payload), element
    )
    return is_present.eqNullSafe(True)


def cell_count(payload: ColumnOrName) -> Column:
    """Return the number of cells in the payload."""
    return coalesce(array_size(json_object_keys(payload)), lit(0))


def parse_cells(payload: ColumnOrName) -> Column:
    """Parse the payload into a map from element UID to cell. Read cell fields with :func:`cell_field`."""
    return _parse_cell_map(quote_numeric_values(payload))


def cell_field(cell: ColumnOrName, field_name: str) -> Column:
    """Return a top-level field of a cell as a string."""
    return try_variant_get(cell, f"$.{field_name}", "string")


def cell_flag(cell: ColumnOrName, field_name: str) -> Column:
    """Return a top-level field of a cell if it is a JSON boolean, otherwise null."""
    field_json = to_json(try_variant_get(cell, f"$.{field_name}", "variant"))
    return when(field_json.isin("true", "false"), field_json == "true")


def cells_as_json(payload: ColumnOrName) -> Column:
    """Return a map from element UID to the full cell as a JSON string."""
    return transform_values(
        _deserialize_payload(payload), lambda _, cell: _serialize_payload(cell)
    )


def payload_to_list(payload: ColumnOrName) -> Column:
    """Convert the payload to the web API format: ``(dataElement, value)`` entries sorted by UID."""
    return sort_array(
        transform(
            map_entries(parse_cells(payload)),
            lambda entry: struct(
                entry["key"].alias("dataElement"),
                cell_field(entry["value"], "value").alias("value"),
            ),
        )
    )


def payload_from_list(entries: ColumnOrName, written_at: ColumnOrName) -> Column:
    """Build a payload from ``(dataElement, value)`` entries.

    Treats a null list as empty, drops entries with a null element, and keeps the last entry per element.
    """

    def to_cell(entry: Column) -> Column:
        return _build_cell(entry["dataElement"], entry["value"], written_at, written_at)

    valid_entries = F.filter(entries, lambda entry: entry["dataElement"].isNotNull())
    return coalesce(merge_payload_list(transform(valid_entries, to_cell)), lit("{}"))


def first_call_cell(
    element: str,
    call_at: ColumnOrName,
    created_at: ColumnOrName,
    updated_at: ColumnOrName,
) -> Column:
    """Build a single-cell payload holding a call's time and its created and last-updated timestamps."""
    return _build_cell(
        lit(element), format_iso_timestamp(call_at), created_at, updated_at
    )


def merge_payloads(base: ColumnOrName, *patches: ColumnOrName) -> Column:
    """Upsert the cells of each patch into the base payload, in order.

    A null base is treated as empty. If any patch is null, the result is null and nothing is parsed.
    """
    all_patches_present = lit(True)
    for patch in patches:
        all_patches_present &= as_column(patch).isNotNull()
    return when(all_patches_present, merge_payload_list(array(base, *patches)))


def merge_payload_list(payloads: ColumnOrName) -> Column:
    """Merge an array of well-formed payloads by data element, with later payloads taking precedence.

    In the common case of no duplicate elements, a much cheaper path concatenates the JSON members.
    If the merge changes no cell of the first payload, that payload is returned verbatim.
    """

    def merge(json_strings: Column) -> Column:
        elements = flatten(transform(json_strings, json_object_keys))
        all_unique = _evaluate_once(
            elements, lambda keys: array_size(array_distinct(keys)) == array_size(keys)
        )
        return when(all_unique, _concat_payloads(json_strings)).otherwise(
            _overwrite_cells(json_strings)
        )

    return _evaluate_once(as_column(payloads), merge)


def keep_elements(payload: ColumnOrName, *elements: str) -> Column:
    """Filter the payload to the cells of the given data elements."""
    return _serialize_payload(
        map_filter(
            _deserialize_payload(payload), lambda element, _: element.isin(*elements)
        )
    )


def split_payload(payload: ColumnOrName) -> Column:
    """Split the payload into a map from element UID to single-cell payload."""
    return transform_values(
        _deserialize_payload(payload),
        lambda element, cell: _serialize_payload(create_map(element, cell)),
    )


def parse_bp_reading(payload: ColumnOrName, element: str) -> Column:
    """Parse a blood pressure reading as an integer, returning null unless it is exactly two or three digits."""
    return regexp_extract(data_value(payload, element), r"\A\d{2,3}\z", 0).try_cast(
        "int"
    )


def _build_cell(
    element: Column, value: Column, created_at: ColumnOrName, updated_at: ColumnOrName
) -> Column:
    cell = struct(
        value.alias("value"),
        format_iso_timestamp(created_at).alias("created"),
        format_iso_timestamp(updated_at).alias("lastUpdated"),
        lit(False).alias("providedElsewhere"),
    )
    return to_json(create_map(element, cell), {"ignoreNullFields": "false"})


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), func)[0]


def _concat_payloads(payloads: Column) -> Column:
    def strip_braces(payload: Column) -> Column:
        return regexp_extract(payload, r"(?s)\{\s*(.*)\}", 1)

    members = array_remove(transform(payloads, strip_braces), "")
    return concat(lit("{"), array_join(members, ","), lit("}"))


def _overwrite_cells(payloads: Column) -> Column:
    def upsert_cells(acc: Column, patch: Column) -> Column:
        return map_concat(
            map_filter(acc, lambda element, _: ~map_contains_key(patch, element)), patch
        )

    def to_sorted_json(cell_map: Column) -> Column:
        return _serialize_payload(to_variant_object(cell_map))

    def merge(cell_maps: Column) -> Column:
        merged_json = to_sorted_json(
            aggregate(cell_maps, _empty_cell_map(), upsert_cells)
        )
        base_json = when(size(cell_maps[0]) > 0, to_sorted_json(cell_maps[0]))
        return _evaluate_once(
            merged_json,
            lambda text: when(text == base_json, payloads[0]).otherwise(text),
        )

    return _evaluate_once(transform(payloads, _deserialize_payload), merge)


def _empty_cell_map() -> Column:
    return create_map().cast(_CELL_MAP_TYPE)


def _parse_cell_map(text: Column) -> Column:
    return coalesce(
        try_variant_get(try_parse_json(text), "$", _CELL_MAP_TYPE), _empty_cell_map()
    )


def _deserialize_payload(payload: ColumnOrName) -> Column:
    return _parse_cell_map(protect_numbers(payload))


def _serialize_payload(parsed: Column) -> Column:
    return restore_numbers(to_json(parsed))
