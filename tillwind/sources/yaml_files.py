"""Read and write YAML 1.1 files that each contain one top-level list."""

import json
from collections.abc import Iterator
from itertools import batched, islice

import pyarrow as pa
import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    assert_true,
    btrim,
    col,
    concat,
    concat_ws,
    format_string,
    isnull,
    lit,
    regexp_replace,
    replace,
    split,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tillwind.sources.files import export_lists, read_folder

# Each list is read into memory in full, so this limits memory use per file.
ITEMS_PER_FILE = 100_000

# Characters that JSON leaves unescaped but YAML forbids or treats as line breaks.
_ESCAPED_IN_YAML = [*range(0x7F, 0xA0), 0x2028, 0x2029, 0xFEFF, 0xFFFE, 0xFFFF]

_ITEMS_PER_BATCH = 10_000
_STRING_TAGS = {"tag:yaml.org,2002:str", "!"}
_NULLS = {"", "~", "null", "Null", "NULL"}
_RESOLVER = yaml.resolver.Resolver()
_ITEM_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "item_index": pa.int32(),
        "rejection": pa.string(),
        "text": pa.string(),
        "members": pa.map_(pa.string(), pa.string()),
    }
)


def write_yaml(rows: DataFrame, path: str) -> None:
    """Export rows as one YAML list per file, overwriting any previous export.

    A single column produces a list of scalars; multiple columns produce a list of mappings.
    Strings are always quoted so that every parser reads values like ``No`` and ``Null`` as strings.
    """
    scalars = {name: _encode_scalar(rows[name], dtype) for name, dtype in rows.dtypes}
    if len(scalars) == 1:
        item = concat(lit("- "), *scalars.values())
    else:
        entries = (
            concat(lit(f"{json.dumps(name)}: "), text) for name, text in scalars.items()
        )
        item = concat(lit("- "), concat_ws("\n  ", *entries))
    export_lists(rows.select(item), path, "yaml", ITEMS_PER_FILE)


def _encode_scalar(value: Column, data_type: str) -> Column:
    text = value.cast("string")
    if data_type == "string":
        text = _quote_scalar(value)
    elif data_type in ("float", "double"):
        for pattern, replacement in (
            (r"E(\d)", "E+$1"),
            ("NaN", ".nan"),
            ("Infinity", ".inf"),
        ):
            text = regexp_replace(text, pattern, replacement)
    return when(value.isNull(), "null").otherwise(text)


def _quote_scalar(text: Column) -> Column:
    """Encode text as a double-quoted YAML scalar: a JSON string with a few extra escapes."""
    quoted = btrim(to_json(array(text)), lit("[]"))
    special_chars = "".join(map(chr, _ESCAPED_IN_YAML))

    def escape_char(acc: Column, char: Column) -> Column:
        return replace(acc, char, format_string("\\u%04X", F.ascii(char)))

    escaped = aggregate(split(lit(special_chars), ""), quoted, escape_char)
    return when(text.rlike(f"[{special_chars}]"), escaped).otherwise(quoted)


def read_yaml(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export written by ``write_yaml``, failing on any file that is not a YAML list."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = []
    for field in fields:
        text = col("members")[field.name if len(fields) > 1 else ""]
        if field.dataType.simpleString() in ("float", "double"):
            text = regexp_replace(text, r"(?i)\.(nan|inf)", "$1")
        columns.append(text.cast(field.dataType).alias(field.name))
    assertion = assert_true(
        isnull("rejection"), concat("file_name", lit(" is no YAML list"))
    )
    return (
        split_items(read_folder(spark, path)).where(assertion.isNull()).select(*columns)
    )


def split_items(files_df: DataFrame) -> DataFrame:
    """Return one row per list item, rejecting files that are not a single well-formed list.

    ``text`` holds the item if it is a string. ``members`` holds a mapping's non-null scalars as
    strings, or a scalar item under the empty key. YAML tags never construct Python objects, so
    file contents cannot execute code.
    """
    return files_df.select("file_id", "file_name", "file_text").mapInArrow(
        _parse_item_batches,
        "file_id bigint, file_name string, item_index int, rejection string, text string,"
        " members map<string,string>",
    )


def _parse_item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in batch.to_pylist())
    rows = (
        {**file, **item}
        for file in files
        for item in _parse_yaml_list(file["file_text"])
    )
    for chunk in batched(rows, _ITEMS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _ITEM_SCHEMA)


def _parse_yaml_list(text: str | None) -> list[dict]:
    """Parse a list from YAML events to avoid alias expansion and handle deep nesting safely."""
    loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
    try:
        events = yaml.parse(text or "", loader)
        *_, root = islice(events, 3)
        if isinstance(root, yaml.SequenceStartEvent):
            items = _iter_children(events, {root.anchor: (root, [])})
            rows = [
                {"item_index": index, **_extract_item_content(*item)}
                for index, item in enumerate(items)
            ]
            *_, trailing_event = islice(events, 2)
            if isinstance(trailing_event, yaml.StreamEndEvent):
                return rows
    except RecursionError:
        return [{"rejection": "nested_too_deeply"}]
    except (yaml.YAMLError, KeyError):
        pass
    return [{"rejection": "not_a_list"}]


def _iter_children(
    events: Iterator[yaml.Event], anchors: dict
) -> Iterator[tuple[yaml.Event, list]]:
    """Yield a ``(start_event, children)`` pair for each child node of the current collection."""
    for event in events:
        if isinstance(event, yaml.CollectionEndEvent):
            return
        if isinstance(event, yaml.AliasEvent):
            yield anchors[event.anchor]
            continue
        node = anchors[event.anchor] = (event, [])
        if isinstance(event, yaml.CollectionStartEvent):
            node[1].extend(_iter_children(events, anchors))
        yield node


def _extract_item_content(event: yaml.Event, children: list) -> dict:
    if isinstance(event, yaml.ScalarEvent):
        tag = event.tag or _RESOLVER.resolve(
            yaml.ScalarNode, event.value, event.implicit
        )
        return {
            "text": event.value if tag in _STRING_TAGS else None,
            "members": {"": _get_scalar_text(event)},
        }
    scalars = [
        _get_scalar_text(child)
        for child, _ in children
        if isinstance(event, yaml.MappingStartEvent)
    ]
    return {"members": {key: value for key, value in batched(scalars, 2) if key}}


def _get_scalar_text(event: yaml.Event) -> str | None:
    """Return a scalar's text, or None for a null or a collection."""
    if not isinstance(event, yaml.ScalarEvent) or (
        event.implicit[0] and event.value in _NULLS
    ):
        return None
    return event.value
