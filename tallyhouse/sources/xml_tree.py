"""Parse XML whose field names are not known in advance.

``from_xml`` needs a schema, and its variant form infers types and loses field order. These three Arrow UDFs
expose a document's structure to Spark instead. Each returns null for malformed XML.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from itertools import batched
from json.encoder import encode_basestring as json_string
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers.expat import ExpatError, ParserCreate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, try_validate_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WHITE_SPACE = " \t\r\n"

# Python objects use far more memory than Arrow arrays, so limit how many results are buffered before conversion.
_MAX_BUFFERED_RESULTS = 128


def parse_outline(xml: Column, levels: Sequence[Collection[str] | None]) -> Column:
    """Return the root's fields in document order, as an array of ``name``, ``is_attribute``, ``text``, ``fields``.

    ``levels`` sets the depth and the names to keep at each level; None keeps all. ``text`` is null for
    an element with attributes or children. The last level has no ``fields``.
    """
    nested_ddl = ""
    for _ in levels:
        result_type = (
            f"array<struct<name string, is_attribute boolean, text string{nested_ddl}>>"
        )
        nested_ddl = f", fields {result_type}"
    return map_documents(xml, lambda root: _fields(root, levels), result_type)


def extract_leaf_values(xml: Column) -> Column:
    """Return an array of each leaf's ``path`` relative to the root, with all the ``values`` at that path."""
    return map_documents(
        xml, _collect_leaves, "array<struct<path string, values array<string>>>"
    )


def xml_to_json(xml: Column, array_tags: Collection[str]) -> Column:
    """Return the document as compact JSON with sorted keys; elements named in ``array_tags`` are always arrays."""
    return map_documents(xml, lambda root: _render_json(root, array_tags), "string")


def map_documents(
    xml: Column, func: Callable[[Element], object], result_type: str
) -> Column:
    """Apply ``func`` to each document's root element, returning null for invalid UTF-8 or malformed XML."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def read_documents(texts: pa.Array) -> pa.Array:
        roots = (_parse(text.as_py()) for text in texts)
        results = (None if root is None else func(root) for root in roots)
        chunks = [
            pa.array(chunk, arrow_type)
            for chunk in batched(results, _MAX_BUFFERED_RESULTS)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF as nondeterministic so that a filter on the result does not parse the text a second time.
    return arrow_udf(read_documents, result_type).asNondeterministic()(
        try_validate_utf8(xml)
    )


def _parse(text: str | None) -> Element | None:
    """Build the tree without namespace processing, so that a prefix is simply part of a name."""
    builder, parser = TreeBuilder(), ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler, parser.buffer_text = builder.data, True
    try:
        parser.Parse(text or "", True)
    except ExpatError:
        return None
    return builder.close()


def leaf_text(element: Element) -> str | None:
    """Return an element's trimmed text, or None if it has attributes or children."""
    return (
        None
        if len(element) or element.keys()
        else (element.text or "").strip(WHITE_SPACE)
    )


def _fields(element: Element, levels: Sequence[Collection[str] | None]) -> list[tuple]:
    allowed, child_levels = levels[0], levels[1:]
    fields = [
        (name, True, value.strip(WHITE_SPACE), [])
        for name, value in element.items()
        if not allowed or name in allowed
    ]
    fields += [
        (
            child.tag,
            False,
            leaf_text(child),
            child_levels and _fields(child, child_levels),
        )
        for child in element
        if not allowed or child.tag in allowed
    ]
    return fields if child_levels else [field[:3] for field in fields]


def _collect_leaves(root: Element) -> list[tuple[str, list[str]]]:
    values_by_path = defaultdict(list)
    queue = [(child.tag, child) for child in root]
    for path, element in queue:
        for name, value in element.items():
            values_by_path[f"{path}/{name}"].append(value.strip(WHITE_SPACE))
        if (text := leaf_text(element)) is not None:
            values_by_path[path].append(text)
        queue += [(f"{path}/{child.tag}", child) for child in element]
    return list(values_by_path.items())


def _render_json(root: Element, array_tags: Collection[str]) -> str:
    """Render the tree as JSON bottom-up, without recursion, so that deep nesting cannot overflow the stack."""
    rendered = {}
    for element in reversed(list(root.iter())):
        members = {
            name: json_string(value.strip(WHITE_SPACE))
            for name, value in element.items()
        }
        children = defaultdict(list)
        text = element.text or ""
        for child in element:
            children[child.tag].append(rendered.pop(child))
            text += child.tail or ""
        for name, items in children.items():
            members[name] = (
                f"[{','.join(items)}]"
                if len(items) > 1 or name in array_tags
                else items[0]
            )
        text = text.strip(WHITE_SPACE)
        if not members:
            rendered[element] = json_string(text) if text else "null"
            continue
        if text:
            members["#text"] = json_string(text)
        rendered[element] = (
            "{"
            + ",".join(f'"{name}":{members[name]}' for name in sorted(members))
            + "}"
        )
    return f'{{"{root.tag}":{rendered[root]}}}'
