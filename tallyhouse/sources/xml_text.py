"""Parse declared fields from XML text.

Spark's ``from_xml`` matches names case-insensitively, keeps the last occurrence of a repeated name, leaks markup into
values, and treats long or deeply nested documents as malformed. Declared fields therefore use the same tree parser as
undeclared ones: well-formedness and field text are defined consistently, there is no size or depth limit, and parsing
takes linear time.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from tallyhouse.functions.text import snake_case_name
from tallyhouse.sources.xml_tree import WHITE_SPACE, leaf_text, map_documents

_PARSED = "_parsed"

PathTree = dict[str, "Declared"]


class Marker(NamedTuple):
    """A marker element ``name`` in the top-level element ``parent``. The marker's preceding siblings are ignored."""

    parent: str
    name: str


def block_pattern(tag: str) -> str:
    """Return a regex that matches from ``<tag>`` to the next ``</tag>``, with any content in between."""
    escaped_tag = re.escape(tag)
    return f"<{escaped_tag}>[^<]*+(?:<(?!/{escaped_tag}>)[^<]*+)*+</{escaped_tag}>"


def wrap_in_root(fragment: Column, root: str = "root") -> Column:
    """Wrap an XML fragment with any number of top-level elements in a single root element."""
    return concat(lit(f"<{root}>"), fragment, lit(f"</{root}>"))


def parse_xml(
    df: DataFrame, fragment: Column, paths: Sequence[str], marker: Marker
) -> DataFrame:
    """Add ``well_formed``, ``marked``, and a column for each top-level name in ``paths``.

    A path such as ``Report/Line*/Code/symbol`` selects a nested text field, which may be an attribute or a child
    element; a child with fields of its own has no text. Elements become structs (null if absent), and starred elements
    become arrays of structs (empty if absent). If an unstarred name repeats, the first occurrence is used. Names are
    case-sensitive, but a field declared as ``~Name`` matches any name with the same snake_case form. ``marked``
    indicates whether the marker was found, and is null if its parent element is missing.
    """
    path_tree: PathTree = {}
    for path in paths:
        node = path_tree
        for segment in path.split("/"):
            node = node.setdefault(segment, {})
    read_fields = _element_reader(path_tree)

    def read(root: Element) -> tuple:
        return _remove_before_marker(root, marker), read_fields(root)

    parsed = map_documents(
        wrap_in_root(fragment),
        read,
        f"struct<marked boolean, fields {_element_type(path_tree)}>",
    )
    return df.withColumn(_PARSED, parsed).selectExpr(
        f"* EXCEPT ({_PARSED})",
        f"{_PARSED} IS NOT NULL AS well_formed",
        f"{_PARSED}.marked",
        *(f"{_PARSED}.fields.`{segment.strip('~*')}`" for segment in path_tree),
    )


def _remove_before_marker(root: Element, marker: Marker) -> bool | None:
    """Remove the parent's attributes and its children before the marker, and return whether the marker was found."""
    parent = root.find(marker.parent)
    if parent is None:
        return None
    marker_index = next(
        (index for index, child in enumerate(parent) if child.tag == marker.name), None
    )
    parent.attrib.clear()
    del parent[:marker_index]
    return marker_index is not None


def _element_type(path_tree: PathTree) -> str:
    def field_type(segment: str, subtree: PathTree) -> str:
        if segment.endswith("*"):
            return f"array<{_element_type(subtree)}>"
        return _element_type(subtree) if subtree else "string"

    fields = ", ".join(
        f"`{segment.strip('~*')}` {field_type(segment, node)}"
        for segment, node in path_tree.items()
    )
    return f"struct<{fields or 'present boolean'}>"


def _element_reader(path_tree: PathTree) -> Callable[[Element], tuple]:
    readers = [_field_reader(segment, node) for segment, node in path_tree.items()] or [
        lambda element: True
    ]
    name_map = {
        snake_case_name(segment[1:]): segment[1:]
        for segment in path_tree
        if segment.startswith("~")
    }

    def read(element: Element) -> tuple:
        if name_map:
            _normalize_field_names(element, name_map)
        return tuple([reader(element) for reader in readers])

    return read


def _field_reader(segment: str, subtree: PathTree) -> Callable[[Element], object]:
    name = segment.strip("~*")
    read_child = _element_reader(subtree)

    def read_array(parent: Element) -> list[tuple]:
        return [read_child(child) for child in parent.findall(name)]

    def read_struct(parent: Element) -> tuple | None:
        return None if (child := parent.find(name)) is None else read_child(child)

    def read_text(parent: Element) -> str | None:
        if (value := parent.get(name)) is not None:
            return value.strip(WHITE_SPACE)
        return None if (child := parent.find(name)) is None else leaf_text(child)

    return (
        read_array if segment.endswith("*") else read_struct if subtree else read_text
    )


def _normalize_field_names(element: Element, name_map: dict[str, str]) -> None:
    """Rename fields to their declared names. If two attribute names collide, keep the first attribute."""
    element.attrib = {
        name_map.get(snake_case_name(name), name): value
        for name, value in reversed(element.items())
    }
    for child in element:
        child.tag = name_map.get(snake_case_name(child.tag), child.tag)
