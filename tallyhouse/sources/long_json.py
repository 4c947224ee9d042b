"""Fallback parser for valid JSON objects that exceed the size limits of Spark's parser.

Spark limits nesting to 1,000 levels, numbers to 1,000 digits, field names to 50,000 characters and strings to
20 million characters.
"""

import json
import re
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

LONG_OBJECT = "struct<is_null map<string, boolean>, found array<struct<text string, is_string boolean>>>"
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]')
_PATH_STEP = re.compile(r"""\.([^.\[]+)|\[["'](.*?)["']\]|\[([0-9]+)\]""")


class _JsonNode(NamedTuple):
    """A number's raw text, or the source span and parsed ``members`` of an object or array."""

    written: str | slice
    members: dict | list | None = None


def read_long_object(json_col: Column, paths: Sequence[str]) -> Column:
    """Parse ``json_col`` and extract ``paths``, returning null unless it is exactly one valid JSON object.

    In the result, ``is_null`` maps each top-level key to whether its value is null. ``found`` has one entry per JSON
    path, whose ``text`` is the decoded content of a string or the raw JSON of any other non-null value.
    """
    parsed_paths = [
        [
            int(index) if index else dotted or key
            for dotted, key, index in _PATH_STEP.findall(p)
        ]
        for p in paths
    ]
    arrow_type = to_arrow_type(DataType.fromDDL(LONG_OBJECT))

    def parse_line(line: str | None) -> tuple | None:
        if line is None or (root := _parse(line)) is None:
            return None
        is_null = {
            _replace_unpaired_surrogates(key): value is None
            for key, value in root.members.items()
        }
        return list(is_null.items()), [
            _describe(_resolve_path(root, path), line) for path in parsed_paths
        ]

    def parse_batch(lines: pa.Array) -> pa.Array:
        if lines.null_count == len(lines):
            return pa.nulls(len(lines), arrow_type)
        return pa.array([parse_line(line.as_py()) for line in lines], arrow_type)

    return arrow_udf(parse_batch, LONG_OBJECT).asNondeterministic()(json_col)


def _parse(text: str) -> _JsonNode | None:
    """Parse a JSON object without recursion, returning ``None`` if ``text`` is not a valid object.

    The innermost containers are decoded first, and each is replaced by a ``NaN`` placeholder in its parent.
    """
    stack, offset = [(0, [], deque())], 0

    def decode(parts: list[str], children: deque):
        return json.loads(
            "".join(parts),
            parse_int=_JsonNode,
            parse_float=_JsonNode,
            parse_constant=lambda _: children.popleft(),
        )

    try:
        for token in _STRING_OR_BRACKET.finditer(text):
            if (symbol := text[token.start()]) == '"':
                continue
            stack[-1][1].append(text[offset : token.start()])
            offset = token.end()
            if symbol in "[{":
                stack.append((token.start(), [symbol], deque()))
            else:
                start, parts, children = stack.pop()
                _, parent_parts, siblings = stack[-1]
                parent_parts.append("NaN")
                siblings.append(
                    _JsonNode(slice(start, offset), decode([*parts, symbol], children))
                )
        ((_, parts, children),) = stack
        root = decode([*parts, text[offset:]], children)
    except (ValueError, IndexError):
        return None
    return (
        root if isinstance(root, _JsonNode) and isinstance(root.members, dict) else None
    )


def _resolve_path(value, path: list[str | int]):
    for step in path:
        members = value.members if isinstance(value, _JsonNode) else None
        value = (
            dict(enumerate(members)) if isinstance(members, list) else members or {}
        ).get(step)
    return value


def _describe(value, line: str) -> tuple[str | None, bool]:
    if isinstance(value, _JsonNode):
        return (
            line[value.written] if isinstance(value.written, slice) else value.written
        ), False
    if isinstance(value, str):
        return _replace_unpaired_surrogates(value), True
    return None if value is None else json.dumps(value), False


def _replace_unpaired_surrogates(text: str) -> str:
    """Replace unpaired surrogates with question marks, as Spark does."""
    return text.encode(errors="replace").decode()
