"""Tests for splitting files into parts. Inputs are synthetic, and some are deliberately malformed."""

import json
from itertools import pairwise

import pyarrow as pa
import pytest

from lakewright.sources.splitting import JSON_ARRAY, LINES, SPLITTERS


def parts(splitter_name, content, part_bytes):
    splitter = SPLITTERS[splitter_name]
    offsets = [0, *splitter.cuts(pa.BufferReader(content), part_bytes), len(content)]
    return [
        splitter.part(pa.BufferReader(content), start, end)
        for start, end in pairwise(offsets)
    ]


def test_json_array_split_preserves_elements_for_any_part_size():
    elements = [
        {"a": "],[", "b": [1, {"c": 2}]},
        {"d": "\\"},
        {"e": '\\\\",{'},
        {},
        {"é": "😀,"},
        {'"': ","},
    ] * 2
    content = json.dumps(elements, ensure_ascii=False).encode()
    assert len(parts(JSON_ARRAY, content, 1)) == len(elements)
    for part_bytes in range(1, len(content) + 2):
        assert [
            element
            for part in parts(JSON_ARRAY, content, part_bytes)
            for element in json.loads(part)
        ] == elements


@pytest.mark.parametrize(
    "content",
    [
        b"[,{}]",
        b"[{}, ]",
        b"[{},,{}]",
        b"[{},{}",
        b"[{}][{},{}]",
        b"[{},{}],",
        b'[{"a},{}]',
        b"[{},{}}",
        b"{{},{}]",
    ],
)
def test_malformed_json_array_remains_invalid_after_split(content):
    for part_bytes in range(1, len(content) + 1):
        with pytest.raises(json.JSONDecodeError):
            list(map(json.loads, parts(JSON_ARRAY, content, part_bytes)))


def test_empty_json_array_is_not_split():
    assert parts(JSON_ARRAY, b" [   ] ", 2) == [b" [   ] "]


def test_line_split_repeats_header_and_emits_each_line_once():
    header = b"a,b\r\n"
    lines = b"1,2\n\n" + b"3" * 30 + b",4\r\n5,6"
    for part_bytes in range(1, len(header + lines) + 2):
        actual_parts = parts(LINES, header + lines, part_bytes)
        assert all(part.startswith(header) for part in actual_parts)
        assert b"".join(part.removeprefix(header) for part in actual_parts) == lines
