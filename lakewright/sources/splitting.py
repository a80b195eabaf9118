"""Split a file into self-contained parts of the same format, so that tasks can read it in parallel.

A file is valid if and only if all its parts are. Concatenating the parts' records in order gives the file's records.
"""

import io
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LINES = "lines"
JSON_ARRAY = "json_array"
WHOLE = "whole"

_IS_JSON_DELIMITER = bytes(byte in b'[]{},"' for byte in range(256))
_DEPTH_CHANGE = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])
_EMPTY_ARRAY_PATTERN = rb"(?:\xef\xbb\xbf)*\s*\[\s*\]\s*"


class Splitter(NamedTuple):
    """A splitting strategy: ``cuts`` finds split offsets for a target part size; ``part`` reads between two offsets."""

    cuts: Callable[[pa.NativeFile, int], Iterable[int]]
    part: Callable[[pa.NativeFile, int, int], bytes]


def _read_lines_with_header(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the header line and the data lines that start between the offsets."""
    reader = io.BufferedReader(file)
    header = reader.readline()
    if start > len(header):
        reader.seek(start - 1)
        reader.readline(end - start + 1)
    remaining_bytes = end - reader.tell()
    return (
        b"".join([header, reader.read(remaining_bytes - 1), reader.readline()])
        if remaining_bytes > 0
        else header
    )


def _find_json_split_offsets(file: pa.NativeFile, part_bytes: int) -> Iterator[int]:
    """Yield the offset of each non-final block's last top-level comma. Must scan from the start to track quoting."""
    depth, in_string, escaped = 0, False, False
    for offset in range(0, file.size() - part_bytes, part_bytes):
        block = file.read_at(part_bytes, offset)
        masked_block = (
            (b" " + block[1:] if escaped else block)
            .replace(b"\\\\", b"  ")
            .replace(b'\\"', b"  ")
        )
        positions = np.flatnonzero(
            np.frombuffer(masked_block.translate(_IS_JSON_DELIMITER), bool)
        )
        delimiters = np.frombuffer(masked_block, np.uint8)[positions]
        is_quoted = np.logical_xor.accumulate(delimiters == ord('"')) ^ in_string
        depths = depth + np.where(is_quoted, 0, _DEPTH_CHANGE[delimiters]).cumsum()
        yield from (
            offset
            + positions[(delimiters == ord(",")) & ~is_quoted & (depths == 1)][-1:]
        ).tolist()
        if len(delimiters):
            depth, in_string = depths[-1], is_quoted[-1]
        escaped = masked_block.endswith(b"\\")


def _read_json_array_part(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the elements between two split offsets as a standalone JSON array."""
    content = file.read_at(end - start, start)
    if len(content) == file.size():
        return content
    json_array = (b"[" + content[1:] if start else content) + (
        b"]" if end < file.size() else b""
    )
    # A part with no elements can only come from a stray comma, so it must not parse as a valid empty array.
    return b"" if re.fullmatch(_EMPTY_ARRAY_PATTERN, json_array) else json_array


SPLITTERS = {
    LINES: Splitter(
        lambda file, part_bytes: range(part_bytes, file.size(), part_bytes),
        _read_lines_with_header,
    ),
    JSON_ARRAY: Splitter(_find_json_split_offsets, _read_json_array_part),
    WHOLE: Splitter(
        lambda _file, _part_bytes: (), lambda file, _start, _end: file.read()
    ),
}
