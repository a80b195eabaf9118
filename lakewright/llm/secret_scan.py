"""Finding credentials in text: by fixed rules, and by how little a string in a sensitive place compresses.

A name, a placeholder or a path repeats words of the code around it or of common identifiers, so a compressor that
has seen both needs few more bytes for it. A generated credential repeats nothing and costs nearly its own length.
"""

import re
import string
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.texts import map_texts_to_struct, select_texts
from lakewright.operators.layout import repartition_small_input

NOVEL = "novel"
MIN_NOVELTY = 0.9

# Kinds that are reported whether or not they compress: the pattern, whose group is the secret, and its least length.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_SENSITIVE_KEYWORD_PATTERN = r"(?i:passw|passphrase|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie|salt)"
# How well-known services begin their tokens.
_TOKEN_PREFIX_PATTERN = (
    r"(?:gh[opsu]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abps]-|AIza|eyJ)"
)
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=~!@#$%^&*-]"

# Sensitive places; the group is the candidate. In order: the value of a sensitive name, a string with a digit a few
# words after a sensitive word, a password in an address, a prefixed token, and the body of a private key.
_CANDIDATE_PATTERNS = (
    rf"""{_SENSITIVE_KEYWORD_PATTERN}[\w.-]{{0,32}}["'\]]{{0,2}}[ \t]{{0,16}}(?::=|=>|[:=>])[ \t]{{0,16}}["'`]?({_VALUE_CHAR_PATTERN}{{12,}})""",
    rf"""{_SENSITIVE_KEYWORD_PATTERN}\w{{0,16}}(?:[ :]{{1,3}}[A-Za-z]{{1,9}}){{0,3}}[ :,("'`]{{1,4}}"""
    r"((?=[A-Za-z+/_-]{0,64}\d)[\w+/-]{16,}={0,2})",
    r"://[^\s:/@]{0,64}:([^\s/@]{8,256})@",
    rf"\b({_TOKEN_PREFIX_PATTERN}[\w.-]{{15,}}\w)",
    r"PRIVATE KEY-----\s{1,4}([A-Za-z0-9+/=\r\n]{63,}[A-Za-z0-9+/=])",
)
# Every text that a rule or a place matches also matches this, which is far quicker to test.
_PREFILTER_PATTERN = (
    rf"{_SENSITIVE_KEYWORD_PATTERN}|{_TOKEN_PREFIX_PATTERN}|://|AKIA|[0-9a-f]{{24}}"
)

# Words that identifiers and placeholders are commonly made of.
IDENTIFIER_WORDS = tuple("""
    access account address admin algorithm api application array authentication authorization available backend base
    bearer bucket buffer builder cache callback certificate change channel class client cloud cluster code column
    command config configuration connection constant content context controller cookie count create credential current
    custom data database decode default delete demo development digest directory disabled document domain dummy element
    email empty enabled encode encryption endpoint environment error event example expired factory fake false field
    file filter format from function generate get global handler hash header here hidden host identifier index input
    insert instance internal invalid item key label length list load local login manager master message method missing
    model module name none null number object option output parameter parse password path placeholder please primary
    private process production profile project property provider public query random read redacted refresh region
    registry remove replace request required reset resource response result return sample secret secure server service
    session setting signature signing source staging state status storage store string system table target template
    temporary test this timeout token true type undefined unknown update user valid value variable version with your
    """.split())
_IDENTIFIER_USAGE_PATTERN = r" *=(?!=)|[(\[]|\.[A-Za-z_]"
_METHOD_CALL_PATTERN = re.compile(
    r"""(?<!["'`])[A-Za-z_]\w*+(?:\.[A-Za-z_]\w*+)++[(\[]""", re.ASCII
)
_CONTEXT_CHARS = 1024
_COMPRESSION_LEVEL = 19
# In pieces this short only repeats compress, so a random string counts as new even if its alphabet is small.
_CHUNK_BYTES = 24


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class SecretScanner:
    """Finds the secrets of texts within one task; see ``find_secrets`` for ``whole_matches``."""

    def __init__(
        self,
        min_novelty: float = MIN_NOVELTY,
        identifier_words: Sequence[str] = IDENTIFIER_WORDS,
        whole_matches: bool = False,
    ):
        self._min_novelty = min_novelty
        self._span_group = 0 if whole_matches else 1
        self._rules = {
            kind: (re.compile(pattern, re.ASCII), least)
            for kind, (pattern, least) in RULES.items()
        }
        self._places = [
            re.compile(pattern, re.ASCII) for pattern in _CANDIDATE_PATTERNS
        ]
        styles = (
            ("_", str.lower),
            ("-", str.lower),
            (".", str.lower),
            ("_", str.upper),
            ("", str.capitalize),
        )
        identifiers = [
            separator.join(map(case, identifier_words)) for separator, case in styles
        ]
        self._identifiers = "\n".join(
            [string.ascii_letters, string.digits * 2, string.hexdigits, *identifiers]
        )

    def scan(self, texts: Sequence[bytes]) -> Iterator[tuple[int, str, list[Span]]]:
        """The position, the characters and the spans of each text that holds a secret."""
        hinted = pc.match_substring_regex(
            pa.array(texts, pa.large_binary()), _PREFILTER_PATTERN
        )
        for position in np.flatnonzero(hinted.to_numpy(zero_copy_only=False)):
            text = texts[position].decode()
            if spans := self.spans(text):
                yield position, text, spans

    def spans(self, text: str) -> list[Span]:
        """By start, then in the order of ``RULES``. A candidate that is already reported whole is not measured."""
        matches = [
            (kind, match)
            for kind, (rule, least) in self._rules.items()
            for match in rule.finditer(text)
            if len(match[1]) >= least
        ]
        spans = [Span(kind, *match.span(self._span_group)) for kind, match in matches]
        reported = np.zeros(len(text), bool)
        for _, match in matches:
            reported[match.start(1) : match.end(1)] = True
        for start, end in (
            match.span(1) for place in self._places for match in place.finditer(text)
        ):
            core_end = start + len(text[start:end].rstrip(string.punctuation))
            if (
                not reported[start:core_end].all()
                and self.novelty(text, start, end) >= self._min_novelty
            ):
                spans.append(Span(NOVEL, start, end))
                reported[start:end] = True
        return sorted(spans, key=lambda span: span.start)

    def novelty(self, text: str, start: int, end: int) -> float:
        """The compressed bytes that a candidate adds, per byte of its own, given identifiers and its surroundings.

        Its own copies are taken out of the surroundings, since a secret that is pasted twice is still a secret. Only
        those stay that the code assigns to, calls or indexes, which shows the candidate to be a name. So does
        the candidate itself where it is an unquoted dotted name that is called or indexed.
        """
        candidate = text[start:end]
        before = text[max(start - _CONTEXT_CHARS, 0) : start]
        after = text[end : end + _CONTEXT_CHARS]
        first, *rest = f"{before}\n{after}".split(candidate)
        context = first + "".join(
            candidate + part if re.match(_IDENTIFIER_USAGE_PATTERN, part) else part
            for part in rest
        )
        if _METHOD_CALL_PATTERN.fullmatch(text, start, end + 1):
            context += candidate
        known = zstandard.ZstdCompressionDict(
            (self._identifiers + context).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=known, write_content_size=False
        ).compress
        # Known text goes first, so that the fixed cost of a compressed block is not charged to the candidate.
        opening = string.ascii_letters.encode()
        added = candidate.encode()
        pieces = map(bytes, batched(added, _CHUNK_BYTES))
        fixed_cost = len(compress(opening))
        return sum(
            len(compress(opening + piece)) - fixed_cost for piece in pieces
        ) / len(added)


def find_secrets(
    docs: DataFrame,
    min_novelty: float = MIN_NOVELTY,
    identifier_words: Sequence[str] = IDENTIFIER_WORDS,
    whole_matches: bool = False,
) -> DataFrame:
    """``doc_id`` and ``spans`` for every row: kind, start and end of each secret, in code points, the end excluded.

    With ``whole_matches`` a rule's span is all that the rule matched, so an assignment starts at its name instead of
    its value. Spans of different kinds may overlap. A null or empty text has none.
    """

    def scan(texts: Sequence[bytes]) -> dict[str, list]:
        scanner = SecretScanner(min_novelty, identifier_words, whole_matches)
        found = {position: spans for position, _, spans in scanner.scan(texts)}
        return {"spans": [found.get(position, []) for position in range(len(texts))]}

    result = map_texts_to_struct(
        scan, "spans array<struct<kind: string, start: bigint, end: bigint>>", "text"
    )
    return select_texts(docs).select("doc_id", result["spans"].alias("spans"))


def redact_secrets(
    docs: DataFrame,
    marker: str = "[REDACTED]",
    length_column: str | None = None,
    min_novelty: float = MIN_NOVELTY,
    identifier_words: Sequence[str] = IDENTIFIER_WORDS,
) -> DataFrame:
    """All rows, with ``marker`` in ``text`` for each secret; overlapping ones share a marker. Null stays null.

    Where a text changes, ``length_column`` is set to its new length in characters.
    """

    def redact(texts: Sequence[bytes]) -> dict[str, list]:
        redacted = [None] * len(texts)
        for position, text, spans in SecretScanner(min_novelty, identifier_words).scan(
            texts
        ):
            kept, done = [], 0
            for _, start, end in spans:
                if start >= done:
                    kept.append(text[done:start])
                done = max(done, end)
            redacted[position] = marker.join([*kept, text[done:]])
        return {"text": redacted}

    scanned = repartition_small_input(docs).select(
        F.struct("*").alias("old"),
        map_texts_to_struct(redact, "text string", "text").alias("new"),
    )
    old = F.col("old")
    changes = {"text": F.col("new.text"), length_column: F.length("new.text")}
    columns = (
        F.coalesce(changes[name], old[name]) if name in changes else old[name]
        for name in docs.columns
    )
    return scanned.select(*columns).toDF(*docs.columns)
