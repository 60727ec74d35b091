"""Find candidate PII spans in text. Every search runs in time linear in the text length."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.texts import apply_text_udf

# Spans of these kinds that match a strict pattern and pass validation are *base* spans, which no model can reject.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "secret", "name", "address")
CONTEXT_CHARACTERS = 40
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
            "checked": pa.bool_(),
        }
        | dict.fromkeys(("before", "surface", "after"), pa.string())
    )
)
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_SECRET_NAMES = "password|passwd|pwd|secret|token|key"
_RANDOM_TOKEN_PATTERN = r"(?<![\w-])(?=[\w-]{20})(?=[0-9_-]*+[A-Za-z])(?=[A-Za-z_-]*+[0-9]|[A-Z]{20}\b)[\w-]+"
_CAPITALIZED_WORD_PATTERN = "[A-ZÀ-Þ][a-zß-ÿ]+"
# Every candidate below requires one of these matches, so texts without any can be skipped.
_PREFILTER_PATTERN = rf"[0-9@]|:[0-9a-fA-F:]|[(\[]at[)\]]|[A-Z]{{20}}|{_CAPITALIZED_WORD_PATTERN} [A-ZÀ-Þ]|(?i:{_SECRET_NAMES})\W? ?[=:]"


def _extract_digits(surface: str) -> list[int]:
    return [int(character) for character in surface if character in string.digits]


def _passes_luhn(surface: str) -> bool:
    digits = _extract_digits(surface)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _has_valid_octets(surface: str) -> bool:
    return all(int("0" + octet.lstrip("0")[:4]) <= 255 for octet in surface.split("."))


def _has_valid_phone_length(surface: str) -> bool:
    return 9 <= len(_extract_digits(surface)) <= 15


def _is_ipv6(surface: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(surface))
    except ValueError:
        return False


def _passes_mod_97(surface: str) -> bool:
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in (surface[4:] + surface[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


# Entries are (kind, pattern, validator). Card numbers have at least 13 digits, so shorter runs are not matched.
_STRICT_PATTERNS = (
    ("ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _has_valid_octets),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9]){12,}"), _passes_luhn),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _has_valid_phone_length),
)
# If a pattern has a capture group, the group defines the span.
_LOOSE_PATTERNS = (
    (
        "email",
        re.compile(
            r"\b[\w.]{1,64}+ ?[(\[]at[)\]] ?[\w-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]++)+"
        ),
        None,
    ),
    (
        "ip",
        re.compile(r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}(?![\w:])"),
        _is_ipv6,
    ),
    ("card", re.compile(r"\b(?:[0-9]{4}[ -]?){3}[0-9]{4}\b"), _passes_luhn),
    (
        "phone",
        re.compile(
            r"(?<!\w)(?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        ),
        None,
    ),
    ("phone", re.compile(r"(?<![\w.-])0[1-9](?:[ ./-]?[0-9]){7,10}\b"), None),
    (
        "account",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
        _passes_mod_97,
    ),
    ("account", re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"), None),
    (
        "secret",
        re.compile(rf"""(?i:{_SECRET_NAMES})["']? ?[=:] ?["']?([^\s"',;]{{6,}})"""),
        None,
    ),
    ("secret", re.compile(_RANDOM_TOKEN_PATTERN, re.ASCII), None),
    (
        "name",
        re.compile(
            rf"\b(?=({_CAPITALIZED_WORD_PATTERN} {_CAPITALIZED_WORD_PATTERN})\b)"
        ),
        None,
    ),
    (
        "address",
        re.compile(rf"\b[0-9]{{1,5}}(?: {_CAPITALIZED_WORD_PATTERN}){{2,4}}\b"),
        None,
    ),
)


def find_candidates() -> Column:
    """Return an array of candidate spans in the full ``text``, with end-exclusive code point offsets.

    ``checked`` holds the result of the kind's checksum or range check, if it has one. Non-base candidates that
    overlap a base span are dropped.
    """
    return apply_text_udf(
        _find_candidates_batch, from_arrow_type(_CANDIDATES_TYPE).simpleString()
    )


def _find_candidates_batch(texts: pa.Array) -> pa.Array:
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return pa.array(
        [
            list(_find_candidates_in_text(text.as_py())) if is_match else []
            for text, is_match in zip(texts, prefilter_mask)
        ],
        _CANDIDATES_TYPE,
    )


def _find_candidates_in_text(text: str) -> Iterator[tuple]:
    candidates = {
        ("email", start, end): (True, None) for start, end in _find_email_spans(text)
    }
    for patterns, is_strict in ((_STRICT_PATTERNS, True), (_LOOSE_PATTERNS, False)):
        for kind, pattern, validator in patterns:
            for match in pattern.finditer(text):
                is_valid = validator and validator(match[0])
                candidates.setdefault(
                    (kind, *match.span(pattern.groups)),
                    (is_strict and is_valid, is_valid),
                )
    base_mask = bytearray(len(text))
    for (_, start, end), (is_base, _) in candidates.items():
        if is_base:
            base_mask[start:end] = b"\1" * (end - start)
    for (kind, start, end), (is_base, is_valid) in candidates.items():
        if is_base or 1 not in base_mask[start:end]:
            before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
            after = text[end : end + CONTEXT_CHARACTERS]
            yield kind, start, end, is_base, is_valid, before, text[start:end], after


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the leftmost non-overlapping email spans, anchoring on ``@`` to avoid scanning any word twice."""
    offset = 0
    for domain_match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = offset + len(
            text[offset : domain_match.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        offset = domain_match.start()
        if start < domain_match.start():
            yield start, domain_match.end()
            offset = domain_match.end()
