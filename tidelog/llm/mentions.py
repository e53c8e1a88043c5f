"""Detect fixed-format PII and other PII candidates within a single text.

All scans run in linear time on any input. Offsets are in code points, and ends are exclusive.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

# The kind for negative examples: values that look like PII but are known not to be.
HARMLESS = "harmless"

MIN_CANDIDATE_CHARS = 6
CONTEXT_CHARS = 48
LONG_RUN_CHARS = 16

_ANCHOR_RE = re.compile(r"[0-9@]")
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_REGEXES = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Matches short space-separated digit groups, or a single token with internal punctuation.
_CANDIDATE_RE = re.compile(
    r"[+(]?[0-9]{1,6}+\)?(?:[.-][0-9]{1,6}+){0,3} \(?[0-9]{1,6}+\b\)?(?:[ .-]\(?[0-9]{1,6}+\b\)?)*+"
    r"|[+@]?[A-Za-z0-9]++(?:[._@/+-][A-Za-z0-9]++)*+"
)
_DATE_OR_AMOUNT_RE = re.compile(
    r"[12][0-9]{3}([/.-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([/.-])[0-3]?[0-9]\2[12][0-9]{3}"
    r"|[0-9]++\.[0-9]{1,2}"
)
# Keywords that precede a credential.
_SECRET_KEYWORD_RE = re.compile(
    r"(?:password|passwd|passphrase|secret|token|(?:api|access|secret|private)[_-]?key)"
    r"[\"']?\s*[:=]\s*[\"']?$|\bbearer\s+$"
)
_QUOTED_ASSIGNMENT_RE = re.compile(r"""[:=][ \t]*+(?:"([^\s"]++)"|'([^\s']++)')""")

_CONTEXT_WORDS_RE = re.compile(r"(\W*+[^\W\d]++)(\W++[^\W\d]++)?")
_ALNUM_RUN_RE = re.compile(r"[A-Za-z0-9]+")
_HEX_RE = re.compile(r"[0-9a-f]+")


class Mention(NamedTuple):
    start: int
    end: int
    base: bool
    seed_kind: str | None
    value: str
    patterns: list[str]


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield base spans by kind and start, then quoted secrets, then candidates outside those spans.

    A candidate must contain a digit or an @ and have at least `MIN_CANDIDATE_CHARS` characters,
    which excludes ordinary words.
    """
    has_anchor = _ANCHOR_RE.search(text)
    spans = [
        *(find_base_spans(text) if has_anchor else ()),
        *_find_quoted_secrets(text),
    ]
    for kind, start, end in spans:
        patterns = extract_patterns(text, start, end)
        yield Mention(start, end, kind in BASE_KINDS, kind, text[start:end], patterns)
    if not has_anchor:
        return
    for start, end in _find_candidates(text, sorted(span[1:] for span in spans)):
        kind = _infer_seed_kind(text[start:end], _get_left_context(text, start))
        yield Mention(
            start, end, False, kind, text[start:end], extract_patterns(text, start, end)
        )


def find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost non-overlapping matches that are valid."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()
    for kind, pattern in _NUMBER_REGEXES.items():
        valid_matches = (
            match for match in pattern.finditer(text) if _is_valid_match(kind, match[0])
        )
        yield from ((kind, *match.span()) for match in valid_matches)


def extract_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's lexical patterns: its shape and one or two context words on either side."""
    patterns = ["shape: " + _ALNUM_RUN_RE.sub(_get_token_shape, text[start:end])]
    if left_match := _CONTEXT_WORDS_RE.match(_get_left_context(text, start)[::-1]):
        patterns += [
            f"{words[::-1]}<>" for words in sorted({left_match[1], left_match[0]})
        ]
    if right_match := _CONTEXT_WORDS_RE.match(
        text[end : end + CONTEXT_CHARS].partition("\n")[0].lower()
    ):
        patterns += [f"<>{words}" for words in sorted({right_match[1], right_match[0]})]
    return patterns


def _find_quoted_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield quoted secrets. Quotes delimit the value, so it may have any symbols and no digits."""
    if '"' not in text and "'" not in text:
        return
    for match in _QUOTED_ASSIGNMENT_RE.finditer(text):
        start, end = match.span(match.lastindex)
        if end - start >= MIN_CANDIDATE_CHARS and _SECRET_KEYWORD_RE.search(
            _get_left_context(text, start)
        ):
            yield SECRET, start, end


def _find_candidates(
    text: str, excluded_spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield candidates outside `excluded_spans`, tokenizing only lines with a digit or an @."""
    pos = 0
    for span_start, span_end in [*excluded_spans, (len(text), len(text))]:
        while pos < span_start and (anchor := _ANCHOR_RE.search(text, pos, span_start)):
            scan_start = max(pos, text.rfind("\n", pos, anchor.start()))
            line_end = text.find("\n", anchor.end(), span_start)
            pos = span_start if line_end < 0 else line_end
            for token in _CANDIDATE_RE.finditer(text, scan_start, pos):
                if len(token[0]) >= MIN_CANDIDATE_CHARS and _ANCHOR_RE.search(token[0]):
                    yield token.span()
        pos = max(pos, span_end)


def _infer_seed_kind(value: str, left_context: str) -> str | None:
    """Return a candidate's kind if certain. Rechecks formats: base scans miss adjacent numbers."""
    if _SECRET_KEYWORD_RE.search(left_context):
        return SECRET
    matched_kinds = [
        kind for kind, pattern in _NUMBER_REGEXES.items() if pattern.fullmatch(value)
    ]
    for kind in matched_kinds:
        if _is_valid_match(kind, value):
            return kind
    failed_validation = (
        "ip" in matched_kinds
        or "card" in matched_kinds
        and 13 <= len(_extract_digits(value)) <= 19
    )
    return (
        HARMLESS if failed_validation or _DATE_OR_AMOUNT_RE.fullmatch(value) else None
    )


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = _extract_digits(value)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return 13 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _luhn_sum(digits: str) -> int:
    weighted_digits = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(number, 10)) for number in weighted_digits)


def _get_left_context(text: str, start: int) -> str:
    return text[max(0, start - CONTEXT_CHARS) : start].rpartition("\n")[2].lower()


def _get_token_shape(found: re.Match) -> str:
    token = found[0]
    if token.isdigit():
        return f"9{{{len(token)}}}"
    if token.isalpha():
        return "A" if token.isupper() else "a"
    char_class = (
        "hex" if _HEX_RE.fullmatch(token) else "A9" if token.isupper() else "a9"
    )
    return f"[{char_class} long]" if len(token) >= LONG_RUN_CHARS else f"[{char_class}]"
