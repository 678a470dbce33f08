"""A reversible chat template that escapes roles and text to prevent delimiter injection."""

import re
from collections.abc import Iterator

_OPENING, _COLON, _CLOSING = "### ", ": ", "</turn>\n"

# Escape backslashes, and insert a backslash inside runs of `#`, `</turn>` and the special token
# prefix `<|`. In roles, also escape the `: ` separator that terminates the role.
_CONTROL_PATTERN = r"\\|(?<=#)#|(?<=<)(?:/(?=turn>)|\|)"
_IN_TEXT = re.compile(_CONTROL_PATTERN)
_IN_ROLE = re.compile(rf"{_CONTROL_PATTERN}|(?<=:) ")
_ESCAPED_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def render(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as a (header, escaped text, closing delimiter) tuple."""
    return (
        _OPENING + _IN_ROLE.sub(r"\\\g<0>", role) + _COLON,
        _IN_TEXT.sub(r"\\\g<0>", text),
        _CLOSING,
    )


def unescape(text: str) -> str:
    return _ESCAPED_PATTERN.sub(r"\1", text)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse rendered turns into unescaped (role, text) pairs."""
    for turn in formatted.split(_CLOSING)[:-1]:
        role, _, text = turn.removeprefix(_OPENING).partition(_COLON)
        yield unescape(role), unescape(text)
