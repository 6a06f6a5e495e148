"""Parse licenses from SPDX expressions such as ``(MIT OR Apache-2.0) AND GPL-2.0+ WITH Bison-exception-2.2``."""

from __future__ import annotations

import re
from collections.abc import Iterator

TAG = "SPDX-License-Identifier"
_NAME = rb"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?"
_OPERAND_PATTERN = rb"(?P<license>%s)(?:[ \t]+WITH[ \t]+(?P<exception>%s))?" % (
    _NAME,
    _NAME,
)
_FIRST_OPERAND = re.compile(rb"[ \t]*:[ \t(]*" + _OPERAND_PATTERN, re.IGNORECASE)
_NEXT_OPERAND = re.compile(
    rb"[ \t)]+(?:AND|OR)[ \t(]+" + _OPERAND_PATTERN, re.IGNORECASE
)


def parse_operands(text: bytes, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Yield each license, including any exception, and its byte range from the expression after an SPDX tag.

    ``start`` is the offset at which the tag ends. ``AND`` and ``OR`` are not distinguished.
    """
    match = _FIRST_OPERAND.match(text, start, end)
    while match:
        yield b" WITH ".join(filter(None, match.groups())).decode(), match.start(
            "license"
        ), match.end()
        match = _NEXT_OPERAND.match(text, match.end(), end)
