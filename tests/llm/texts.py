"""Plain Python versions of what the operators read from a text."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def words(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return WORD.findall((text or "").translate(LOWER))
