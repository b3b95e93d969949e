"""Words of a text by plain regular expressions."""

from __future__ import annotations

import re


def words(text, letters_only=False):
    """The words an operator sees, by plain regular expressions."""
    text = text or ""
    if letters_only:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return re.findall(r"[^\x20\x09-\x0D]+", text)
