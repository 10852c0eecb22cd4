"""Choosing columns by name pattern."""

from __future__ import annotations

import re
from collections.abc import Iterable


def matching(columns: Iterable[str], prefix: str | None = None, pattern: str | None = None,
             ignore_case: bool = False) -> list[str]:
    """Names from ``columns`` that start with ``prefix`` and/or match ``pattern``."""
    flags = re.IGNORECASE if ignore_case else 0
    out = []
    for c in columns:
        if prefix is not None:
            if ignore_case:
                if not c.lower().startswith(prefix.lower()):
                    continue
            elif not c.startswith(prefix):
                continue
        if pattern is not None and not re.search(pattern, c, flags):
            continue
        out.append(c)
    return out
