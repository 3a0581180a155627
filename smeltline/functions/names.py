"""Quote, escape and sanitize names for use in SQL, glob patterns and table schemas."""

import itertools
import re
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Backtick-quote an identifier so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return the names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def string_literal(text: str) -> str:
    """Escape text as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def sanitize_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Convert ``name`` to a catalog-safe column name that does not collide with existing names.

    Catalogs are case-insensitive, so ``Price`` becomes ``Price_2`` if ``price`` already exists.
    """
    base_name = re.sub(r"\W", "_", name) or "unnamed"
    used_names = {existing.lower() for existing in existing_names}
    candidates = itertools.chain(
        [base_name], (f"{base_name}_{n}" for n in itertools.count(2))
    )
    return next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
