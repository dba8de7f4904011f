"""Reference SQL statements for validating query results in DuckDB.

Each package keeps its statements in a ``sql`` directory. ``{{name}}`` expands to the named statement as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parent


def find_sql_files(*roots: Path) -> dict[str, Path]:
    """Map statement names to SQL files in this library and in the packages under any additional ``roots``."""
    return {
        file.stem: file
        for root in (_PACKAGE_ROOT, *roots)
        for file in sorted(root.glob("*/sql/*.sql"))
    }


def load_sql(name: str, *roots: Path) -> str:
    """Load the named statement, recursively inlining the statements it references."""
    template = find_sql_files(*roots)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1], *roots)})", template
    )
