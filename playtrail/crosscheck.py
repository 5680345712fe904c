"""DuckDB reference queries for validating job results independently of Spark.

Each statement is a file in the `sql` directory next to its job's code and references the dataset's
tables by name. The queries favour clarity over scalability. A `{{name}}` placeholder expands to
the statement with that name.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_statements(*extra_roots: Path) -> dict[str, str]:
    """Load the SQL in the package and `extra_roots`, keyed by name, with placeholders expanded."""
    files = (
        file
        for root in (_PACKAGE, *extra_roots)
        for file in root.glob("*/sql/**/*.sql")
    )
    templates = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: "\n" + expand(match[1]), templates[name]
        )

    return {name: expand(name) for name in templates}
