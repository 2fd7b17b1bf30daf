"""Reference SQL kept beside the jobs it describes.

Some jobs have a second, independent statement of their result in plain SQL
over the same tables (registered as views under their table names).  The
test suite runs that SQL on DuckDB and compares it with the Spark result.
Templates use ``$name`` placeholders for run parameters.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def reference_sql(package_file: str, name: str, **params) -> str:
    """Text of ``name``.sql next to ``package_file`` with parameters filled in."""
    text = (Path(package_file).parent / f"{name}.sql").read_text()
    return Template(text).substitute({k: str(v) for k, v in params.items()})
