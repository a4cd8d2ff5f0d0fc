"""Reference SQL, in DuckDB's dialect, defining each job's expected output from the staging tables.

The statements favour clarity over speed. They are stored in `sql` folders next to the jobs, and
the tests compare each job's output with the result of its statement.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def read_statements(*folders: Path) -> dict[str, str]:
    """Read the `.sql` files in `folders` as runnable statements, keyed by file stem."""
    paths = sorted(path for folder in folders for path in folder.glob("*.sql"))
    return {path.stem: prepend_shared_views(path.read_text()) for path in paths}


def library_statements() -> dict[str, str]:
    """Return the reference SQL statements for the library's reports and loads."""
    return read_statements(*PACKAGE_DIR.glob("*/sql"))


def prepend_shared_views(statement: str) -> str:
    """Prepend a CTE for each shared view that the statement references."""
    ctes = [
        f"{view.stem} AS (\n{view.read_text()})"
        for view in sorted((PACKAGE_DIR / "sql").glob("*.sql"))
        if re.search(rf"\b(FROM|JOIN) {view.stem}\b", statement)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
