"""The ``.sql`` files beside the jobs, which state their results a second time for DuckDB. The tests compare the two.

A file may build on others by naming them in a line such as ``-- uses: valid_requests, accounts_in_scope``.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_spec_files(*more_folders: Path) -> dict[str, Path]:
    """The library's SQL files, and those in further folders, by name."""
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *more_folders)
        for path in folder.rglob("*.sql")
    }


def load_sql_spec(name: str, *more_folders: Path) -> str:
    """One self-contained statement over views named like the source tables."""
    files = find_spec_files(*more_folders)
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        text = files[part].read_text(encoding="utf-8")
        for line in text.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for used in line.removeprefix(_USES_DIRECTIVE).split(","):
                    include(used.strip())
        parts.setdefault(part, text)

    include(name)
    return (
        "WITH "
        + ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
        + f"\nSELECT * FROM {name}"
    )
