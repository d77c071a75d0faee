"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is the body of one query; its ``-- needs:`` line
names shared building blocks in ``fragments/`` (the cohort flag, the
current register, the typed fields, the dimensions and the fact).
``reference_sql(name)`` assembles one self-contained statement over the
register tables registered as views under their own names.  The tests run
these statements with DuckDB and compare their rows with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

HERE = Path(__file__).parent
FRAGMENTS = HERE / "fragments"
_NEEDS = re.compile(r"^--\s*needs:\s*(.*)$", re.MULTILINE)
_TEMPLATE = re.compile(r"^--\s*template:\s*(\S+)\s+(\S+)\s*$", re.MULTILINE)


def _read(path: Path) -> str:
    return path.read_text(encoding="utf-8")


def _needs(text: str) -> list[str]:
    return [n for m in _NEEDS.findall(text) for n in m.split()]


@lru_cache(maxsize=None)
def _fragment(name: str) -> str:
    text = _read(FRAGMENTS / f"{name}.sql")
    m = _TEMPLATE.search(text)
    if m:
        template, source = m.groups()
        text = text + "\n" + _read(FRAGMENTS / f"{template}.template").replace("@SRC@", source)
    return text


def _order(names: list[str], seen: dict[str, None]) -> None:
    for n in names:
        if n in seen:
            continue
        _order(_needs(_fragment(n)), seen)
        seen[n] = None


def _strip_comments(text: str) -> str:
    return "\n".join(l for l in text.splitlines() if not l.lstrip().startswith("--")).strip()


def available(folder: Path | str | None = None) -> list[str]:
    """Names of the queries that have reference SQL (in ``folder``, default this package)."""
    return sorted(p.stem for p in Path(folder or HERE).glob("*.sql"))


def reference_sql(name: str, folder: Path | str | None = None) -> str:
    """One DuckDB statement computing query ``name`` from the register tables.

    ``folder`` holds the query's body when it lives outside this package; its
    building blocks still come from ``fragments/``.
    """
    body = _read(Path(folder or HERE) / f"{name}.sql")
    seen: dict[str, None] = {}
    _order(_needs(body), seen)
    ctes = [f"{n} AS (\n{_strip_comments(_fragment(n))}\n)" for n in seen]
    main = _strip_comments(body)
    if main[:5].upper() == "WITH ":
        ctes.append(main[5:])
        return "WITH " + ",\n".join(ctes)
    return ("WITH " + ",\n".join(ctes) + "\n" + main) if ctes else main
