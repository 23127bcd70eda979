"""Reference SQL stating what some queries return, one ``<query>.sql`` file each.

Statements are plain SQL over the raw tables registered as views under their
own names.  A file may start with ``-- uses: name, ...`` to build on other
reference statements; they are inlined as common table expressions, so every
returned statement stands alone.  Tests run them in an independent engine and
compare the results with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def _raw_statements() -> dict[str, str]:
    folder = resources.files("martforge.plans").joinpath("sql")
    return {f.name[:-4]: f.read_text(encoding="utf-8")
            for f in folder.iterdir() if f.name.endswith(".sql")}


def _body(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> list[tuple[str, str]]:
    """CTEs ``(name, standalone sql)`` needed by ``name``, dependencies first."""
    if name in seen:
        raise ValueError(f"circular reference SQL: {' -> '.join(seen + (name,))}")
    ctes: list[tuple[str, str]] = []
    match = _USES.search(raw[name])
    for dep in ([d.strip() for d in match.group(1).split(",")] if match else []):
        for item in _expand(dep, raw, seen + (name,)) + [(dep, _standalone(dep, raw, seen + (name,)))]:
            if item[0] not in {n for n, _ in ctes}:
                ctes.append(item)
    return ctes


def _standalone(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    return _body(raw[name]) if not _USES.search(raw[name]) else statement(name, raw, seen)


def statement(name: str, raw: dict[str, str] | None = None, seen: tuple[str, ...] = ()) -> str:
    """The standalone SQL for one query, with the statements it uses inlined."""
    raw = raw or _raw_statements()
    body = _body(raw[name])
    match = _USES.search(raw[name])
    if not match:
        return body
    deps = [d.strip() for d in match.group(1).split(",")]
    ctes = []
    for dep in deps:
        ctes.append(f"{dep} AS (\n{_standalone(dep, raw, seen + (name,))}\n)")
    if re.match(r"(?is)^with\s", body):
        return "WITH " + ",\n".join(ctes) + ",\n" + re.sub(r"(?is)^with\s", "", body, count=1)
    return "WITH " + ",\n".join(ctes) + "\n" + body


def reference_statements() -> dict[str, str]:
    """Query name -> standalone SQL text, for every ``.sql`` file in the ``sql`` folder."""
    raw = _raw_statements()
    return {name: statement(name, raw) for name in sorted(raw)}
