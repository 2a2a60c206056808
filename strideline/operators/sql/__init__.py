"""DuckDB reference SQL stating what each query returns, over the input tables as views under their names.

Each file is an independent statement of a query's result, written from the
rules rather than from the Spark code, and used by the tests to check it. A
file may read other queries' results by name; it lists them on a first line
``-- uses: a, b``, and :func:`reference_sql` inlines them as common table
expressions so that every statement runs against the input tables alone.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return []
    return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def reference_sql(name: str) -> str:
    """The self-contained reference SQL of query ``name``."""
    order = _order(name, [])
    deps = order[:-1]
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).rstrip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body.rstrip().rstrip(';')}\n)"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
