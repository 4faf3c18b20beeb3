"""DuckDB statements that state what the queries return, used as test oracles.

Each `<name>.sql` file beside this module computes the result of query `name`
over the tables registered as views under their own names. A first line
`-- requires: a, b` makes the statements of `a` and `b` available as common
table expressions, so each statement only spells out its own step.
"""

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@lru_cache(maxsize=None)
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _requires(name: str) -> list[str]:
    first = _text(name).splitlines()[0] if _text(name) else ""
    if not first.startswith("-- requires:"):
        return []
    return [r.strip() for r in first.split(":", 1)[1].split(",") if r.strip()]


def _body(name: str) -> str:
    lines = _text(name).splitlines()
    if lines and lines[0].startswith("-- requires:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str], given: frozenset) -> list[str]:
    for dep in _requires(name):
        if dep not in seen and dep not in given:
            _order(dep, seen, given)
            seen.append(dep)
    return seen


def statement(name: str, given: frozenset = frozenset()) -> str:
    """The full DuckDB statement for query `name`, dependencies inlined.

    Names in `given` are taken as existing tables and are not inlined.
    """
    deps = _order(name, [], frozenset(given))
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    body = _body(name)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
