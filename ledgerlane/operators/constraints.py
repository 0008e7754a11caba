"""Declared constraints.

Parquet carries no keys, so constraints are declared by the caller, usually
from a catalog table with one row per constraint.  The catalog is metadata
(a few dozen rows) and is read on the driver.
"""

from __future__ import annotations

import fnmatch
import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

PRIMARY, UNIQUE, FOREIGN, CHECK = "P", "U", "R", "C"


@dataclass(frozen=True)
class Constraint:
    name: str
    table: str
    kind: str
    columns: tuple[str, ...]
    ref: str | None = None
    enabled: bool = True
    rule: str | None = None

    @property
    def is_key(self) -> bool:
        return self.kind in (PRIMARY, UNIQUE)


@dataclass(frozen=True)
class Edge:
    """A foreign key resolved to its parent table and columns."""

    name: str
    child: str
    child_columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


def from_catalog(catalog: DataFrame) -> list[Constraint]:
    """Constraints from a catalog table, in the catalog's row order."""
    rows = catalog.collect()
    return [
        Constraint(
            name=r["constraint_name"],
            table=r["table_name"],
            kind=r["constraint_type"],
            columns=tuple(r["columns"] or ()),
            ref=r["ref_constraint"],
            enabled=bool(r["enabled"]),
            rule=r["check_rule"],
        )
        for r in rows
    ]


def by_name(constraints: list[Constraint]) -> dict[str, Constraint]:
    return {c.name: c for c in constraints}


def edge_of(fk: Constraint, constraints: list[Constraint]) -> Edge | None:
    """The parent side of a foreign key, when it references a primary or unique key."""
    parent = by_name(constraints).get(fk.ref or "")
    if parent is None or not parent.is_key:
        return None
    return Edge(fk.name, fk.table, fk.columns, parent.table, parent.columns)


def enabled_edges(constraints: list[Constraint], tables: set[str] | None = None) -> list[Edge]:
    """Enabled foreign keys to a primary or unique key, optionally among ``tables``."""
    out = []
    for c in constraints:
        if c.kind != FOREIGN or not c.enabled:
            continue
        e = edge_of(c, constraints)
        if e is None:
            continue
        if tables is not None and (e.child not in tables or e.parent not in tables):
            continue
        out.append(e)
    return out


def excluding(constraints: list[Constraint], pattern: str | None) -> list[Constraint]:
    """Drop constraints of tables whose name matches a glob ``pattern``."""
    if not pattern:
        return list(constraints)
    return [c for c in constraints if not fnmatch.fnmatchcase(c.table, pattern)]


def with_enabled(constraints: list[Constraint], names: set[str], enabled: bool = True) -> list[Constraint]:
    return [replace(c, enabled=enabled) if c.name in names else c for c in constraints]


def required_columns(constraints: list[Constraint]) -> dict[str, set[str]]:
    """Per table, the columns that an enabled primary key or ``IS NOT NULL`` rule keeps from being NULL."""
    out: dict[str, set[str]] = {}
    for c in constraints:
        not_null = c.kind == CHECK and re.fullmatch(r"\s*\w+\s+IS\s+NOT\s+NULL\s*", c.rule or "", re.IGNORECASE)
        if c.enabled and (c.kind == PRIMARY or not_null):
            out.setdefault(c.table, set()).update(c.columns)
    return out


def parent_first(tables: list[str], edges: list[Edge]) -> list[str]:
    """Tables ordered so every parent comes before its children; cycles stay together
    in input order, and self-references are ignored."""
    remaining = list(tables)
    ordered: list[str] = []
    while remaining:
        ready = [
            t
            for t in remaining
            if not any(e.child == t and e.parent != t and e.parent in remaining for e in edges)
        ]
        if not ready:
            ready = remaining[:1]
        for t in ready:
            ordered.append(t)
            remaining.remove(t)
    return ordered
