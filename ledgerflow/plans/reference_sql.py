"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``sql/<name>.sql`` file is one statement over the raw tables registered as views
under their own names. ``{star}`` expands to the shared definitions of the cleaned
tables in ``sql/star.sql``. ``{star_latest}`` builds them from the latest version of each
order (``sql/latest_orders.sql``) instead of the first deliveries, ``{star_history}`` from
every version that was ever current (``sql/order_spans.sql``). ``sql/macros.sql`` defines
the text and date helpers and must run first on the same connection. Tests compare the
Spark results with these.
"""

from __future__ import annotations

from importlib import resources


# Other rows that the cleaned tables can be built from.
_ORDER_VERSIONS = {"{star_latest}": "latest_orders", "{star_history}": "order_spans"}


def _read(name: str) -> str:
    return resources.files("ledgerflow.plans").joinpath("sql", f"{name}.sql").read_text()


def macros() -> str:
    return _read("macros")


def available() -> list[str]:
    folder = resources.files("ledgerflow.plans").joinpath("sql")
    shared = {"star", "macros", *_ORDER_VERSIONS.values()}
    return sorted({p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")} - shared)


def reference_sql(name: str) -> str:
    """The statement for report ``name``, with shared definitions expanded."""
    return expand(_read(name))


def expand(text: str) -> str:
    """A statement with its ``{star}``, ``{star_latest}`` or ``{star_history}`` written out."""
    star = _strip_comments(_read("star"))
    for placeholder, name in _ORDER_VERSIONS.items():
        if placeholder in text:
            versions = _strip_comments(_read(name))
            text = text.replace(placeholder, versions + "\n" + star.replace("FROM shop_orders AS o", "FROM latest_orders AS o"))
    return text.replace("{star}", star)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
