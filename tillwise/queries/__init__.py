"""Entry points for all analyses and jobs. Each takes a Spark session and a folder of input tables.

Run them with ``python -m tillwise query NAME``. Queries that depend on settings take them as an optional
third argument. Where a query can be expressed in SQL, ``sql/NAME.sql`` provides an independent reference
implementation in DuckDB's dialect; the tests compare the two.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Return the available SQL statements keyed by name, with ``{{name}}`` placeholders expanded as subqueries."""
    paths = resources.files(__name__).joinpath("sql").iterdir()
    templates = {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }

    def render_sql(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"({render_sql(match[1])})", templates[name]
        )

    return {name: render_sql(name) for name in sorted(templates)}
