"""Job settings and a loader for JSON, TOML and YAML settings files."""

import json
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date
from pathlib import Path
from typing import Any

from tillwise.functions.money import CENT_DECIMALS, MAX_DECIMALS
from tillwise.functions.segments import DEFAULT_RULES, SegmentRules
from tillwise.operators.costing import DEFAULT_MARGIN
from tillwise.operators.filters import DEFAULT_FILTER, TransactionFilter

TOP_PAYERS_STATEMENT = """
SELECT customer_id, CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_spent
FROM transactions
GROUP BY customer_id
ORDER BY total_spent DESC NULLS LAST, customer_id NULLS LAST
LIMIT 10
"""

MONTHLY_PAYMENTS_STATEMENT = """
SELECT trunc(transaction_date, 'month') AS month,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS monthly_revenue
FROM transactions
GROUP BY ALL
ORDER BY month NULLS LAST
"""

_SAVED_QUERIES = {
    "top_customers": TOP_PAYERS_STATEMENT,
    "monthly_sales": MONTHLY_PAYMENTS_STATEMENT,
}


@dataclass(frozen=True)
class Settings:
    """Settings for a run. Directories can be on any file system that Spark can read and write."""

    # The directory of input tables, and the landing directory for CSV files from branches.
    data_dir: str = "data"
    raw_dir: str = "data/raw"
    # Directory for tables, results, reports and exports. If unset, each job gets a new directory under
    # spark.checkpoint.dir. Set it so that reruns overwrite previous output and streams can resume.
    output_dir: str | None = None
    # Table name used to store loaded CSV data and to reference it in SQL.
    sales_table: str = "retail_sales"
    # The last day of the reporting period. Recency is measured from this date, and models are evaluated on
    # the period just before it.
    as_of: date = date(2024, 12, 31)
    default_margin: float = DEFAULT_MARGIN
    # Decimal places for monetary amounts in the standard analyses, reports and profit queries.
    money_decimals: int = CENT_DECIMALS
    filters: TransactionFilter = DEFAULT_FILTER
    segments: SegmentRules = DEFAULT_RULES
    # expire_customer_data removes the personal data of customers inactive for more than this many days.
    retention_days: int = 365
    # Alert threshold for daily revenue, as a multiple of the typical deviation from expected revenue.
    alert_deviations: float = 5
    # Maximum number of files per micro-batch, so that a large backlog is committed incrementally.
    files_per_batch: int = 10_000
    # Named Spark SQL statements. Queries from a settings file are merged with these defaults.
    saved_queries: Mapping[str, str] = field(default_factory=_SAVED_QUERIES.copy)
    # Spark options for the session created by the CLI.
    spark: Mapping[str, str] = field(default_factory=dict)
    log_level: str = "INFO"
    # If set, logs are also appended to this file on the machine that runs the command.
    log_file: str | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.default_margin <= 1:
            raise ValueError("default_margin must be between 0 and 1")
        if self.money_decimals not in range(CENT_DECIMALS, MAX_DECIMALS + 1):
            raise ValueError(
                f"money_decimals must be between {CENT_DECIMALS} and {MAX_DECIMALS}"
            )
        if self.retention_days < 0 or self.alert_deviations < 0:
            raise ValueError("retention_days and alert_deviations must not be negative")
        if self.files_per_batch < 1:
            raise ValueError("files_per_batch must be at least 1")
        if not self.sales_table.isidentifier():
            raise ValueError(
                "sales_table must consist of letters, digits and underscores"
            )


DEFAULT_SETTINGS = Settings()


def parse_day(value: str | date) -> date:
    """Parse a date from a ``date`` object, a yyyy-MM-dd string or the literal ``today``."""
    return date.today() if value == "today" else date.fromisoformat(str(value))


def load_settings(path: str | Path) -> Settings:
    """Load a settings file. Missing keys use their defaults, and unknown keys raise ``ValueError``."""
    config = _validate_section(Settings, _parse_settings_file(Path(path)) or {})
    if "as_of" in config:
        config["as_of"] = parse_day(config["as_of"])
    for key, section_cls in (
        ("filters", TransactionFilter),
        ("segments", SegmentRules),
    ):
        config[key] = section_cls(**_validate_section(section_cls, config.get(key, {})))
    config["saved_queries"] = {**_SAVED_QUERIES, **config.get("saved_queries", {})}
    return Settings(**config)


def _parse_settings_file(path: Path) -> Any:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    if path.suffix == ".toml":
        return tomllib.loads(text)
    if path.suffix in (".yaml", ".yml"):
        try:
            import yaml
        except ImportError as error:
            raise ValueError(
                "YAML settings need the package pyyaml; JSON and TOML need nothing"
            ) from error
        return yaml.safe_load(text)
    raise ValueError(f"settings must be a .json, .toml or .yaml file: {path}")


def _validate_section(section_cls: type, config: Any) -> dict[str, Any]:
    if not isinstance(config, Mapping):
        raise ValueError(
            f"expected names with values for {section_cls.__name__}, but found {config!r}"
        )
    if unknown_keys := sorted(
        set(config) - {section_field.name for section_field in fields(section_cls)}
    ):
        raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
    return {key: _frozen(value) for key, value in config.items()}


def _frozen(value: Any) -> Any:
    return tuple(map(_frozen, value)) if isinstance(value, list) else value
