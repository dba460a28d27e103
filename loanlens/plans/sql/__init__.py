"""SQL statements of some jobs, for cross-checking them in DuckDB.

Each ``<name>.sql`` states what one job computes over the delivered tables,
registered as views under their table names.  A statement whose first line
after its comment starts with a comma continues a WITH clause; the shared
parts it builds on live in their own files.
"""

from __future__ import annotations

from importlib import resources

# Job name -> the shared WITH-clause parts its statement builds on.
_PARTS = {
    "governance_action": ["stored_monitoring_rows"],
    "monitoring_trend": ["stored_monitoring_rows"],
    "latest_known_auc": ["stored_monitoring_rows"],
    "late_arrival_report": [],
    "feed_validation": [],
    "scored_month_pairs": [],
    "registry_importances": [],
    "stream_ledger_state": ["silver_ledger_lines"],
    "score_model_audit": [],
    "model_lookup": [],
    "stream_click_activity": [],
    "stream_score_monitor": [],
    "customer_current_profile": ["silver_attributes_rows"],
    "application_coverage": ["silver_ledger_lines", "silver_attributes_rows"],
    "score_calibration": ["silver_ledger_lines"],
    "score_fairness": ["silver_ledger_lines", "silver_attributes_rows"],
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _code(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def statement(name: str) -> str:
    """The complete DuckDB statement for one job."""
    body = _code(_read(name))
    heads = [_code(_read(p)) for p in _PARTS[name]]
    if body.startswith(","):
        if not heads:
            heads = ["_start AS (SELECT 1)"]
        return "WITH " + ",\n".join(heads) + "\n" + body
    if heads:
        return "WITH " + ",\n".join(heads) + "\n" + body
    return body


def statements() -> dict[str, str]:
    return {name: statement(name) for name in _PARTS}
