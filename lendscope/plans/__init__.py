"""Jobs built from the operators: feature tables, profiles and models."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


# Jobs that return exactly what another job's statement states.
SAME_RESULT = {
    "bureau_features_csv_round_trip": "bureau_features",
    "installment_features_stream": "installment_features",
    "bureau_balance_stream_rollup": "bureau_balance_features",
}


def result_sql() -> dict[str, str]:
    """SQL statements (DuckDB dialect, raw tables as views) that state what
    some jobs return, keyed by job name; the tests compare jobs with them."""
    statements = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    statements.update({job: statements[same] for job, same in SAME_RESULT.items()})
    return statements
