"""Reference SQL for the jobs, by query name.

Each statement runs in DuckDB over views named after the landed tables and
states what the job of the same name returns.  The statements live beside
the code they describe; this module only collects them.
"""

from __future__ import annotations

from carbonlens.operators import emblems_sql, facts_sql, indicators_sql, territories_sql
from carbonlens.plans import documents_sql, outlook_sql
from carbonlens.sources import cube_sql, sheets_sql

ORACLE_SQL: dict[str, str] = {
}
