"""DataFrame -> DataFrame building blocks shared by the jobs."""

from armada.operators.acceptance import FileDecisions, decide_files
from armada.operators.constraints import audit_table, duplicate_key_rows
from armada.operators.hot_keys import hot_keys, spread_join
from armada.operators.latest import latest_per_key
from armada.operators.upsert import RepeatedKeys, assert_unique_keys, upsert

__all__ = [
    "FileDecisions",
    "RepeatedKeys",
    "assert_unique_keys",
    "audit_table",
    "decide_files",
    "duplicate_key_rows",
    "hot_keys",
    "latest_per_key",
    "spread_join",
    "upsert",
]
