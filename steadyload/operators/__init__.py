"""Table setup, write modes, merge and repeatability checks."""
from steadyload.operators.merge import MergeKeyError, MergeReport, merged, upsert
from steadyload.operators.tables import create_if_absent, drop_table, ensure_schema, ensure_table
from steadyload.operators.writes import (
    append,
    insert_by_position,
    replace_partition,
    replace_partitions,
    replace_table,
    stage,
)

__all__ = [
    "MergeKeyError",
    "MergeReport",
    "append",
    "create_if_absent",
    "drop_table",
    "ensure_schema",
    "ensure_table",
    "insert_by_position",
    "merged",
    "replace_partition",
    "replace_partitions",
    "replace_table",
    "stage",
    "upsert",
]
