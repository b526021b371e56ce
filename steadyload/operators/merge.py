"""Keyed merge (upsert, selective update, delete) on Parquet tables.

Parquet tables have no ``MERGE``; a merge here is a join and a partition
overwrite:

1. The batch is staged to shared storage (fixed rows, cut lineage) and
   checked in one aggregation: a null or repeated key rejects it before
   anything is written.
2. Target rows whose key is in the batch are found with an inner join. A
   bit pattern of the batch's keys first rules out nearly all other rows
   where they are stored, so neither the target is shuffled nor the batch
   sent to every executor. Only matching rows leave the join, and they are
   staged: batch keys not among them are new.
3. Matched rows get the update expressions (or are dropped when the batch
   row is a delete); unmatched batch rows are mapped through the insert
   expressions. These changed rows are staged; they are batch-sized.
4. Affected partitions are those the matched rows came from plus those the
   changed rows go to (a row may move to another day). Only those are read
   again and rewritten: their untouched rows plus the changed rows go
   through one dynamic partition overwrite, which swaps partitions only after
   the whole job succeeded. An affected partition left with no rows is
   emptied explicitly. An unpartitioned table is rewritten whole and then
   switched to its new files.

The changed rows can be kept, with the target rows they replaced. Summaries,
indexes and an undo are then brought up to date from the change alone.

Semantics follow SQL ``MERGE ... WHEN MATCHED UPDATE ... WHEN NOT MATCHED
INSERT`` with an ``=`` condition, except that null and repeated batch keys
are rejected: a null key would be re-inserted by every run, and a repeated
key has no single answer. Every copy of a repeated target key is updated.
A null in the batch overwrites the stored value.

Partitions are swapped one at a time, so a crash during the swap can lose
untouched rows of the partition at hand, or leave a moved row in both places.
A rerun does not repair that; restore the affected partitions first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyload.operators.keysets import KeySet, key_set
from steadyload.operators.tables import table_partition_columns
from steadyload.operators.writes import (
    aligned,
    empty_partition,
    replace_partitions,
    stage,
    staging,
    switch_table,
    write_copy,
)
from steadyload.workspace import remove_folder

_ACTION = "__merge_action"
_BEFORE = "__merge_before"
_DELETE = "__merge_delete"


class MergeKeyError(ValueError):
    """The batch has a null or repeated merge key."""


@dataclass(frozen=True)
class MergeReport:
    """What a merge did.

    ``changes``, if kept, has one row per target row written or removed:
    ``action`` (updated, inserted or deleted), ``before`` and ``after``, the
    whole row each time, null where there is none.
    """

    batch_rows: int
    updated: int
    inserted: int
    deleted: int
    partitions: int
    changes: DataFrame | None = field(default=None, compare=False, repr=False)


def source(column: str) -> Column:
    """A batch column inside update and insert expressions."""
    return F.col(f"s.`{column}`")


def target(column: str) -> Column:
    """A target column inside update expressions."""
    return F.col(f"t.`{column}`")


def check_keys(batch: DataFrame, keys: Sequence[str]) -> int:
    """Row count of ``batch``; raises when a key is null or repeated."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    row = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null).alias("null_keys"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("keys"),
    ).first()
    if row["null_keys"]:
        raise MergeKeyError(f"{row['null_keys']} batch rows have a null key {list(keys)}")
    if row["keys"] != row["rows"]:
        raise MergeKeyError(f"{row['rows'] - row['keys']} batch rows repeat a key {list(keys)}")
    return row["rows"]


def _join_condition(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [target(k) == source(k) for k in keys])


def changed_rows(
    target_df: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column],
    insert: Mapping[str, Column] | None = None,
    delete_when: Column | None = None,
    fix: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """The rows a merge writes or removes, with an action column.

    One row per matched target row (``updated``, or ``deleted`` when the batch
    row is a delete) and one per unmatched batch row that is not a delete
    (``inserted``). Columns are the target's, plus ``__merge_action`` and, as
    ``__merge_before``, the target row as it was. Both kinds need the matched rows: ``fix`` may write them down, which saves a
    second scan of the target.
    """
    columns = target_df.columns
    batch_columns = set(batch.columns)
    flagged = batch.withColumn(_DELETE, F.coalesce(delete_when, F.lit(False)) if delete_when is not None else F.lit(False))
    insert = dict(insert or {})
    for c in columns:
        if c not in insert:
            insert[c] = source(c) if c in batch_columns else F.lit(None)
    t = target_df.alias("t")
    s = flagged.alias("s")
    matched = t.join(s, _join_condition(keys), "inner")
    key_columns = [f"__merge_key_{i}" for i in range(len(keys))]
    updated = fix(matched.select(
        *[
            F.when(source(_DELETE), target(c)).otherwise(update.get(c, target(c))).alias(c)
            for c in columns
        ],
        F.when(source(_DELETE), F.lit("deleted")).otherwise(F.lit("updated")).alias(_ACTION),
        F.struct(*[target(c).alias(c) for c in columns]).alias(_BEFORE),
        *[source(k).alias(column) for k, column in zip(keys, key_columns)],
    ))
    matched_keys = updated.select(*[F.col(column).alias(k) for k, column in zip(keys, key_columns)]).distinct()
    unmatched = flagged.join(matched_keys, list(keys), "left_anti").alias("s")
    inserted = unmatched.filter(~source(_DELETE)).select(
        *[insert[c].cast(target_df.schema[c].dataType).alias(c) for c in columns],
        F.lit("inserted").alias(_ACTION),
        F.lit(None).cast(target_df.schema).alias(_BEFORE),
    )
    return updated.drop(*key_columns).unionByName(inserted)


def merged(
    target_df: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column],
    insert: Mapping[str, Column] | None = None,
    delete_when: Column | None = None,
) -> DataFrame:
    """The target after the merge, as a DataFrame (nothing is written)."""
    changes = changed_rows(target_df, batch, keys, update, insert, delete_when)
    untouched = target_df.join(batch.select(*keys), list(keys), "left_anti")
    return untouched.unionByName(
        changes.filter(F.col(_ACTION) != "deleted").drop(_ACTION, _BEFORE)
    )


def upsert(
    batch: DataFrame,
    table: str,
    keys: Sequence[str],
    update: Mapping[str, Column],
    insert: Mapping[str, Column] | None = None,
    delete_when: Column | None = None,
    derive: Callable[[DataFrame], DataFrame] | None = None,
    keep_changes: bool = False,
    key_partitions: DataFrame | None = None,
) -> MergeReport:
    """Merge ``batch`` into catalog table ``table`` on ``keys``.

    ``update`` maps target columns to expressions over ``source(...)`` and
    ``target(...)``; unlisted columns keep their stored value. ``insert``
    maps target columns for new keys (default: the batch column of the same
    name). ``delete_when`` marks batch rows that remove their match and are
    never inserted. ``derive`` recomputes columns stored only for layout,
    such as a partition column computed from a business column.

    ``keep_changes`` puts the changed rows into the report. ``key_partitions``
    says which partitions hold which keys (columns: keys and partition columns);
    without it, the target's own keys are searched.
    """
    spark = batch.sparkSession
    with staging(spark) as keep:
        staged_batch = keep(batch, "merge-batch")
        rows = check_keys(staged_batch, keys)
        stored = spark.table(table)
        parts = table_partition_columns(spark, table)
        batch_keys = key_set(staged_batch.select(*keys), rows, stored, keep)
        if parts and rows:
            # Only the partitions holding a batch key are read whole afterwards.
            known = stored if key_partitions is None else key_partitions
            near = batch_keys.maybe(known.select(*keys, *parts))
            found = near.join(batch_keys.shuffled(batch_keys.keys), list(keys)).select(*parts).distinct()
            old_parts = [tuple(r) for r in found.collect()]
            candidates = stored.filter(_partition_filter(parts, old_parts))
        else:
            old_parts, candidates = [], stored if rows else stored.filter(F.lit(False))

        changes = changed_rows(batch_keys.maybe(candidates), batch_keys.shuffled(staged_batch), keys, update, insert, delete_when, lambda df: keep(df, "merge-matched"))
        if derive is not None:
            changes = derive(changes)
        changes = changes.select(*stored.columns, _ACTION, *([_BEFORE] if keep_changes else []))
        changes = (stage if keep_changes else keep)(changes, "merge-changes")
        # One small aggregation gives the action counts and the partitions the
        # changed rows go to.
        summary = changes.groupBy(_ACTION, *parts).agg(F.count(F.lit(1)).alias("n")).collect()
        counts = dict.fromkeys(("updated", "inserted", "deleted"), 0)
        for r in summary:
            counts[r[_ACTION]] += r["n"]
        new_parts = {tuple(r[c] for c in parts) for r in summary if r[_ACTION] != "deleted"}
        affected = 0
        if summary:
            written = changes.filter(F.col(_ACTION) != "deleted").select(*stored.columns)
            affected = replace_keys(table, batch_keys, written, set(old_parts), new_parts)
        return MergeReport(batch_rows=rows, partitions=affected, changes=_as_change_set(changes) if keep_changes else None, **counts)


def _as_change_set(changes: DataFrame) -> DataFrame:
    columns = [c for c in changes.columns if c not in (_ACTION, _BEFORE)]
    after = F.when(F.col(_ACTION) != "deleted", F.struct(*columns))
    return changes.select(F.col(_ACTION).alias("action"), F.col(_BEFORE).alias("before"), after.alias("after"))


def replace_keys(table: str, keys: KeySet, rows: DataFrame, old_parts: set[tuple], new_parts: set[tuple]) -> int:
    """Put ``rows`` in the place of all rows with one of ``keys``; returns the number of partitions rewritten.

    ``old_parts`` are the partitions that may hold a key, ``new_parts`` those
    that ``rows`` go to. On an unpartitioned table both are empty.
    """
    spark = rows.sparkSession
    stored, parts = spark.table(table), table_partition_columns(spark, table)
    if not parts:
        content = keys.without(stored).unionByName(rows)
        remove_folder(spark, switch_table(spark, table, write_copy(content, table)))
        return 1

    affected = sorted(old_parts | new_parts, key=repr)
    kept = keys.without(stored.filter(_partition_filter(parts, affected)))
    replace_partitions(kept.unionByName(rows), table)

    # A partition whose every row was deleted or moved away is not part of
    # the overwrite above; empty it.
    vacated = sorted(old_parts - new_parts, key=repr)
    if vacated:
        remaining = {
            tuple(r)
            for r in kept.filter(_partition_filter(parts, vacated)).select(*parts).distinct().collect()
        }
        for p in vacated:
            if p not in remaining:
                empty_partition(spark, table, dict(zip(parts, p)))
    return len(affected)


def _partition_filter(parts: Sequence[str], values: Sequence[tuple]) -> Column:
    """Rows whose partition columns equal one of ``values`` (nulls equal)."""
    if len(parts) == 1:
        non_null = [v[0] for v in values if v[0] is not None]
        cond = F.col(parts[0]).isin(non_null) if non_null else F.lit(False)
        if any(v[0] is None for v in values):
            cond = cond | F.col(parts[0]).isNull()
        return cond
    if not values:
        return F.lit(False)
    return reduce(
        lambda a, b: a | b,
        [
            reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(parts, value)])
            for value in values
        ],
    )
