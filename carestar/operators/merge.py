"""Table maintenance: type 1 and type 2 merges, change labels, insert-only
loads, column updates and range replacement.  Each returns the new table as a
DataFrame; the store writes it as a new version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from carestar.functions.text import norm_text
from carestar.operators.keys import assign_keys

END_OF_TIME = "9999-12-31 00:00:00"
START_OF_TIME = "1900-01-01 00:00:00"


def comparable(col: Column, data_type) -> Column:
    """Change-detection form of a value: NULL equals the type's sentinel
    ('' for text, 1900-01-01 for times, -1 for numbers), and text ignores case
    and trailing spaces."""
    if isinstance(data_type, StringType):
        return norm_text(col)
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return F.coalesce(col, F.lit(START_OF_TIME).cast(data_type))
    if isinstance(data_type, DateType):
        return F.coalesce(col, F.lit("1900-01-01").cast("date"))
    if isinstance(data_type, NumericType):
        return F.coalesce(col, F.lit(-1).cast(data_type))
    return col


def differs(left: DataFrame, right: DataFrame, cols: list[str], lp: str, rp: str, nulls_differ: bool = False) -> Column:
    """True when any compared column differs between prefixed copies.  With
    ``nulls_differ`` NULL differs from every value, not only from those
    unlike its sentinel."""
    cond = F.lit(False)
    for c in cols:
        dtype = right.schema[c].dataType
        if nulls_differ:
            cond = cond | (F.col(f"{lp}{c}").isNull() != F.col(f"{rp}{c}").isNull())
        cond = cond | (comparable(F.col(f"{lp}{c}"), dtype) != comparable(F.col(f"{rp}{c}"), dtype))
    return cond


def reject_duplicate_keys(src: DataFrame, keys: list[str], what: str) -> None:
    """A merge may not update one target row twice: fail on duplicate source keys."""
    dup = src.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"{what}: source key {dup[0].asDict()} occurs more than once")


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def changes(target: DataFrame, src: DataFrame, keys: list[str], compare: list[str],
            nulls_differ: bool = False) -> DataFrame:
    """Source rows a type 1 merge would touch, with ``action`` INSERT or UPDATE.

    Unchanged rows are omitted.  ``compare`` columns use the sentinel rules of
    :func:`comparable`.
    """
    t = _prefixed(target.select(*keys, *compare), "_t_")
    s = _prefixed(src, "_s_")
    cond = [F.col(f"_s_{k}") == F.col(f"_t_{k}") for k in keys]
    joined = s.join(t, cond, "left")
    matched = F.col(f"_t_{keys[0]}").isNotNull()
    action = F.when(~matched, "INSERT").when(differs(t, src, compare, "_t_", "_s_", nulls_differ), "UPDATE")
    return joined.withColumn("action", action).where(F.col("action").isNotNull()).select(
        *[F.col(f"_s_{c}").alias(c) for c in src.columns], "action"
    )


def upsert(target: DataFrame, src: DataFrame, keys: list[str], compare: list[str], update: list[str] | None = None,
           key_col: str | None = None, order_by: list[str] | None = None, store=None,
           key_type: str = "int", key_start: int | None = None, nulls_differ: bool = False) -> tuple[DataFrame, DataFrame]:
    """Type 1 merge.  Returns ``(new_table, changes)``.

    A matched row is updated only if a compared column differs; then the
    ``update`` columns take the source values and every other column keeps
    the target's.  New keys are inserted, with surrogate keys numbered above
    the current maximum in ``order_by`` order.  Nothing is deleted.
    """
    update = list(update if update is not None else compare)
    labelled = changes(target, src, keys, compare, nulls_differ)
    if store is not None:
        labelled = store.checkpoint(labelled, "changes")
    reject_duplicate_keys(labelled, keys, "merge")
    updates = labelled.where("action = 'UPDATE'").drop("action")
    inserts = labelled.where("action = 'INSERT'").drop("action")

    t = _prefixed(target, "_t_")
    u = _prefixed(updates.select(*keys, *update), "_u_")
    cond = [F.col(f"_t_{k}") == F.col(f"_u_{k}") for k in keys]
    hit = F.col(f"_u_{keys[0]}").isNotNull()
    merged_existing = t.join(u, cond, "left").select(
        *[
            (F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}")) if c in update else F.col(f"_t_{c}")).alias(c)
            for c in target.columns
        ]
    )
    if key_col is not None and key_col not in src.columns:
        from carestar.operators.keys import max_key

        start = key_start if key_start is not None else max_key(target, key_col)
        inserts = assign_keys(inserts, order_by or keys, key_col, start, key_type=key_type, store=store)
    new_rows = inserts.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns])
    return merged_existing.unionByName(new_rows), labelled


def scd2(target: DataFrame, src: DataFrame, keys: list[str], tracked: list[str], as_of: str, key_col: str,
         store=None, key_type: str = "int", key_start: int | None = None) -> DataFrame:
    """Type 2 merge on ``keys`` with ``validfrom``/``validto``/``iscurrent``.

    Only current rows are matched.  A current row whose tracked columns
    differ is closed at ``as_of`` and a new current version starts at
    ``as_of`` (validity is half-open).  Keys with no current row get a first
    version.  Keys absent from the source stay current.  New versions take
    surrogate keys above the current maximum, in key order.
    """
    from carestar.operators.keys import max_key

    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    current = target.where("iscurrent")
    labelled = changes(current, src.select(*keys, *tracked), keys, tracked)
    if store is not None:
        labelled = store.checkpoint(labelled, "scd2")
    changed_keys = labelled.where("action = 'UPDATE'").select(*keys)

    closed = (
        current.join(changed_keys, keys, "left_semi")
        .withColumn("validto", as_of_col)
        .withColumn("iscurrent", F.lit(False))
    )
    kept = target.join(changed_keys.withColumn("_chg", F.lit(True)), keys, "left")
    kept = kept.where(F.col("_chg").isNull() | ~F.col("iscurrent")).drop("_chg")
    fresh = labelled.drop("action").withColumn("validfrom", as_of_col).withColumn(
        "validto", F.lit(END_OF_TIME).cast("timestamp_ntz")).withColumn("iscurrent", F.lit(True))
    start = key_start if key_start is not None else max_key(target, key_col)
    fresh = assign_keys(fresh, keys, key_col, start, key_type=key_type, store=store)
    fresh = fresh.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns])
    return kept.select(*target.columns).unionByName(closed.select(*target.columns)).unionByName(fresh)


def insert_new(target: DataFrame, src: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose keys are absent from the target (insert-only loads)."""
    return src.join(target.select(*keys), keys, "left_anti")


def update_from(target: DataFrame, src: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of matched target rows with the source values,
    NULLs included; unmatched rows are unchanged."""
    s = src.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = target.join(s, keys, "left")
    return joined.select(
        *[
            (F.when(F.col("_hit"), F.col(f"_s_{c}")).otherwise(F.col(c)) if c in columns else F.col(c)).alias(c)
            for c in target.columns
        ]
    )


def replace_range(target: DataFrame, src: DataFrame, column: str, lo, hi) -> DataFrame:
    """Delete the inclusive range ``[lo, hi]`` of ``column`` and insert the
    recomputed rows of that range.  Days that became empty stay deleted."""
    inside = F.col(column).between(lo, hi)
    return target.where(~inside | F.col(column).isNull()).unionByName(src.where(inside))
