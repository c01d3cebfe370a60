"""Table constraints as whole-table jobs.

The operational database enforces keys, references, NOT NULL columns and type bounds.  Parquet
enforces nothing, so these jobs report what the database would have rejected.  Each check is one
aggregation per table: keys are counted with partial aggregation, references compare the
distinct child values (not every child row) with the parent keys, and NULL and bound counts for
all columns of a table come from a single scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.times import iso_to_ntz, ntz_literal
from orderlake.plans.refresh import build_staging, write_all
from orderlake.plans.staging import staging_ctes
from orderlake.schemas import BY_NAME, RELATIONSHIPS, SOURCE_TABLES, STAGING_NAME, SourceTable
from orderlake.session import run_folder
from orderlake.sources.landed import read_all_landed

# Values just below this (in absolute value, after rounding to cents) fit NUMERIC(8,2).
MONEY_LIMIT = 1_000_000

# Defaults the operational schema fills in for omitted columns.
ACTIVE_DEFAULT = True
PAYMENT_TYPE_DEFAULT = "credit_card"


def report_name(table: SourceTable) -> str:
    """The landed table's name without its `land_` prefix."""
    return table.landed[len("land_"):] if table.landed.startswith("land_") else table.landed


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def repeated_keys(df: DataFrame, keys) -> DataFrame:
    """Key values held by more than one row: the key columns and `copies`.

    Rows with a NULL key part are ignored.  Counting runs partially before the shuffle, so a key
    with a third of all rows moves as one count per task.
    """
    no_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (
        df.filter(no_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def missing_parents(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child values with no equal parent key: `missing_value` and `child_rows`.

    NULL child values are not reported.  Children are first reduced to (value, rows), so a hot
    value travels as one row, and only distinct parent keys take part in the anti join.
    """
    values = (
        child.filter(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("__v"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("child_rows"))
    )
    keys = parent.select(F.col(parent_col).alias("__v")).distinct()
    return values.join(keys, on="__v", how="left_anti").select(
        F.col("__v").cast("string").alias("missing_value"), "child_rows"
    )


def _per_column(counts: DataFrame, names: list[str], label: str) -> DataFrame:
    """One row per column from a one-row frame of per-column counts."""
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations"))
                    for c in names
                ]
            )
        )
    )


def null_counts(df: DataFrame, cols, label: str = "") -> DataFrame:
    """NULLs per column in one scan: table_name (`label`), column_name, violations."""
    return _per_column(df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]), list(cols), label)


def bound_violation(c, column) -> F.Column:
    """True when a non-NULL value breaks the column's declared bound."""
    col = F.col(c) if isinstance(c, str) else c
    if column.money:
        return F.abs(F.round(col.cast("double"), 2)) >= F.lit(MONEY_LIMIT)
    if column.exact_len is not None:
        return F.length(col) != F.lit(column.exact_len)
    return F.length(col) > F.lit(column.max_len)


def bounded_columns(t: SourceTable) -> list:
    return [c for c in t.columns if c.money or c.exact_len is not None or c.max_len is not None]


def bound_violations(df: DataFrame, columns, label: str = "") -> DataFrame:
    """Values breaking their declared bounds, per column, in one scan (NULLs never break one).

    `columns` are column descriptions (`orderlake.schemas.Column`) with their bounds.
    """
    cols = [c for c in columns if c.name in df.columns]
    counts = df.agg(*[F.count_if(F.coalesce(bound_violation(c.name, c), F.lit(False))).alias(c.name) for c in cols])
    return _per_column(counts, [c.name for c in cols], label)


def check_primary_keys(staged: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one staged row: table_name, key_values ('|'-joined), copies.

    Rows with a NULL key part are ignored.  `staged` maps source table names to staged tables.
    """
    parts = [
        repeated_keys(staged[t.name], t.key).select(
            F.lit(t.name).alias("table_name"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in t.key]).alias("key_values"),
            "copies",
        )
        for t in SOURCE_TABLES
        if t.key and t.name in staged
    ]
    return _union(parts)


def check_foreign_keys(staged: dict[str, DataFrame]) -> DataFrame:
    """Staged child values with no parent, over the declared relationships:
    relationship, missing_value, child_rows."""
    parts = [
        missing_parents(staged[child], staged[parent], col, pcol).select(
            F.lit(rel).alias("relationship"), "missing_value", "child_rows"
        )
        for rel, child, col, parent, pcol in RELATIONSHIPS
        if child in staged and parent in staged
    ]
    return _union(parts)


def check_not_null(landed: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of the required columns over every landed row, zero counts included."""
    parts = [
        null_counts(landed[t.name], [c.name for c in t.columns if c.required], report_name(t))
        for t in SOURCE_TABLES
        if t.name in landed and any(c.required for c in t.columns)
    ]
    return _union(parts)


def check_type_bounds(landed: dict[str, DataFrame]) -> DataFrame:
    """Landed values that break the type bounds: over-long strings, wrong-length codes and
    amounts that overflow NUMERIC(8,2).  NULLs are not violations; zero counts are kept."""
    parts = [
        bound_violations(landed[t.name], bounded_columns(t), report_name(t))
        for t in SOURCE_TABLES
        if t.name in landed and any(c.name in landed[t.name].columns for c in bounded_columns(t))
    ]
    return _union(parts)


def column_violations(df: DataFrame, table: SourceTable) -> DataFrame:
    """NULLs in required columns and broken type bounds of a landed table, in one scan: check_name,
    subject (table.column) and violations."""
    tests = {("not_null", c.name): F.col(c.name).isNull() for c in table.columns if c.required}
    tests |= {("type_bound", c.name): F.coalesce(bound_violation(c.name, c), F.lit(False)) for c in bounded_columns(table) if c.name in df.columns}
    counts = df.agg(*[F.count_if(test).alias(f"{check} {name}") for (check, name), test in tests.items()])
    rows = [
        F.struct(F.lit(check).alias("check_name"), F.lit(f"{report_name(table)}.{name}").alias("subject"), F.col(f"{check} {name}").alias("violations"))
        for check, name in tests
    ]
    return counts.select(F.inline(F.array(*rows)))


def source_constraint_audit(landed: dict[str, DataFrame], staged: dict[str, DataFrame]) -> DataFrame:
    """One report of every constraint: check_name, subject, violations (zero rows kept).

    primary_key counts repeated key values per table; foreign_key counts missing parent values
    per relationship; not_null and type_bound count offending landed values per table.column.
    """
    spark = next(iter(landed.values())).sparkSession
    pk_tables = [t.name for t in SOURCE_TABLES if t.key and t.name in staged]
    pk_zero = spark.createDataFrame([(n,) for n in pk_tables], "subject string")
    pk = check_primary_keys(staged).groupBy(F.col("table_name").alias("subject")).agg(F.count(F.lit(1)).alias("n"))
    pk_rows = pk_zero.join(pk, "subject", "left").select(
        F.lit("primary_key").alias("check_name"), "subject", F.coalesce("n", F.lit(0)).cast("bigint").alias("violations")
    )
    rels = [r[0] for r in RELATIONSHIPS if r[1] in staged and r[3] in staged]
    fk_zero = spark.createDataFrame([(r,) for r in rels], "subject string")
    fk = check_foreign_keys(staged).groupBy(F.col("relationship").alias("subject")).agg(F.count(F.lit(1)).alias("n"))
    fk_rows = fk_zero.join(fk, "subject", "left").select(
        F.lit("foreign_key").alias("check_name"), "subject", F.coalesce("n", F.lit(0)).cast("bigint").alias("violations")
    )
    columns = [column_violations(landed[t.name], t) for t in SOURCE_TABLES if t.name in landed]
    return _union([pk_rows, fk_rows, *columns])


def apply_defaults(df: DataFrame, table: SourceTable | str, load_time: dt.datetime) -> DataFrame:
    """Fill the columns a source row omitted with the schema defaults.

    Absent audit times take the load time, an absent `is_active` is true and an absent
    `payment_type` is credit_card.  A column that is present keeps its values, NULLs included;
    present ISO audit times are parsed.  Returns the table's columns in order, then `_offset`
    when the input has it.
    """
    t = BY_NAME[table] if isinstance(table, str) else table
    load = ntz_literal(load_time)
    cols = []
    for c in t.columns:
        present = c.name in df.columns
        if c.name in ("created_at", "updated_at") and c.kind == "iso":
            if present:
                src = F.col(c.name)
                dtype = df.schema[c.name].dataType
                cols.append((iso_to_ntz(src) if isinstance(dtype, T.StringType) else src.cast("timestamp_ntz")).alias(c.name))
            else:
                cols.append(load.alias(c.name))
        elif c.name == "is_active" and not present:
            cols.append(F.lit(ACTIVE_DEFAULT).alias(c.name))
        elif c.name == "payment_type" and not present:
            cols.append(F.lit(PAYMENT_TYPE_DEFAULT).alias(c.name))
        elif present:
            cols.append(F.col(c.name))
        else:
            cols.append(F.lit(None).cast(T.StringType() if c.wire == "string" else c.wire).alias(c.name))
    if "_offset" in df.columns:
        cols.append(F.col("_offset"))
    return df.select(*cols)


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def _staged_by_source(spark: SparkSession, land_dir: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    landed = read_all_landed(spark, land_dir)
    stg = build_staging(spark, landed)
    return landed, {t.name: stg[STAGING_NAME[t.name]] for t in SOURCE_TABLES}


def check_primary_keys_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """Repeated primary keys in the seven staged tables that have one."""
    return check_primary_keys(_staged_by_source(spark, land_dir)[1])


def check_foreign_keys_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """Staged child values without a parent, over the six relationships."""
    return check_foreign_keys(_staged_by_source(spark, land_dir)[1])


def check_not_null_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """NULLs in required columns over every landed row."""
    return check_not_null(read_all_landed(spark, land_dir))


def check_type_bounds_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """Landed values that break the type bounds."""
    return check_type_bounds(read_all_landed(spark, land_dir))


def source_constraint_audit_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """One report of keys, references, required columns and type bounds.  The keys of staging are written
    first, as most checks read them several times."""
    landed = read_all_landed(spark, land_dir)
    staged = build_staging(spark, landed)
    keys = {t.name: list(dict.fromkeys([*t.key, *(column for column, _, _ in t.foreign_keys)])) for t in SOURCE_TABLES if t.key}
    keyed = {name: staged[STAGING_NAME[name]].select(*columns) for name, columns in keys.items()}
    return source_constraint_audit(landed, write_all(keyed, run_folder(spark, "source_constraint_audit")))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the landed tables, through the staging reference SQL.


_KEYED = [t.name for t in SOURCE_TABLES if t.key]
_RELATED = sorted({r[1] for r in RELATIONSHIPS} | {r[3] for r in RELATIONSHIPS})


def _duck_primary_keys_body() -> str:
    parts = []
    for name in _KEYED:
        t = BY_NAME[name]
        keys = ", ".join(t.key)
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in t.key)
        joined = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in t.key)
        parts.append(
            f"SELECT '{t.name}' AS table_name, {joined} AS key_values, CAST(count(*) AS BIGINT) AS copies "
            f"FROM {STAGING_NAME[t.name]} WHERE {not_null} GROUP BY {keys} HAVING count(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


def _duck_foreign_keys_body() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{rel}' AS relationship, CAST(c.{col} AS VARCHAR) AS missing_value, CAST(count(*) AS BIGINT) AS child_rows "
        f"FROM {STAGING_NAME[child]} c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN "
        f"(SELECT {pcol} FROM {STAGING_NAME[parent]} WHERE {pcol} IS NOT NULL) GROUP BY c.{col}"
        for rel, child, col, parent, pcol in RELATIONSHIPS
    )


def _duck_primary_keys_sql() -> str:
    return staging_ctes(*_KEYED) + "\n" + _duck_primary_keys_body()


def _duck_foreign_keys_sql() -> str:
    return staging_ctes(*_RELATED) + "\n" + _duck_foreign_keys_body()


def _duck_not_null_sql() -> str:
    parts = []
    for t in SOURCE_TABLES:
        for c in t.columns:
            if c.required:
                parts.append(
                    f"SELECT '{report_name(t)}' AS table_name, '{c.name}' AS column_name, "
                    f"CAST(count(*) FILTER (WHERE {c.name} IS NULL) AS BIGINT) AS violations FROM {t.landed}"
                )
    return "\nUNION ALL\n".join(parts)


def _duck_bound(c) -> str:
    if c.money:
        return f"abs(round(CAST({c.name} AS DOUBLE), 2)) >= {MONEY_LIMIT}"
    if c.exact_len is not None:
        return f"length({c.name}) <> {c.exact_len}"
    return f"length({c.name}) > {c.max_len}"


def _duck_type_bounds_sql() -> str:
    parts = []
    for t in SOURCE_TABLES:
        for c in bounded_columns(t):
            parts.append(
                f"SELECT '{report_name(t)}' AS table_name, '{c.name}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE {_duck_bound(c)}) AS BIGINT) AS violations FROM {t.landed}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_PRIMARY_KEYS_SQL = _duck_primary_keys_sql()
CHECK_FOREIGN_KEYS_SQL = _duck_foreign_keys_sql()
CHECK_NOT_NULL_SQL = _duck_not_null_sql()
CHECK_TYPE_BOUNDS_SQL = _duck_type_bounds_sql()


def _duck_audit_sql() -> str:
    pk_subjects = " UNION ALL ".join(f"SELECT '{n}' AS subject" for n in _KEYED)
    fk_subjects = " UNION ALL ".join(f"SELECT '{r[0]}' AS subject" for r in RELATIONSHIPS)
    return (
        staging_ctes(*sorted(set(_KEYED) | set(_RELATED)))
        + f",\npk AS ({_duck_primary_keys_body()}),\nfk AS ({_duck_foreign_keys_body()}),\n"
        + f"pk_subjects AS ({pk_subjects}),\nfk_subjects AS ({fk_subjects}),\n"
        + f"nn AS ({CHECK_NOT_NULL_SQL}),\ntb AS ({CHECK_TYPE_BOUNDS_SQL})\n"
        + "SELECT 'primary_key' AS check_name, s.subject, CAST(count(pk.table_name) AS BIGINT) AS violations "
        "FROM pk_subjects s LEFT JOIN pk ON pk.table_name = s.subject GROUP BY s.subject\n"
        "UNION ALL SELECT 'foreign_key', s.subject, CAST(count(fk.relationship) AS BIGINT) "
        "FROM fk_subjects s LEFT JOIN fk ON fk.relationship = s.subject GROUP BY s.subject\n"
        "UNION ALL SELECT 'not_null', table_name || '.' || column_name, violations FROM nn\n"
        "UNION ALL SELECT 'type_bound', table_name || '.' || column_name, violations FROM tb"
    )


SOURCE_CONSTRAINT_AUDIT_SQL = _duck_audit_sql()
