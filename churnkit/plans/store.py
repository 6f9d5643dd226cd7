"""Sinks: the stored scored-visitor table and dated CSV exports.

Stored tables are versioned folders. A new version is written in full, then
the catalog table is pointed at it in one metadata change, so readers see
either the old table or the new one, never a partial write. Old versions are
left in place for the owner of the folder to expire.

CSV exports are Spark's folders of part files written in parallel, one per
task; they are never funnelled through a single task. Each export goes to a
new folder and is read back with the schema it was written from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from churnkit.plans.checkpoints import run_id

SCORED_TABLE = "churnkit_scored_users"
# Microseconds are written in full so that a CSV round trip keeps every instant.
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def store_table(df: DataFrame, root: str, table: str) -> DataFrame:
    """Write `df` as a new Parquet version under `root` and switch catalog table `table` to it."""
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/v-{run_id()}"
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{_quote(path)}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{_quote(path)}'")
    return spark.table(table)


def store_scored_users(scored: DataFrame, root: str, table: str = SCORED_TABLE) -> DataFrame:
    """Store the scored-visitor table; the result is the stored table read back."""
    return store_table(scored, root, table)


def export_csv(df: DataFrame, out_dir: str, name: str, day: dt.date | None = None) -> DataFrame:
    """Write `df` as CSV with a header to `<out_dir>/<name>_YYYYMMDD` and return it read back.

    Text with commas or quotes is quoted; times keep their microseconds.
    """
    day = day or dt.datetime.now(dt.timezone.utc).date()
    path = f"{out_dir.rstrip('/')}/{name}_{day.strftime('%Y%m%d')}"
    options = {
        "header": "true",
        "timestampNTZFormat": CSV_TIME_FORMAT,
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    df.write.mode("errorifexists").options(**options).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**options).csv(path)


def export_high_risk_users(scored: DataFrame, out_dir: str, threshold: float = 0.7) -> DataFrame:
    """Export visitors with a churn score above `threshold`, every column, as `high_risk_users_YYYYMMDD`."""
    from pyspark.sql import functions as F

    return export_csv(scored.where(F.col("churn_probability") > F.lit(float(threshold))), out_dir, "high_risk_users")


def export_user_features(scored: DataFrame, out_dir: str) -> DataFrame:
    """Export every scored visitor, every column, as `user_features_YYYYMMDD`."""
    return export_csv(scored, out_dir, "user_features")


def export_segment_users(scored: DataFrame, out_dir: str, segments=()) -> DataFrame:
    """Export the action list of the listed segments as `filtered_users_<segments>_YYYYMMDD`."""
    from churnkit.operators.reports import segment_action_report

    label = "_".join(s.replace(" ", "_").lower() for s in segments) if segments else "all_data"
    return export_csv(segment_action_report(scored, segments), out_dir, f"filtered_users_{label}")
