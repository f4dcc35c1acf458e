"""Write-side jobs: compaction of recorded runs and the per-run report bundle."""

from __future__ import annotations

import logging
import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import reports
from lanewise.sources.outputs import replace_groups
from lanewise.sources.recorded import OBS_COLUMNS, SNAPSHOT_COLUMNS, _dedup

log = logging.getLogger(__name__)


def _event_minute(df: DataFrame) -> F.Column:
    from lanewise.streaming.recorder import utc_minute

    return utc_minute(F.col("t"), df.sparkSession.conf.get("spark.sql.session.timeZone"))


def compact_observations(obs: DataFrame) -> DataFrame:
    """One row per (run_id, vehicle_id, t) (least minute, then least corridor_json),
    original columns, ``minute`` replaced by the UTC minute of event time t."""
    order = [F.col("minute"), F.col("corridor_json").isNull(), F.col("corridor_json")]
    d = _dedup(obs, ["run_id", "vehicle_id", "t"], order, OBS_COLUMNS)
    return d.withColumn("minute", _event_minute(d)).select(*OBS_COLUMNS)


def compact_snapshots(snap: DataFrame) -> DataFrame:
    """Snapshots by the same rule: least minute, then least color."""
    order = [F.col("minute"), F.col("color").isNull(), F.col("color")]
    d = _dedup(snap, ["run_id", "vehicle_id", "t"], order, SNAPSHOT_COLUMNS)
    return d.withColumn("minute", _event_minute(d)).select(*SNAPSHOT_COLUMNS)


def write_compacted(df: DataFrame, path: str) -> DataFrame:
    """Replace the runs of ``df`` in ``path`` by few large files for each event-time minute, and read them back.

    Each vehicle's ticks are stored one after the other: their corridors overlap, so they compress well together.
    """
    return replace_groups(df, path, ["run_id", "minute"], df.select("run_id"), order=["vehicle_id", "t"], compression="zstd")


#: Reports of one run, in the order they are written.
RUN_REPORTS = {
    "lateral_deviation_by_road": reports.lateral_deviation_by_road,
    "lateral_deviation_by_vehicle": reports.lateral_deviation_by_vehicle,
    "speed_profile": reports.speed_profile,
    "junction_slowdown": reports.junction_slowdown,
    "dead_end_per_vehicle": reports.dead_end_per_vehicle,
    "dead_end_per_edge": reports.dead_end_per_edge,
    "dead_end_summary": reports.dead_end_summary,
}


def report_bundle(
    spark: SparkSession, obs: DataFrame, run_id: str, out_dir: str, baseline_run_id: str | None = None
) -> DataFrame:
    """Run every batch report for one run, write each, and list (report, status, rows).

    Each report is a table ``out_dir/<report>`` in which the run's earlier rows are replaced, also by none. A failing
    report is logged and listed as 'failed', and the others still run; the regression report runs only when a baseline
    run is given ('skipped' otherwise).
    """
    run = spark.createDataFrame([(run_id,)], "run_id string")
    run_obs = obs.where(F.col("run_id") == run_id)

    def regression() -> DataFrame:
        baseline = spark.createDataFrame([(baseline_run_id,)], "run_id string")
        both = obs.where(F.col("run_id").isin(run_id, baseline_run_id))
        return reports.regression_report(both, baseline, run).withColumn("run_id", F.lit(run_id))

    builds = {name: partial(build, run_obs) for name, build in RUN_REPORTS.items()}
    if baseline_run_id is not None:
        builds["regression_report"] = regression
    results: list[tuple[str, str, int | None]] = []
    for name, build in builds.items():
        try:
            written = replace_groups(build(), os.path.join(out_dir, name), ["run_id"], run)
            results.append((name, "ok", written.where(F.col("run_id") == run_id).count()))
        except Exception:
            log.exception("report %s of run %s failed", name, run_id)
            results.append((name, "failed", None))
    if baseline_run_id is None:
        results.append(("regression_report", "skipped", None))
    return spark.createDataFrame(results, "report string, status string, rows bigint")
