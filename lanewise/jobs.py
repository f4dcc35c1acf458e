"""Job entry points: each binds an operator to the tables of one data folder.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the recorded
tables as ``<table>.parquet`` (observations, snapshots, commands, bus_messages,
road_maps, runs) and returns the query's DataFrame.  Jobs that keep their result take
``out_dir`` too: a second run replaces what the same runs, maps or arms wrote there
before.  Without it they write to a new folder under the checkpoint folder.  The
operators themselves take DataFrames and can be reused on any source, batch or stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import catalogue, commands, experiments, incidents, proximity, reports, spatial, turns, windows
from lanewise.operators import features as feat
from lanewise.plans import bundle, graphs, intake, lanegraph, mapmatch
from lanewise.sources import bus
from lanewise.sources import maps as maps_src
from lanewise.sources import recorded
from lanewise.session import scratch_path
from lanewise.sources.outputs import replace_groups
from lanewise.sources.tables import read_table, table_path
from lanewise.streaming import landing, live, metrics, recorder
from lanewise.streaming.source import bus_stream


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _saved(df: DataFrame, name: str, groups: DataFrame, out_dir: str | None, by: str = "run_id") -> DataFrame:
    """``df`` written to the table ``out_dir/<name>`` in place of its groups' earlier rows, and read back."""
    return replace_groups(df, os.path.join(out_dir or scratch_path(df.sparkSession, "tables"), name), [by], groups)


def _report(spark: SparkSession, data_dir: str, build: Callable[[DataFrame], DataFrame], out_dir: str | None) -> DataFrame:
    obs = _t(spark, data_dir, "observations")
    return _saved(build(obs), build.__name__, obs, out_dir)


# ---------------------------------------------------------------- batch reports
def lateral_deviation_by_road(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, data_dir, reports.lateral_deviation_by_road, out_dir)


def lateral_deviation_by_vehicle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, data_dir, reports.lateral_deviation_by_vehicle, out_dir)


def deviation_histogram_by_road_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.deviation_histogram_by_road_type(
        _t(spark, data_dir, "observations"), _t(spark, data_dir, "runs"), _t(spark, data_dir, "road_maps")
    )


def speed_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, data_dir, reports.speed_profile, out_dir)


def junction_slowdown(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, data_dir, reports.junction_slowdown, out_dir)


def dead_end_per_vehicle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, data_dir, reports.dead_end_per_vehicle, out_dir)


def dead_end_per_edge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, data_dir, reports.dead_end_per_edge, out_dir)


def dead_end_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, data_dir, reports.dead_end_summary, out_dir)


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment runs (with a scenario) against manual runs as the baseline."""
    runs = _t(spark, data_dir, "runs")
    baseline = runs.where(F.col("scenario_id").isNull()).select("run_id")
    candidate = runs.where(F.col("scenario_id").isNotNull()).select("run_id")
    return reports.regression_report(_t(spark, data_dir, "observations"), baseline, candidate)


def message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.message_rate(_t(spark, data_dir, "observations"))


# ---------------------------------------------------------------- windowed metrics (batch)
def congestion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.congestion_windows(_t(spark, data_dir, "observations"))


def junction_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.junction_throughput_windows(_t(spark, data_dir, "observations"))


def junction_throughput_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.junction_throughput_minute(_t(spark, data_dir, "observations"))


def density_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.density_windows(_t(spark, data_dir, "snapshots"))


# ---------------------------------------------------------------- proximity
def near_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return proximity.near_collisions(_t(spark, data_dir, "observations"))


def footprint_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return proximity.footprint_contacts(_t(spark, data_dir, "snapshots"))


def following_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return proximity.following_gaps(_t(spark, data_dir, "observations"))


def incident_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    tables = [_t(spark, data_dir, n) for n in ("observations", "snapshots", "commands", "runs", "road_maps")]
    return _saved(incidents.incident_log(*tables), "incident_log", tables[3], out_dir)


# ---------------------------------------------------------------- catalogue and quality
def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.latest_state(_t(spark, data_dir, "snapshots"))


def run_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.run_catalogue(_t(spark, data_dir, "runs"), _t(spark, data_dir, "observations"))


def scenario_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.scenario_type_counts(_t(spark, data_dir, "runs"))


def subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.subject_counts(_t(spark, data_dir, "bus_messages"))


def record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.record_violations(_t(spark, data_dir, "observations"))


def normalize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recorded.normalize_observations(_t(spark, data_dir, "observations"))


# ---------------------------------------------------------------- commands
def commands_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return commands.commands_asof(_t(spark, data_dir, "observations"), _t(spark, data_dir, "commands"))


# ---------------------------------------------------------------- machine-learning dataset
def features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, data_dir, feat.features, out_dir)


def balanced_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.balanced_dataset(_t(spark, data_dir, "observations"))


def dataset_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The split dataset ``out_dir/dataset``, with its quality record beside it."""
    split = feat.dataset_split(_t(spark, data_dir, "observations"))
    return feat.write_dataset(split, os.path.join(out_dir or scratch_path(spark, "tables"), "dataset"))


def dataset_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return feat.dataset_quality(dataset_split(spark, data_dir, out_dir))


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.dataset_split(_t(spark, data_dir, "observations")).where(F.col("split") == "train")


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_stats(_train(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.label_distribution(_train(spark, data_dir))


def road_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.road_distribution(_train(spark, data_dir))


def state_action_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.state_action_triples(_t(spark, data_dir, "observations"), _t(spark, data_dir, "commands"))


def policy_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training set of a learned controller ``out_dir/policy``, with its quality record beside it."""
    dataset = feat.policy_dataset(*(_t(spark, data_dir, n) for n in ("observations", "commands", "runs", "road_maps")))
    return feat.write_dataset(dataset, os.path.join(out_dir or scratch_path(spark, "tables"), "policy"), feat.policy_quality)


def balanced_by_road_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.balanced_by_road_type(
        _t(spark, data_dir, "observations"), _t(spark, data_dir, "runs"), _t(spark, data_dir, "road_maps")
    )


def command_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.command_quality_model(feat.dataset_split(_t(spark, data_dir, "observations")))


# ---------------------------------------------------------------- maps and lane graph
def map_roads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roads, and beside them the tables of junctions, vehicles and connections."""
    maps, out_dir = _t(spark, data_dir, "road_maps"), out_dir or scratch_path(spark, "tables")
    for build in (maps_src.map_junctions, maps_src.map_vehicles, maps_src.map_connections):
        _saved(build(maps), build.__name__, maps, out_dir, "map_id")
    return _saved(maps_src.map_roads(maps), "map_roads", maps, out_dir, "map_id")


def map_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return intake.map_intake(_t(spark, data_dir, "road_maps"), out_dir or scratch_path(spark, "tables"))


def map_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return lanegraph.map_violations(_t(spark, data_dir, "road_maps"))


def lane_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return lanegraph.lane_points(_t(spark, data_dir, "road_maps"))


def lane_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return lanegraph.lane_links(_t(spark, data_dir, "road_maps"))


def unknown_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return lanegraph.unknown_connections(_t(spark, data_dir, "road_maps"))


def lane_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lanegraph.lane_graph_summary(_t(spark, data_dir, "road_maps"))


def dead_end_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lanegraph.dead_end_edges(_t(spark, data_dir, "road_maps"))


def forks(spark: SparkSession, data_dir: str) -> DataFrame:
    return lanegraph.forks(_t(spark, data_dir, "road_maps"))


def lane_edge_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return lanegraph.lane_edge_profile(_t(spark, data_dir, "road_maps"))


def graph_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vertices, written with the edges as JSON files for each map."""
    maps, out_dir = _t(spark, data_dir, "road_maps"), out_dir or scratch_path(spark, "tables")
    replace_groups(lanegraph.lane_links(maps), os.path.join(out_dir, "edges"), ["map_id"], maps, format="json")
    return replace_groups(lanegraph.graph_vertices(maps), os.path.join(out_dir, "vertices"), ["map_id"], maps, format="json")


# ---------------------------------------------------------------- graph analytics
def shortest_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.shortest_hops(_t(spark, data_dir, "road_maps"))


def shortest_path_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.shortest_path_metres(_t(spark, data_dir, "road_maps"))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.strong_components(_t(spark, data_dir, "road_maps"))


def all_lanes_reachable(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.all_lanes_reachable(_t(spark, data_dir, "road_maps"))


def betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.betweenness(_t(spark, data_dir, "road_maps"))


def first_successor_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.first_successor_cycles(_t(spark, data_dir, "road_maps"))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.pagerank(_t(spark, data_dir, "road_maps"))


def nearest_fork(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.nearest_fork(_t(spark, data_dir, "road_maps"))


# ---------------------------------------------------------------- experiments
def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.scenario_summary(_t(spark, data_dir, "observations"), _t(spark, data_dir, "runs"))


def scenario_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Planned arms and how far they are recorded; the plan itself, with start jitter, is written as a table."""
    plan = experiments.planned_arms(spark)
    written = _saved(plan, "scenario_plan", plan, out_dir, "type")
    return experiments.recorded_arms(written.drop("start_jitter_m"), _t(spark, data_dir, "observations"), _t(spark, data_dir, "runs"))


def experiment_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten best arms of each experiment type, from a results table with one row per arm recorded so far."""
    runs = _t(spark, data_dir, "runs")
    arms = experiments.arm_results(_t(spark, data_dir, "observations"), runs)
    return experiments.best_arms(_saved(arms, "experiment_results", arms, out_dir, "scenario_id"))


def policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.policy_replay(_t(spark, data_dir, "observations"))


def replay_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.replay_outcome(_t(spark, data_dir, "observations"))


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.best_params(_t(spark, data_dir, "observations"))


def ab_report(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = _t(spark, data_dir, "observations")
    return experiments.ab_report(obs, _t(spark, data_dir, "runs"), proximity.near_collisions(obs))


def density_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.density_report(junction_throughput_minute(spark, data_dir), _t(spark, data_dir, "runs"))


def robustness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.robustness_report(_t(spark, data_dir, "observations"), _t(spark, data_dir, "runs"))


# ---------------------------------------------------------------- bus capture
def bus_demux(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each message is; its content goes to typed tables and a quarantine under ``out_dir``."""
    messages, out_dir = _t(spark, data_dir, "bus_messages"), out_dir or scratch_path(spark, "tables")
    for name, table in bus.typed_tables(messages).items():
        _saved(table, name, messages, out_dir, "capture_id")
    return bus.bus_demux(messages)


def agent_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return bus.agent_latency(_t(spark, data_dir, "bus_messages"))


def fleet_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return bus.fleet_reconcile(_t(spark, data_dir, "bus_messages"))


# ---------------------------------------------------------------- streaming (replayed to the end)
def _stream_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Replay the capture of ``data_dir`` through landing and one metric."""
    base = scratch_path(spark, "replay")
    landing.land(bus_stream(spark, table_path(data_dir, "bus_messages")), base)
    return metrics.run_metric(spark, name, base, os.path.join(base, "metrics"))


def live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the capture through all live metrics at once and list what each wrote."""
    base = scratch_path(spark, "live")
    live.run_live(bus_stream(spark, table_path(data_dir, "bus_messages")), base, once=True)
    return live.written(spark, base)


def stream_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_metric(spark, data_dir, "congestion")


def stream_junction_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_metric(spark, data_dir, "junction_throughput")


def stream_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_metric(spark, data_dir, "density")


def stream_near_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_metric(spark, data_dir, "near_collisions")


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_metric(spark, data_dir, "latest_state")


def stream_stale_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_metric(spark, data_dir, "stale_commands")


def recent_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.recent_windows(stream_congestion(spark, data_dir))


def record_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "recorded")
    recorder.record(spark, table_path(data_dir, "bus_messages"), out, once=True)
    return spark.read.schema(recorder.recorded_observation_schema(spark)).parquet(os.path.join(out, "observations"))


# ---------------------------------------------------------------- positions against the map
def off_road(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.off_road(_t(spark, data_dir, "snapshots"), _t(spark, data_dir, "runs"), _t(spark, data_dir, "road_maps"))


def junction_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.junction_occupancy(
        _t(spark, data_dir, "snapshots"), _t(spark, data_dir, "runs"), _t(spark, data_dir, "road_maps")
    )


def route_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.route_choice(_t(spark, data_dir, "commands"), _t(spark, data_dir, "runs"), _t(spark, data_dir, "road_maps"))


def turning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return turns.turning_counts(*(_t(spark, data_dir, n) for n in ("observations", "commands", "runs", "road_maps")))


def lane_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return turns.lane_travel_time(*(_t(spark, data_dir, n) for n in ("observations", "runs", "road_maps")))


# ---------------------------------------------------------------- write-side jobs
def compact_recordings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compacted observations; snapshots are compacted alike beside them."""
    out_dir = out_dir or scratch_path(spark, "compacted")
    bundle.write_compacted(bundle.compact_snapshots(_t(spark, data_dir, "snapshots")), os.path.join(out_dir, "snapshots"))
    return bundle.write_compacted(bundle.compact_observations(_t(spark, data_dir, "observations")), os.path.join(out_dir, "observations"))


def report_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bundle for the latest run (by start time), with the run started just before it
    as the regression baseline when there is one."""
    cat = catalogue.run_catalogue(_t(spark, data_dir, "runs"), _t(spark, data_dir, "observations"))
    ordered = cat.where(F.col("started_at").isNotNull()).orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    top = ordered.select("run_id").limit(2).collect()
    if not top:
        return spark.createDataFrame([], "report string, status string, rows bigint")
    run_id = top[0]["run_id"]
    baseline = top[1]["run_id"] if len(top) > 1 else None
    return bundle.report_bundle(spark, _t(spark, data_dir, "observations"), run_id, out_dir or scratch_path(spark, "reports"), baseline)


# ---------------------------------------------------------------- map matching
def map_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapmatch.map_match(_t(spark, data_dir, "observations"), _t(spark, data_dir, "runs"), _t(spark, data_dir, "road_maps"))


def corridor_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapmatch.corridor_walk(
        _t(spark, data_dir, "observations"), _t(spark, data_dir, "commands"),
        _t(spark, data_dir, "runs"), _t(spark, data_dir, "road_maps"),
    )
