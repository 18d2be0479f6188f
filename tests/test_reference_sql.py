"""Every query with reference SQL equals it on the sf0.01 tables and on the odd tables
(nulls, repeated rows, repeated keys)."""

import os

import pytest

from kinemetrics.plans import analytics, checks, ingest, motion, reports, state_jobs
from kinemetrics.plans.reference_sql import BY_QUERY
from tests.oracle import assert_same_rows

QUERIES = {
    "position_updates": analytics.position_updates,
    "collision_fanout": analytics.collision_fanout,
    "merge_updates": analytics.merge_updates,
    "speed_magnitude": analytics.speed_magnitude,
    "ball_keys": analytics.ball_keys,
    "updates_per_ball": analytics.updates_per_ball,
    "ball_analytics_batch": analytics.ball_analytics_batch,
    "ball_analytics_custom_windows": analytics.ball_analytics_custom_windows,
    "latest_position": analytics.latest_position,
    "avg_speed_10s": analytics.avg_speed_10s,
    "collisions_30s": analytics.collisions_30s,
    "ball_snapshot_event_time": analytics.ball_snapshot_event_time,
    "peak_collisions_30s": analytics.peak_collisions_30s,
    "ball_analytics_arrival": analytics.ball_analytics_arrival,
    "latest_position_arrival": analytics.latest_position_arrival,
    "avg_speed_10s_arrival": analytics.avg_speed_10s_arrival,
    "collisions_30s_arrival": analytics.collisions_30s_arrival,
    "ball_snapshot": analytics.ball_snapshot,
    "self_collisions": checks.self_collisions,
    "duplicate_events": checks.duplicate_events,
    "null_id_updates": checks.null_id_updates,
    "session_summary": reports.session_summary,
    "ball_speed_stats": reports.ball_speed_stats,
    "top_colliding_balls": reports.top_colliding_balls,
    "collision_partners": reports.collision_partners,
    "repeated_collisions": checks.repeated_collisions,
    "resent_positions": checks.resent_positions,
    "session_minute_activity": reports.session_minute_activity,
    "collision_impact_stats": reports.collision_impact_stats,
    "late_arrivals": checks.late_arrivals,
    "ball_clock_regressions": checks.ball_clock_regressions,
    "key_text_clashes": checks.key_text_clashes,
    "unknown_collision_balls": checks.unknown_collision_balls,
    "invalid_typed_events": checks.invalid_typed_events,
    "id_variants": checks.id_variants,
    "ball_distance_travelled": reports.ball_distance_travelled,
    "state_store_snapshot": state_jobs.state_store_snapshot,
    "state_expired_samples": state_jobs.state_expired_samples,
    "idle_balls": state_jobs.idle_balls,
    "redelivered_records": ingest.redelivered_records,
    "repeated_payloads": ingest.repeated_payloads,
    "window_occupancy": analytics.window_occupancy,
    "ball_idle_gaps": reports.ball_idle_gaps,
    "ball_tracks": motion.ball_tracks,
    "near_misses": motion.near_misses,
    "collision_speed_change": motion.collision_speed_change,
    "ball_stops": motion.ball_stops,
    "session_position_grid": motion.session_position_grid,
    "session_motion_timeline": motion.session_motion_timeline,
}


def test_every_reference_has_a_query():
    assert set(BY_QUERY) == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    assert_same_rows(QUERIES[name](spark, tables), tables, BY_QUERY[name])
