"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a self-contained query over the stored tables registered as views under
their own names (position_events, collision_events, position_records, collision_records,
ball_states). They are written independently of the Spark plans -- the event-time
windows as a self-join, the arrival order as a recursive fold over lists -- so that the
tests can compare the two.
"""

from __future__ import annotations

# Valid updates from both typed tables: positions with speed, both sides of collisions.
UPDATES_CTE = """
WITH pos AS (
    SELECT sessionId, ballId, timestampMs, x, y,
           sqrt(vx * vx + vy * vy) AS speed, false AS collision, seq, 0::INTEGER AS side
    FROM position_events
    WHERE timestampMs IS NOT NULL AND isfinite(x) AND isfinite(y)
      AND isfinite(vx) AND isfinite(vy) AND sqrt(vx * vx + vy * vy) < 1e15
),
valid_collisions AS (
    SELECT * FROM collision_events
    WHERE timestampMs IS NOT NULL AND isfinite(x) AND isfinite(y) AND isfinite(relativeSpeed)
),
updates AS (
    SELECT * FROM pos
    UNION ALL
    SELECT sessionId, ballAId, timestampMs, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, true, seq, 0
    FROM valid_collisions
    UNION ALL
    SELECT sessionId, ballBId, timestampMs, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, true, seq, 1
    FROM valid_collisions
)
"""

POSITION_UPDATES_SQL = UPDATES_CTE + "SELECT * FROM pos"

COLLISION_FANOUT_SQL = UPDATES_CTE + "SELECT * FROM updates WHERE collision"

MERGE_UPDATES_SQL = UPDATES_CTE + "SELECT * FROM updates"

SPEED_MAGNITUDE_SQL = """
SELECT seq,
       CASE WHEN isinf(vx) OR isinf(vy) THEN 'inf'::DOUBLE ELSE sqrt(vx * vx + vy * vy) END AS speed
FROM position_events
"""

BALL_KEYS_SQL = UPDATES_CTE + """
SELECT seq, side, coalesce(sessionId, 'null') || '|' || coalesce(ballId, 'null') AS key
FROM updates
"""

UPDATES_PER_BALL_SQL = UPDATES_CTE + """
SELECT sessionId, ballId,
       count(*) FILTER (WHERE NOT collision) AS positions,
       count(*) FILTER (WHERE collision) AS collisions,
       count(*) AS updates
FROM updates GROUP BY sessionId, ballId
"""


def event_time_sql(speed_window_ms: int = 10_000, collision_window_ms: int = 30_000) -> str:
    """Event-time analytics as a self-join: each update against the earlier updates of
    its ball inside the longest window, plus a carried-forward last position."""
    w = max(speed_window_ms, collision_window_ms)
    return UPDATES_CTE + f"""
, u AS (
    SELECT *, row_number() OVER (PARTITION BY sessionId, ballId, timestampMs, seq, side) AS dup
    FROM updates
),
carried AS (
    SELECT *,
        last_value(x IGNORE NULLS) OVER w AS lx,
        last_value(y IGNORE NULLS) OVER w AS ly,
        last_value(speed IGNORE NULLS) OVER w AS ls
    FROM u
    WINDOW w AS (PARTITION BY sessionId, ballId ORDER BY timestampMs, seq, side, dup
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
windowed AS (
    SELECT l.sessionId, l.ballId, l.timestampMs, l.seq, l.side, l.dup,
        avg(r.speed) FILTER (WHERE NOT r.collision
                             AND r.timestampMs >= l.timestampMs - {speed_window_ms}) AS avg_speed,
        count(*) FILTER (WHERE r.collision
                         AND r.timestampMs >= l.timestampMs - {collision_window_ms}) AS n_coll,
        count(*) FILTER (WHERE NOT r.collision
                         AND r.timestampMs >= l.timestampMs - {speed_window_ms}) AS n_speed
    FROM u l JOIN u r
      ON l.sessionId IS NOT DISTINCT FROM r.sessionId
     AND l.ballId IS NOT DISTINCT FROM r.ballId
     AND r.timestampMs >= l.timestampMs - {w}
     AND r.timestampMs <= l.timestampMs
     AND (r.timestampMs < l.timestampMs
          OR (r.seq < l.seq)
          OR (r.seq = l.seq AND r.side < l.side)
          OR (r.seq = l.seq AND r.side = l.side AND r.dup <= l.dup))
    GROUP BY l.sessionId, l.ballId, l.timestampMs, l.seq, l.side, l.dup
),
analytics AS (
    SELECT c.sessionId, c.ballId, c.timestampMs,
        coalesce(c.lx, 0.0) AS latestX, coalesce(c.ly, 0.0) AS latestY,
        coalesce(c.ls, 0.0) AS currentSpeed,
        coalesce(w.avg_speed, 0.0) AS avgSpeed10s,
        w.n_coll AS collisionsCount30s,
        c.seq, c.side, c.dup, w.n_speed AS speedSamples
    FROM carried c JOIN windowed w
      ON c.sessionId IS NOT DISTINCT FROM w.sessionId AND c.ballId IS NOT DISTINCT FROM w.ballId
     AND c.timestampMs = w.timestampMs AND c.seq = w.seq AND c.side = w.side AND c.dup = w.dup
)
"""


BALL_ANALYTICS_BATCH_SQL = event_time_sql() + """
SELECT sessionId, ballId, timestampMs, latestX, latestY, currentSpeed, avgSpeed10s,
       collisionsCount30s, seq, side FROM analytics
"""

BALL_ANALYTICS_CUSTOM_WINDOWS_SQL = event_time_sql(5_000, 60_000) + """
SELECT sessionId, ballId, timestampMs, latestX, latestY, currentSpeed, avgSpeed10s,
       collisionsCount30s, seq, side FROM analytics
"""

LATEST_POSITION_SQL = event_time_sql() + """
SELECT sessionId, ballId, timestampMs, seq, side, latestX, latestY, currentSpeed FROM analytics
"""

AVG_SPEED_10S_SQL = event_time_sql() + """
SELECT sessionId, ballId, timestampMs, seq, side, avgSpeed10s FROM analytics
"""

COLLISIONS_30S_SQL = event_time_sql() + """
SELECT sessionId, ballId, timestampMs, seq, side, collisionsCount30s FROM analytics
"""

BALL_SNAPSHOT_EVENT_TIME_SQL = event_time_sql() + """
SELECT sessionId, ballId, timestampMs, latestX, latestY, currentSpeed, avgSpeed10s,
       collisionsCount30s, seq, side
FROM (
    SELECT *, row_number() OVER (PARTITION BY sessionId, ballId
                                 ORDER BY timestampMs DESC, seq DESC, side DESC, dup DESC) AS rn
    FROM analytics
) WHERE rn = 1
"""

PEAK_COLLISIONS_30S_SQL = event_time_sql() + """
SELECT sessionId, ballId, peak, timestampMs AS peak_timestampMs, seq AS peak_seq, side AS peak_side
FROM (
    SELECT *, row_number() OVER (PARTITION BY sessionId, ballId ORDER BY timestampMs, seq, side) AS rn
    FROM (
        SELECT *, max(collisionsCount30s) OVER (PARTITION BY sessionId, ballId) AS peak
        FROM analytics
    ) WHERE collisionsCount30s = peak
) WHERE rn = 1
"""

# Per ball: the most speed samples and collisions held in the trailing windows, and the
# first update (in time, seq, side order) holding the most samples.
WINDOW_OCCUPANCY_SQL = event_time_sql() + """
, occ AS (
    SELECT sessionId, ballId, count(*) AS updates, max(speedSamples) AS max_speed_samples,
           max(collisionsCount30s) AS max_collisions
    FROM analytics GROUP BY sessionId, ballId
),
first_peak AS (
    SELECT * FROM (
        SELECT a.sessionId, a.ballId, a.timestampMs, a.seq, a.side,
               row_number() OVER (PARTITION BY a.sessionId, a.ballId
                                  ORDER BY a.timestampMs, a.seq, a.side) AS rn
        FROM analytics a JOIN occ o
          ON a.sessionId IS NOT DISTINCT FROM o.sessionId AND a.ballId IS NOT DISTINCT FROM o.ballId
        WHERE a.speedSamples = o.max_speed_samples
    ) WHERE rn = 1
)
SELECT o.sessionId, o.ballId, o.updates, o.max_speed_samples,
       f.timestampMs AS peak_timestampMs, f.seq AS peak_seq, f.side AS peak_side, o.max_collisions
FROM occ o JOIN first_peak f
  ON o.sessionId IS NOT DISTINCT FROM f.sessionId AND o.ballId IS NOT DISTINCT FROM f.ballId
"""

# Arrival order: a recursive fold per ball over its updates numbered by (seq, side),
# carrying both queues as lists. Trimming keeps each list from its first element that is
# inside the window, so an old element behind a live head survives.
ARRIVAL_CTE = UPDATES_CTE.replace("WITH pos AS", "WITH RECURSIVE pos AS", 1) + """
, u AS (
    SELECT *, row_number() OVER (PARTITION BY sessionId, ballId ORDER BY seq, side) AS n
    FROM updates
),
fold AS (
    SELECT sessionId, ballId, n, timestampMs, seq, side,
        CASE WHEN collision THEN 0.0 ELSE x END AS lx,
        CASE WHEN collision THEN 0.0 ELSE y END AS ly,
        CASE WHEN collision THEN 0.0 ELSE speed END AS ls,
        CASE WHEN collision THEN []::STRUCT(t BIGINT, s DOUBLE)[]
             ELSE [{'t': timestampMs, 's': speed}] END AS sq,
        CASE WHEN collision THEN [timestampMs] ELSE []::BIGINT[] END AS cq
    FROM u WHERE n = 1
    UNION ALL
    SELECT sessionId, ballId, n, timestampMs, seq, side, lx, ly, ls,
        list_slice(sq0, coalesce(list_position(
            list_transform(sq0, lambda e: e.t >= timestampMs - 10000), true), len(sq0) + 1), len(sq0)),
        list_slice(cq0, coalesce(list_position(
            list_transform(cq0, lambda e: e >= timestampMs - 30000), true), len(cq0) + 1), len(cq0))
    FROM (
        SELECT u.sessionId, u.ballId, u.n, u.timestampMs, u.seq, u.side,
            CASE WHEN u.collision THEN f.lx ELSE u.x END AS lx,
            CASE WHEN u.collision THEN f.ly ELSE u.y END AS ly,
            CASE WHEN u.collision THEN f.ls ELSE u.speed END AS ls,
            CASE WHEN u.collision THEN f.sq
                 ELSE list_append(f.sq, {'t': u.timestampMs, 's': u.speed}) END AS sq0,
            CASE WHEN u.collision THEN list_append(f.cq, u.timestampMs) ELSE f.cq END AS cq0
        FROM fold f JOIN u
          ON u.sessionId IS NOT DISTINCT FROM f.sessionId
         AND u.ballId IS NOT DISTINCT FROM f.ballId
         AND u.n = f.n + 1
    )
),
arrival AS (
    SELECT sessionId, ballId, timestampMs, lx AS latestX, ly AS latestY, ls AS currentSpeed,
        coalesce(list_avg(list_transform(sq, lambda e: e.s)), 0.0) AS avgSpeed10s,
        len(cq)::BIGINT AS collisionsCount30s, seq, side, n
    FROM fold
)
"""

BALL_ANALYTICS_ARRIVAL_SQL = ARRIVAL_CTE + """
SELECT sessionId, ballId, timestampMs, latestX, latestY, currentSpeed, avgSpeed10s,
       collisionsCount30s, seq, side FROM arrival
"""

LATEST_POSITION_ARRIVAL_SQL = ARRIVAL_CTE + """
SELECT sessionId, ballId, timestampMs, seq, side, latestX, latestY, currentSpeed FROM arrival
"""

AVG_SPEED_10S_ARRIVAL_SQL = ARRIVAL_CTE + """
SELECT sessionId, ballId, timestampMs, seq, side, avgSpeed10s FROM arrival
"""

COLLISIONS_30S_ARRIVAL_SQL = ARRIVAL_CTE + """
SELECT sessionId, ballId, timestampMs, seq, side, collisionsCount30s FROM arrival
"""

BALL_SNAPSHOT_SQL = ARRIVAL_CTE + """
SELECT sessionId, ballId, timestampMs, latestX, latestY, currentSpeed, avgSpeed10s,
       collisionsCount30s, seq, side
FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, ballId ORDER BY n DESC) AS rn FROM arrival)
WHERE rn = 1
"""

SELF_COLLISIONS_SQL = UPDATES_CTE + """
SELECT seq, sessionId, ballAId AS ballId, timestampMs FROM valid_collisions WHERE ballAId = ballBId
"""

DUPLICATE_EVENTS_SQL = """
SELECT 'position' AS source, seq, count(*) AS copies FROM position_events GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'collision', seq, count(*) FROM collision_events GROUP BY seq HAVING count(*) > 1
"""

NULL_ID_UPDATES_SQL = UPDATES_CTE + """
SELECT seq, side, sessionId, ballId, collision FROM updates
WHERE sessionId IS NULL OR ballId IS NULL
"""

SESSION_SUMMARY_SQL = UPDATES_CTE + """
SELECT sessionId, count(DISTINCT ballId) AS balls,
       count(*) FILTER (WHERE NOT collision) AS positions,
       count(*) FILTER (WHERE collision AND side = 0) AS collisions,
       min(timestampMs) AS first_ms, max(timestampMs) AS last_ms,
       max(timestampMs) - min(timestampMs) AS span_ms
FROM updates GROUP BY sessionId
"""

BALL_SPEED_STATS_SQL = UPDATES_CTE + """
SELECT sessionId, ballId, count(*) AS samples, min(speed) AS min_speed, max(speed) AS max_speed,
       avg(speed) AS mean_speed, stddev_samp(speed) AS stddev_speed
FROM pos GROUP BY sessionId, ballId
"""

TOP_COLLIDING_BALLS_SQL = UPDATES_CTE + """
SELECT rank::INTEGER AS rank, sessionId, ballId, collisions FROM (
    SELECT sessionId, ballId, count(*) AS collisions,
           row_number() OVER (ORDER BY count(*) DESC, sessionId ASC NULLS LAST,
                                       ballId ASC NULLS LAST) AS rank
    FROM updates WHERE collision GROUP BY sessionId, ballId
) WHERE rank <= 10
"""

COLLISION_PARTNERS_SQL = UPDATES_CTE + """
SELECT sessionId,
       CASE WHEN ballAId < ballBId THEN ballAId ELSE ballBId END AS ball_lo,
       CASE WHEN ballAId < ballBId THEN ballBId ELSE ballAId END AS ball_hi,
       count(*) AS collisions, min(timestampMs) AS first_ms, max(timestampMs) AS last_ms
FROM valid_collisions
WHERE ballAId IS NOT NULL AND ballBId IS NOT NULL AND ballAId <> ballBId
GROUP BY ALL
"""

REPEATED_COLLISIONS_SQL = UPDATES_CTE + """
SELECT sessionId, ball_lo, ball_hi, timestampMs, count(DISTINCT seq) AS reports FROM (
    SELECT sessionId, timestampMs, seq,
        CASE WHEN ballAId IS NULL THEN ballBId WHEN ballBId IS NULL THEN ballAId
             WHEN ballAId < ballBId THEN ballAId ELSE ballBId END AS ball_lo,
        CASE WHEN ballAId IS NULL OR ballBId IS NULL THEN NULL
             WHEN ballAId < ballBId THEN ballBId ELSE ballAId END AS ball_hi
    FROM valid_collisions
) GROUP BY sessionId, ball_lo, ball_hi, timestampMs HAVING count(DISTINCT seq) > 1
"""

RESENT_POSITIONS_SQL = """
SELECT sessionId, ballId, timestampMs, count(DISTINCT seq) AS reports,
       count(DISTINCT [vx, vy]) AS velocities
FROM position_events
WHERE timestampMs IS NOT NULL AND isfinite(x) AND isfinite(y)
  AND isfinite(vx) AND isfinite(vy) AND sqrt(vx * vx + vy * vy) < 1e15
GROUP BY sessionId, ballId, timestampMs HAVING count(DISTINCT [vx, vy]) > 1
"""

SESSION_MINUTE_ACTIVITY_SQL = UPDATES_CTE + """
SELECT sessionId, timestampMs - (timestampMs % 60000) AS minute_ms,
       count(*) FILTER (WHERE NOT collision) AS positions,
       count(*) FILTER (WHERE collision AND side = 0) AS collisions,
       count(DISTINCT ballId) AS balls
FROM updates GROUP BY ALL
"""

COLLISION_IMPACT_STATS_SQL = UPDATES_CTE + """
SELECT sessionId, count(*) AS collisions, count(*) FILTER (WHERE ballBId IS NULL) AS wall_hits,
       avg(relativeSpeed) AS mean_relative_speed, max(relativeSpeed) AS max_relative_speed
FROM valid_collisions GROUP BY sessionId
"""

LATE_ARRIVALS_SQL = UPDATES_CTE + """
SELECT sessionId, ballId, seq, side, timestampMs, prev_max - timestampMs AS lag_ms FROM (
    SELECT *, max(timestampMs) OVER (PARTITION BY sessionId, ballId ORDER BY seq, side
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM updates
) WHERE timestampMs < prev_max
"""

BALL_CLOCK_REGRESSIONS_SQL = UPDATES_CTE + """
SELECT sessionId, ballId, count(*) AS regressions, max(prev - timestampMs) AS max_back_ms FROM (
    SELECT *, lag(timestampMs) OVER (PARTITION BY sessionId, ballId ORDER BY seq, side) AS prev
    FROM updates
) WHERE timestampMs < prev GROUP BY sessionId, ballId
"""

KEY_TEXT_CLASHES_SQL = UPDATES_CTE + """
SELECT key, sessionId, ballId FROM (
    SELECT *, count(*) OVER (PARTITION BY key) AS n FROM (
        SELECT DISTINCT sessionId, ballId,
               coalesce(sessionId, 'null') || '|' || coalesce(ballId, 'null') AS key
        FROM updates)
) WHERE n > 1
"""

UNKNOWN_COLLISION_BALLS_SQL = UPDATES_CTE + """
SELECT c.seq, c.side, c.sessionId, c.ballId FROM updates c
WHERE c.collision AND NOT EXISTS (
    SELECT 1 FROM pos p WHERE p.sessionId IS NOT DISTINCT FROM c.sessionId
                          AND p.ballId IS NOT DISTINCT FROM c.ballId)
"""

INVALID_TYPED_EVENTS_SQL = """
SELECT 'position' AS source, seq,
       CASE WHEN timestampMs IS NULL OR x IS NULL OR y IS NULL OR vx IS NULL OR vy IS NULL
            THEN 'null_value' ELSE 'out_of_range' END AS reason
FROM position_events
WHERE NOT coalesce(timestampMs IS NOT NULL AND isfinite(x) AND isfinite(y) AND isfinite(vx)
                   AND isfinite(vy) AND sqrt(vx * vx + vy * vy) < 1e15, false)
UNION ALL
SELECT 'collision', seq,
       CASE WHEN timestampMs IS NULL OR x IS NULL OR y IS NULL OR relativeSpeed IS NULL
            THEN 'null_value' ELSE 'out_of_range' END
FROM collision_events
WHERE NOT coalesce(timestampMs IS NOT NULL AND isfinite(x) AND isfinite(y)
                   AND isfinite(relativeSpeed), false)
"""

ID_VARIANTS_SQL = UPDATES_CTE + """
SELECT sessionId, normal_id, count(DISTINCT ballId) AS variants, count(*) AS updates FROM (
    SELECT sessionId, ballId, lower(regexp_replace(ballId, '^\\s+|\\s+$', '', 'g')) AS normal_id
    FROM updates WHERE ballId IS NOT NULL
) GROUP BY sessionId, normal_id HAVING count(DISTINCT ballId) > 1
"""

BALL_DISTANCE_TRAVELLED_SQL = UPDATES_CTE + """
SELECT sessionId, ballId, count(*) AS positions,
       coalesce(sum(sqrt((x - px) * (x - px) + (y - py) * (y - py))), 0.0) AS distance,
       min(timestampMs) AS first_ms, max(timestampMs) AS last_ms
FROM (
    SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py FROM (
        SELECT DISTINCT ON (sessionId, ballId, seq) * FROM pos)
    WINDOW w AS (PARTITION BY sessionId, ballId ORDER BY timestampMs, seq)
) GROUP BY sessionId, ballId
"""

STATE_STORE_SNAPSHOT_SQL = """
SELECT sessionId, ballId, latestTimestampMs AS timestampMs, latestX, latestY, currentSpeed,
       coalesce(list_avg(list_transform(speedSamples, lambda s: s.speed)), 0.0) AS avgSpeed10s,
       len(collisionTimestamps)::BIGINT AS collisionsCount30s, NULL::BIGINT AS seq, 0::INTEGER AS side
FROM ball_states
"""

STATE_EXPIRED_SAMPLES_SQL = """
SELECT key, sessionId, ballId, stale_speeds, stale_collisions FROM (
    SELECT key, sessionId, ballId,
        len(list_filter(speedSamples, lambda s: s.timestampMs < latestTimestampMs - 10000))::BIGINT
            AS stale_speeds,
        len(list_filter(collisionTimestamps, lambda t: t < latestTimestampMs - 30000))::BIGINT
            AS stale_collisions
    FROM ball_states
) WHERE stale_speeds > 0 OR stale_collisions > 0
"""

IDLE_BALLS_SQL = UPDATES_CTE + """
SELECT s.key, s.sessionId, s.ballId, s.latestTimestampMs FROM ball_states s
WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.sessionId IS NOT DISTINCT FROM s.sessionId
                                           AND u.ballId IS NOT DISTINCT FROM s.ballId)
"""

REDELIVERED_RECORDS_SQL = """
SELECT source, topic_partition, topic_offset, min(seq) AS seq, count(*) AS copies FROM (
    SELECT 'position' AS source, * FROM position_records
    UNION ALL SELECT 'collision', * FROM collision_records
) GROUP BY source, topic_partition, topic_offset HAVING count(*) > 1
"""

REPEATED_PAYLOADS_SQL = """
SELECT source, value, count(DISTINCT seq) AS seqs, min(seq) AS first_seq FROM (
    SELECT 'position' AS source, seq, value FROM position_records
    UNION ALL SELECT 'collision', seq, value FROM collision_records
) WHERE value IS NOT NULL GROUP BY source, value HAVING count(DISTINCT seq) > 1
"""

# Per ball: longest event-time gap between consecutive updates (where the earliest such gap
# starts) and the time from the ball's last update to its session's last update.
BALL_IDLE_GAPS_SQL = UPDATES_CTE + """
, g AS (
    SELECT sessionId, ballId, timestampMs,
           timestampMs - lag(timestampMs) OVER (PARTITION BY sessionId, ballId ORDER BY timestampMs) AS gap
    FROM updates
),
per_ball AS (
    SELECT sessionId, ballId, count(*) AS updates, min(timestampMs) AS first_ms,
           max(timestampMs) AS last_ms, max(gap) AS longest_gap_ms
    FROM g GROUP BY sessionId, ballId
),
starts AS (
    SELECT g.sessionId, g.ballId, min(g.timestampMs - g.gap) AS gap_start_ms
    FROM g JOIN per_ball p
      ON g.sessionId IS NOT DISTINCT FROM p.sessionId AND g.ballId IS NOT DISTINCT FROM p.ballId
    WHERE g.gap = p.longest_gap_ms
    GROUP BY g.sessionId, g.ballId
),
sessions AS (
    SELECT sessionId, max(timestampMs) AS session_last FROM updates GROUP BY sessionId
)
SELECT p.sessionId, p.ballId, p.updates, p.first_ms, p.last_ms, p.longest_gap_ms,
       st.gap_start_ms, s.session_last - p.last_ms AS silent_tail_ms
FROM per_ball p
LEFT JOIN starts st
  ON p.sessionId IS NOT DISTINCT FROM st.sessionId AND p.ballId IS NOT DISTINCT FROM st.ballId
LEFT JOIN sessions s ON p.sessionId IS NOT DISTINCT FROM s.sessionId
"""

# One position per ball and time, then pairs of consecutive ones.
LEGS_CTE = UPDATES_CTE + """
, latest AS (
    SELECT sessionId, ballId, timestampMs, arg_max(x, seq) AS x, arg_max(y, seq) AS y, arg_max(speed, seq) AS speed
    FROM pos GROUP BY sessionId, ballId, timestampMs
),
legs AS (
    SELECT *, lead(timestampMs) OVER w AS next_ms, lead(x) OVER w AS next_x, lead(y) OVER w AS next_y
    FROM latest WINDOW w AS (PARTITION BY sessionId, ballId ORDER BY timestampMs)
)
"""


def tracks_cte(step_ms: int) -> str:
    return LEGS_CTE + f"""
, ticks AS (
    SELECT *, unnest(range(
        CAST(ceil(timestampMs::DECIMAL(20, 0) / {step_ms}) AS BIGINT) * {step_ms},
        CASE WHEN next_ms - timestampMs <= 5000 THEN next_ms ELSE timestampMs + 1 END,
        {step_ms}
    )) AS tick_ms
    FROM legs
),
tracks AS (
    SELECT sessionId, ballId, tick_ms,
        CASE WHEN tick_ms = timestampMs THEN x
             ELSE x + (next_x - x) * (tick_ms - timestampMs) / (next_ms - timestampMs) END AS x,
        CASE WHEN tick_ms = timestampMs THEN y
             ELSE y + (next_y - y) * (tick_ms - timestampMs) / (next_ms - timestampMs) END AS y
    FROM ticks
)
"""


BALL_TRACKS_SQL = tracks_cte(1_000) + "SELECT * FROM tracks"

NEAR_MISSES_SQL = tracks_cte(100) + """
SELECT a.sessionId, a.ballId AS ball_lo, b.ballId AS ball_hi, a.tick_ms,
       sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance
FROM tracks a JOIN tracks b ON a.sessionId = b.sessionId AND a.tick_ms = b.tick_ms AND a.ballId < b.ballId
WHERE sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) < 0.2
  AND NOT EXISTS (
    SELECT 1 FROM valid_collisions c
    WHERE c.sessionId = a.sessionId AND c.timestampMs BETWEEN a.tick_ms - 1000 AND a.tick_ms + 1000
      AND ((c.ballAId = a.ballId AND c.ballBId = b.ballId) OR (c.ballAId = b.ballId AND c.ballBId = a.ballId))
  )
"""

COLLISION_SPEED_CHANGE_SQL = LEGS_CTE + """
, hits AS (
    SELECT DISTINCT seq, ballId, sessionId, timestampMs, relativeSpeed
    FROM (SELECT *, unnest([ballAId, ballBId]) AS ballId FROM valid_collisions) WHERE ballId IS NOT NULL
)
SELECT h.seq, h.ballId, h.sessionId, h.timestampMs, h.relativeSpeed,
       arg_max(p.speed, p.timestampMs) FILTER (WHERE p.timestampMs < h.timestampMs) AS speed_before,
       arg_min(p.speed, p.timestampMs) FILTER (WHERE p.timestampMs > h.timestampMs) AS speed_after
FROM hits h LEFT JOIN latest p
  ON p.ballId = h.ballId AND p.sessionId IS NOT DISTINCT FROM h.sessionId
 AND p.timestampMs BETWEEN h.timestampMs - 5000 AND h.timestampMs + 5000
GROUP BY ALL
"""

BALL_STOPS_SQL = UPDATES_CTE + """
, numbered AS (
    SELECT *, count(*) FILTER (WHERE speed >= 0.5) OVER (
        PARTITION BY sessionId, ballId ORDER BY timestampMs, seq ROWS UNBOUNDED PRECEDING) AS run
    FROM (SELECT DISTINCT * FROM pos)
)
SELECT sessionId, ballId, min(timestampMs) AS start_ms, max(timestampMs) AS end_ms,
       first(x ORDER BY timestampMs, seq) AS x, first(y ORDER BY timestampMs, seq) AS y
FROM numbered WHERE speed < 0.5
GROUP BY sessionId, ballId, run HAVING max(timestampMs) - min(timestampMs) >= 1000
"""

SESSION_MOTION_TIMELINE_SQL = LEGS_CTE + """
, seconds AS (SELECT DISTINCT sessionId, floor(timestampMs / 1000)::BIGINT AS second FROM pos),
speeds AS (
    SELECT s.sessionId, s.second, p.ballId, arg_max(p.speed, p.timestampMs) AS speed
    FROM seconds s JOIN latest p
      ON p.sessionId IS NOT DISTINCT FROM s.sessionId AND p.timestampMs < (s.second + 1) * 1000
    GROUP BY s.sessionId, s.second, p.ballId
)
SELECT sessionId, second, count(*) AS balls, avg(speed) AS mean_speed, max(speed) AS max_speed
FROM speeds GROUP BY sessionId, second
"""

SESSION_POSITION_GRID_SQL = UPDATES_CTE + """
, cells AS (
    SELECT *, greatest(least(floor(x)::DECIMAL(38, 0), 9223372036854775807), -9223372036854775808)::BIGINT AS cell_x,
           greatest(least(floor(y)::DECIMAL(38, 0), 9223372036854775807), -9223372036854775808)::BIGINT AS cell_y
    FROM pos
)
SELECT sessionId, cell_x, cell_y, count(*) AS positions, count(DISTINCT ballId) AS balls
FROM cells GROUP BY sessionId, cell_x, cell_y
"""


# Query name -> reference SQL.
BY_QUERY = {
    "position_updates": POSITION_UPDATES_SQL,
    "collision_fanout": COLLISION_FANOUT_SQL,
    "merge_updates": MERGE_UPDATES_SQL,
    "speed_magnitude": SPEED_MAGNITUDE_SQL,
    "ball_keys": BALL_KEYS_SQL,
    "updates_per_ball": UPDATES_PER_BALL_SQL,
    "ball_analytics_batch": BALL_ANALYTICS_BATCH_SQL,
    "ball_analytics_custom_windows": BALL_ANALYTICS_CUSTOM_WINDOWS_SQL,
    "latest_position": LATEST_POSITION_SQL,
    "avg_speed_10s": AVG_SPEED_10S_SQL,
    "collisions_30s": COLLISIONS_30S_SQL,
    "ball_snapshot_event_time": BALL_SNAPSHOT_EVENT_TIME_SQL,
    "peak_collisions_30s": PEAK_COLLISIONS_30S_SQL,
    "ball_analytics_arrival": BALL_ANALYTICS_ARRIVAL_SQL,
    "latest_position_arrival": LATEST_POSITION_ARRIVAL_SQL,
    "avg_speed_10s_arrival": AVG_SPEED_10S_ARRIVAL_SQL,
    "collisions_30s_arrival": COLLISIONS_30S_ARRIVAL_SQL,
    "ball_snapshot": BALL_SNAPSHOT_SQL,
    "self_collisions": SELF_COLLISIONS_SQL,
    "duplicate_events": DUPLICATE_EVENTS_SQL,
    "null_id_updates": NULL_ID_UPDATES_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "ball_speed_stats": BALL_SPEED_STATS_SQL,
    "top_colliding_balls": TOP_COLLIDING_BALLS_SQL,
    "collision_partners": COLLISION_PARTNERS_SQL,
    "repeated_collisions": REPEATED_COLLISIONS_SQL,
    "resent_positions": RESENT_POSITIONS_SQL,
    "session_minute_activity": SESSION_MINUTE_ACTIVITY_SQL,
    "collision_impact_stats": COLLISION_IMPACT_STATS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "ball_clock_regressions": BALL_CLOCK_REGRESSIONS_SQL,
    "key_text_clashes": KEY_TEXT_CLASHES_SQL,
    "unknown_collision_balls": UNKNOWN_COLLISION_BALLS_SQL,
    "invalid_typed_events": INVALID_TYPED_EVENTS_SQL,
    "id_variants": ID_VARIANTS_SQL,
    "ball_distance_travelled": BALL_DISTANCE_TRAVELLED_SQL,
    "state_store_snapshot": STATE_STORE_SNAPSHOT_SQL,
    "state_expired_samples": STATE_EXPIRED_SAMPLES_SQL,
    "idle_balls": IDLE_BALLS_SQL,
    "redelivered_records": REDELIVERED_RECORDS_SQL,
    "repeated_payloads": REPEATED_PAYLOADS_SQL,
    "window_occupancy": WINDOW_OCCUPANCY_SQL,
    "ball_idle_gaps": BALL_IDLE_GAPS_SQL,
    "ball_tracks": BALL_TRACKS_SQL,
    "near_misses": NEAR_MISSES_SQL,
    "collision_speed_change": COLLISION_SPEED_CHANGE_SQL,
    "ball_stops": BALL_STOPS_SQL,
    "session_position_grid": SESSION_POSITION_GRID_SQL,
    "session_motion_timeline": SESSION_MOTION_TIMELINE_SQL,
}
