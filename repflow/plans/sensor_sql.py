"""Reference SQL for the capture-cleaning steps, for checking them on another engine.

Each constant is one DuckDB query over the ``samples`` and ``device_events``
exports registered as views under those names, and states the result of the
job of the same name.
"""

_IDS = """
sample_rows AS (
  SELECT CASE WHEN regexp_matches(stem, 'session[0-9]+')
              THEN regexp_extract(stem, 'session[0-9]+') ELSE stem END AS session_id,
         host_ts, device_ts_s, tof_mm, ax, ay, az, gx, gy, gz
  FROM (SELECT *, regexp_replace(regexp_extract(file_name, '[^/]*$'), '(.)\\.[^.]*$', '\\1')
                  AS stem FROM samples)),
event_rows AS (
  SELECT CASE WHEN regexp_matches(stem, 'session[0-9]+')
              THEN regexp_extract(stem, 'session[0-9]+') ELSE stem END AS session_id,
         host_ts, device_ts_ms, event, value, state
  FROM (SELECT *, regexp_replace(regexp_extract(file_name, '[^/]*$'), '(.)\\.[^.]*$', '\\1')
                  AS stem FROM device_events)),
markers AS (
  SELECT session_id,
         arg_max(value, (device_ts_ms, host_ts IS NOT NULL, host_ts, value))
           FILTER (WHERE event = 'BASELINE_LOCKED_MM' AND value IS NOT NULL AND NOT isnan(value))
           AS baseline_locked_mm,
         min(host_ts) FILTER (WHERE event = 'RECORDING_START') AS recording_start
  FROM event_rows GROUP BY session_id),
coerced AS (
  SELECT session_id, host_ts,
         CASE WHEN isnan(device_ts_s) THEN NULL ELSE device_ts_s END AS device_ts_s,
         CASE WHEN isnan(tof_mm) THEN NULL ELSE tof_mm END AS tof_mm,
         CASE WHEN isnan(ax) THEN NULL ELSE ax END AS ax,
         CASE WHEN isnan(ay) THEN NULL ELSE ay END AS ay,
         CASE WHEN isnan(az) THEN NULL ELSE az END AS az,
         CASE WHEN isnan(gx) THEN NULL ELSE gx END AS gx,
         CASE WHEN isnan(gy) THEN NULL ELSE gy END AS gy,
         CASE WHEN isnan(gz) THEN NULL ELSE gz END AS gz
  FROM sample_rows),
kept AS (SELECT * FROM coerced WHERE device_ts_s IS NOT NULL),
trimmed AS (
  SELECT k.* FROM kept k LEFT JOIN markers m USING (session_id)
  WHERE m.recording_start IS NULL OR k.host_ts >= m.recording_start),
deduped AS (
  SELECT session_id, host_ts, device_ts_s, tof_mm, ax, ay, az, gx, gy, gz FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, device_ts_s
      ORDER BY host_ts NULLS LAST, tof_mm NULLS LAST, ax NULLS LAST, ay NULLS LAST,
               az NULLS LAST, gx NULLS LAST, gy NULLS LAST, gz NULLS LAST) AS rn
    FROM trimmed) WHERE rn = 1),
timed AS (
  SELECT *, device_ts_s - min(device_ts_s) OVER (PARTITION BY session_id) AS t_s,
         device_ts_s - lag(device_ts_s) OVER (PARTITION BY session_id ORDER BY device_ts_s)
           AS dt_s
  FROM deduped),
segmented AS (
  SELECT *, CAST(sum(CASE WHEN dt_s > 1.0 THEN 1 ELSE 0 END) OVER (
           PARTITION BY session_id ORDER BY device_ts_s
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS segment_id
  FROM timed)
"""

_CHANNELS = "host_ts, device_ts_s, tof_mm, ax, ay, az, gx, gy, gz"

READ_SAMPLES = f"WITH {_IDS} SELECT session_id, {_CHANNELS} FROM sample_rows"

READ_DEVICE_EVENTS = f"""WITH {_IDS}
SELECT session_id, host_ts, device_ts_ms, event, value, state FROM event_rows"""

SESSION_MARKERS = f"""WITH {_IDS}
SELECT session_id, baseline_locked_mm, recording_start FROM markers"""

COERCE_SAMPLES = f"WITH {_IDS} SELECT session_id, {_CHANNELS} FROM kept"

TRIM_TO_RECORDING = f"WITH {_IDS} SELECT session_id, {_CHANNELS} FROM trimmed"

DEDUPE_SAMPLES = f"WITH {_IDS} SELECT session_id, {_CHANNELS} FROM deduped"

ADD_TIME_AXIS = f"WITH {_IDS} SELECT session_id, {_CHANNELS}, t_s, dt_s FROM timed"

SPLIT_SEGMENTS = f"""WITH {_IDS}
SELECT session_id, segment_id, {_CHANNELS}, t_s, dt_s FROM segmented"""


_VALUES = ["device_ts_s", "tof_mm", "ax", "ay", "az", "gx", "gy", "gz"]


def _interpolated(c: str) -> str:
    """One column at a merged-list position: own raw value, else linear by position
    between the nearest non-missing raw neighbours, else the nearest one."""
    return f"""CASE WHEN is_raw AND {c} IS NOT NULL THEN {c}
      WHEN {c}_pp IS NOT NULL AND {c}_np IS NOT NULL
        THEN {c}_pv + ({c}_nv - {c}_pv)
             * CAST(pos - {c}_pp AS DOUBLE) / CAST({c}_np - {c}_pp AS DOUBLE)
      WHEN {c}_pp IS NOT NULL THEN {c}_pv ELSE {c}_nv END AS {c}"""


_NEIGHBOURS = ",\n".join(
    f"""last_value(CASE WHEN is_raw AND {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER fwd AS {c}_pp,
last_value(CASE WHEN is_raw AND {c} IS NOT NULL THEN {c} END IGNORE NULLS) OVER fwd AS {c}_pv,
first_value(CASE WHEN is_raw AND {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER bwd AS {c}_np,
first_value(CASE WHEN is_raw AND {c} IS NOT NULL THEN {c} END IGNORE NULLS) OVER bwd AS {c}_nv"""
    for c in _VALUES)

_RESAMPLED = f"""
seg AS (
  SELECT session_id, segment_id, min(t_s) AS t0, max(t_s) AS t1, count(*) AS n,
         first(host_ts ORDER BY t_s) AS host0,
         CAST(round(min(t_s) * 1000000.0) AS BIGINT) AS t0_us,
         CAST(round(max(t_s) * 1000000.0) AS BIGINT) AS t1_us
  FROM segmented GROUP BY session_id, segment_id),
raw AS (SELECT *, CAST(round(t_s * 1000000.0) AS BIGINT) AS t_us FROM segmented),
grid AS (
  SELECT session_id, segment_id, t_us FROM (
    SELECT session_id, segment_id, t1_us,
           CAST(round((t0 + k / 10.0) * 1000000.0) AS BIGINT) AS t_us
    FROM (SELECT *, unnest(range(0, CAST(ceil((t1 - t0) * 10) AS BIGINT) + 2)) AS k
          FROM seg WHERE n > 1))
  WHERE t_us <= t1_us),
points AS (
  SELECT r.session_id, r.segment_id, r.t_us, TRUE AS is_raw, g.t_us IS NOT NULL AS on_grid,
         r.dt_s, {", ".join("r." + c for c in _VALUES)}
  FROM raw r LEFT JOIN grid g USING (session_id, segment_id, t_us)
  UNION ALL
  SELECT g.session_id, g.segment_id, g.t_us, FALSE, TRUE, NULL,
         {", ".join("NULL" for _ in _VALUES)}
  FROM grid g ANTI JOIN raw r USING (session_id, segment_id, t_us)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, segment_id ORDER BY t_us) AS pos
  FROM points),
near AS (
  SELECT *, {_NEIGHBOURS}
  FROM numbered
  WINDOW fwd AS (PARTITION BY session_id, segment_id ORDER BY t_us
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bwd AS (PARTITION BY session_id, segment_id ORDER BY t_us
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
resampled AS (
  SELECT x.session_id, x.segment_id,
         CASE WHEN s.n = 1 THEN s.host0
              ELSE s.host0 + to_microseconds(x.t_us - s.t0_us) END AS host_ts,
         {", ".join(_interpolated(c) for c in _VALUES)},
         CASE WHEN s.n = 1 THEN s.t0 ELSE x.t_us / 1000000.0 END AS t_s,
         CASE WHEN x.is_raw THEN x.dt_s END AS dt_s
  FROM near x JOIN seg s USING (session_id, segment_id)
  WHERE x.on_grid OR s.n = 1),
magnitudes AS (
  SELECT *, sqrt(ax * ax + ay * ay + az * az) AS a_mag,
         sqrt(gx * gx + gy * gy + gz * gz) AS g_mag
  FROM resampled),
prepared AS (
  SELECT *,
    coalesce(tof_mm - lag(tof_mm) OVER w, 0.0) AS tof_mm_diff,
    coalesce(a_mag - lag(a_mag) OVER w, 0.0) AS a_mag_diff,
    coalesce(g_mag - lag(g_mag) OVER w, 0.0) AS g_mag_diff
  FROM magnitudes
  WINDOW w AS (PARTITION BY session_id, segment_id ORDER BY t_s))
"""

_SEG_COLS = f"session_id, segment_id, {_CHANNELS}, t_s, dt_s"

RESAMPLE_SEGMENTS = f"WITH {_IDS}, {_RESAMPLED} SELECT {_SEG_COLS} FROM resampled"

ADD_MAGNITUDES = f"WITH {_IDS}, {_RESAMPLED} SELECT {_SEG_COLS}, a_mag, g_mag FROM magnitudes"

PREPARE_SAMPLES = f"""WITH {_IDS}, {_RESAMPLED}
SELECT {_SEG_COLS}, a_mag, g_mag, tof_mm_diff, a_mag_diff, g_mag_diff FROM prepared"""

ADD_DELTAS = PREPARE_SAMPLES


_FEATURE_CHANNELS = ["tof_mm", "ax", "ay", "az", "gx", "gy", "gz", "a_mag", "g_mag",
                     "tof_mm_diff", "a_mag_diff", "g_mag_diff"]
_STATS = ",\n".join(
    f"avg({c}) AS {c}_mean, stddev_pop({c}) AS {c}_std, min({c}) AS {c}_min, "
    f"max({c}) AS {c}_max, max({c}) - min({c}) AS {c}_range" for c in _FEATURE_CHANNELS)
_FEATURES = ", ".join(f"{c}_{s}" for c in _FEATURE_CHANNELS
                      for s in ["mean", "std", "min", "max", "range"])
_LABELS = ("session_id, segment_id, window_start_s, window_end_s, baseline_mm, baseline_source, "
           "depth_mm, label_pushup")

_WINDOWS = f"""
spans AS (
  SELECT session_id, segment_id, min(CAST(round(t_s * 1000000.0) AS BIGINT)) AS t0_us,
         max(CAST(round(t_s * 1000000.0) AS BIGINT)) AS t1_us
  FROM prepared GROUP BY session_id, segment_id),
wins AS (
  SELECT session_id, segment_id, t0_us + k * 500000 AS start_us,
         t0_us + k * 500000 + 2000000 AS end_us
  FROM (SELECT *, unnest(range(0, (t1_us - t0_us - 2000000) // 500000 + 1)) AS k
        FROM spans WHERE t1_us - t0_us >= 2000000)),
assigned AS (
  SELECT w.start_us, w.end_us, p.*
  FROM prepared p JOIN wins w
    ON p.session_id = w.session_id AND p.segment_id = w.segment_id
   AND w.start_us <= CAST(round(p.t_s * 1000000.0) AS BIGINT)
   AND CAST(round(p.t_s * 1000000.0) AS BIGINT) < w.end_us),
stats AS (
  SELECT session_id, segment_id, start_us / 1000000.0 AS window_start_s,
         end_us / 1000000.0 AS window_end_s, {_STATS}
  FROM assigned GROUP BY session_id, segment_id, start_us, end_us HAVING count(*) >= 10),
baselines AS (
  SELECT p.session_id, p.segment_id,
         CASE WHEN any_value(m.baseline_locked_mm) IS NOT NULL
              THEN any_value(m.baseline_locked_mm) ELSE quantile_cont(p.tof_mm, 0.9) END
           AS baseline_mm,
         CASE WHEN any_value(m.baseline_locked_mm) IS NOT NULL
              THEN 'baseline_locked' ELSE 'p90' END AS baseline_source
  FROM prepared p LEFT JOIN markers m USING (session_id)
  GROUP BY p.session_id, p.segment_id),
labelled AS (
  SELECT s.session_id, s.segment_id, s.window_start_s, s.window_end_s, b.baseline_mm,
         b.baseline_source, b.baseline_mm - s.tof_mm_min AS depth_mm,
         CAST(CASE WHEN b.baseline_mm - s.tof_mm_min >= 80 THEN 1 ELSE 0 END AS INTEGER)
           AS label_pushup,
         {", ".join("s." + f for f in _FEATURES.split(", "))}
  FROM stats s JOIN baselines b USING (session_id, segment_id)),
positives AS (
  SELECT *, CAST(round(window_start_s * 1000000.0) AS BIGINT) AS s_us,
         CAST(round(window_end_s * 1000000.0) AS BIGINT) AS e_us
  FROM labelled WHERE label_pushup = 1)
"""

_W = f"WITH {_IDS}, {_RESAMPLED}, {_WINDOWS}"

RESOLVE_BASELINES = f"{_W} SELECT session_id, segment_id, baseline_mm, baseline_source FROM baselines"

ASSIGN_WINDOWS = f"""{_W}
SELECT session_id, segment_id, start_us / 1000000.0 AS window_start_s,
       end_us / 1000000.0 AS window_end_s, t_s FROM assigned"""

WINDOW_STATS = f"{_W} SELECT session_id, segment_id, window_start_s, window_end_s, {_FEATURES} FROM stats"

LABEL_WINDOWS = f"{_W} SELECT {_LABELS} FROM labelled"

BUILD_WINDOW_FEATURES = f"{_W} SELECT {_LABELS}, {_FEATURES} FROM labelled"

CLASS_BALANCE = f"""{_W}
SELECT label_pushup, count(*) AS n_windows,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM labelled GROUP BY label_pushup ORDER BY n_windows DESC, label_pushup NULLS LAST"""

CLASS_BALANCE_BY_SESSION = f"""{_W}
SELECT session_id, label_pushup, count(*) AS n_windows,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY session_id) AS percent
FROM labelled WHERE label_pushup IS NOT NULL GROUP BY session_id, label_pushup
ORDER BY session_id, label_pushup"""

EXAMPLE_WINDOWS = f"""{_W}
SELECT * FROM (
  SELECT 'positive' AS example, CAST(row_number() OVER (ORDER BY depth_mm DESC NULLS LAST,
           session_id, segment_id, window_start_s) AS INTEGER) AS position, {_LABELS}
  FROM labelled WHERE label_pushup = 1
  UNION ALL
  SELECT 'negative', CAST(row_number() OVER (ORDER BY depth_mm ASC NULLS LAST,
           session_id, segment_id, window_start_s) AS INTEGER), {_LABELS}
  FROM labelled WHERE label_pushup = 0)
WHERE position <= 3 ORDER BY example DESC, position"""

_RUNS = """
opened AS (
  SELECT *, CASE WHEN max(e_us) OVER (PARTITION BY session_id, segment_id ORDER BY s_us, e_us
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
              OR s_us > max(e_us) OVER (PARTITION BY session_id, segment_id ORDER BY s_us, e_us
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 600000
            THEN 1 ELSE 0 END AS opens
  FROM positives),
runs AS (
  SELECT *, sum(opens) OVER (PARTITION BY session_id, segment_id ORDER BY s_us, e_us
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM opened),
merged AS (
  SELECT session_id, segment_id, min(window_start_s) AS start_s, max(window_end_s) AS end_s,
         max(depth_mm) AS peak_depth_mm, count(*) AS num_windows, min(s_us) AS s0, max(e_us) AS e1
  FROM runs GROUP BY session_id, segment_id, run),
kept_runs AS (SELECT * FROM merged WHERE e1 - s0 >= 400000)
"""

REP_RUNS_FROM_LABELS = f"""{_W}, {_RUNS}
SELECT session_id, segment_id,
       CAST(row_number() OVER (PARTITION BY session_id, segment_id ORDER BY start_s) - 1
            AS INTEGER) AS rep_index,
       start_s, end_s, end_s - start_s AS duration_s, peak_depth_mm, num_windows
FROM kept_runs"""

MARK_ACTIVE_SAMPLES = f"""{_W}
SELECT p.session_id, p.segment_id, p.t_s, p.tof_mm,
       EXISTS (SELECT 1 FROM positives w
               WHERE w.session_id = p.session_id AND w.segment_id = p.segment_id
                 AND w.s_us <= CAST(round(p.t_s * 1000000.0) AS BIGINT)
                 AND CAST(round(p.t_s * 1000000.0) AS BIGINT) < w.e_us) AS active
FROM prepared p"""

ESTIMATE_SAMPLE_RATE = f"""{_W},
steps AS (
  SELECT session_id, segment_id,
         CAST(round(t_s * 1000000.0) AS BIGINT) - lag(CAST(round(t_s * 1000000.0) AS BIGINT))
           OVER (PARTITION BY session_id, segment_id ORDER BY t_s) AS dt_us
  FROM prepared),
rates AS (
  SELECT session_id, segment_id,
         coalesce(1000000.0 / quantile_cont(dt_us, 0.5) FILTER (WHERE dt_us > 0), 10.0) AS hz
  FROM steps GROUP BY session_id, segment_id),
widths AS (
  SELECT *, CAST(greatest(3, round_even(0.3 * hz, 0)) AS INTEGER) AS w FROM rates)
SELECT session_id, segment_id, hz,
       CASE WHEN w % 2 = 0 THEN w + 1 ELSE w END AS smooth_rows
FROM widths"""


# Centred mean over each segment's odd width; one frame per width up to 201 rows (hz ~ 670).
_SMOOTH_ARMS = "\n".join(
    f"    WHEN {w} THEN avg(tof_mm) OVER (PARTITION BY session_id, segment_id ORDER BY t_s "
    f"ROWS BETWEEN {(w - 1) // 2} PRECEDING AND {(w - 1) // 2} FOLLOWING)"
    for w in range(3, 202, 2))

_PEAKS = f"""
smoothed AS (
  SELECT p.session_id, p.segment_id, p.t_s, p.tof_mm,
         CASE r.smooth_rows
{_SMOOTH_ARMS}
         END AS tof_smooth
  FROM prepared p JOIN rates_w r USING (session_id, segment_id)),
marked AS (
  SELECT s.*, EXISTS (SELECT 1 FROM positives w
                      WHERE w.session_id = s.session_id AND w.segment_id = s.segment_id
                        AND w.s_us <= CAST(round(s.t_s * 1000000.0) AS BIGINT)
                        AND CAST(round(s.t_s * 1000000.0) AS BIGINT) < w.e_us) AS active,
         round(tof_smooth, 9) AS r9,
         lag(round(tof_smooth, 9)) OVER seg AS prev9, lead(round(tof_smooth, 9)) OVER seg AS next9,
         quantile_cont(tof_mm, 0.9) OVER (PARTITION BY session_id, segment_id) AS baseline_mm
  FROM smoothed s WINDOW seg AS (PARTITION BY session_id, segment_id ORDER BY t_s)),
minima AS (
  SELECT session_id, segment_id, t_s, tof_smooth, baseline_mm - tof_smooth AS depth_mm,
         baseline_mm
  FROM marked
  WHERE active AND r9 IS NOT NULL AND prev9 IS NOT NULL AND next9 IS NOT NULL
    AND r9 <= prev9 AND r9 <= next9 AND NOT (r9 = prev9 AND r9 = next9)
    AND baseline_mm - tof_smooth >= 80),
cand AS (
  SELECT *, CAST(round(t_s * 1000000.0) AS BIGINT) AS t_us,
         row_number() OVER (PARTITION BY session_id, segment_id ORDER BY t_s) AS cn
  FROM minima),
spaced(session_id, segment_id, cn, last_us, kept) AS (
  SELECT session_id, segment_id, cn, t_us, TRUE FROM cand WHERE cn = 1
  UNION ALL
  SELECT c.session_id, c.segment_id, c.cn,
         CASE WHEN c.t_us - s.last_us >= 600000 THEN c.t_us ELSE s.last_us END,
         c.t_us - s.last_us >= 600000
  FROM spaced s JOIN cand c
    ON c.session_id = s.session_id AND c.segment_id = s.segment_id AND c.cn = s.cn + 1),
reps AS (
  SELECT c.session_id, c.segment_id,
         CAST(row_number() OVER (PARTITION BY c.session_id, c.segment_id ORDER BY c.t_s) - 1
              AS INTEGER) AS rep_index,
         c.t_s, c.tof_smooth, c.depth_mm, c.baseline_mm
  FROM cand c JOIN spaced s USING (session_id, segment_id, cn) WHERE s.kept)
"""

_RATES_W = """
rates_w AS (
  SELECT session_id, segment_id,
         CASE WHEN w % 2 = 0 THEN w + 1 ELSE w END AS smooth_rows
  FROM (SELECT session_id, segment_id,
               CAST(greatest(3, round_even(0.3 * coalesce(1000000.0 / quantile_cont(dt_us, 0.5)
                    FILTER (WHERE dt_us > 0), 10.0), 0)) AS INTEGER) AS w
        FROM (SELECT session_id, segment_id,
                     CAST(round(t_s * 1000000.0) AS BIGINT)
                     - lag(CAST(round(t_s * 1000000.0) AS BIGINT))
                       OVER (PARTITION BY session_id, segment_id ORDER BY t_s) AS dt_us
              FROM prepared)
        GROUP BY session_id, segment_id))
"""

_P = f"WITH RECURSIVE {_IDS}, {_RESAMPLED}, {_WINDOWS}, {_RATES_W}, {_PEAKS}"

SMOOTH_DISTANCE = f"{_P} SELECT session_id, segment_id, t_s, tof_mm, tof_smooth FROM smoothed"

FIND_DISTANCE_MINIMA = f"""{_P}
SELECT session_id, segment_id, t_s, tof_smooth, depth_mm, baseline_mm FROM minima"""

ENFORCE_MIN_REP_INTERVAL = f"""{_P}
SELECT session_id, segment_id, rep_index, t_s, tof_smooth, depth_mm, baseline_mm FROM reps"""

DETECT_PEAK_REPS = f"""{_P}
SELECT session_id, segment_id, rep_index, t_s, tof_smooth AS tof_mm, depth_mm, baseline_mm
FROM reps"""

REP_COUNT_REPORT = f"""{_P}, {_RUNS}
SELECT w.session_id, w.segment_id,
       (SELECT count(*) FROM kept_runs k
        WHERE k.session_id = w.session_id AND k.segment_id = w.segment_id) AS merged_runs,
       (SELECT count(*) FROM reps r
        WHERE r.session_id = w.session_id AND r.segment_id = w.segment_id) AS peak_reps
FROM (SELECT DISTINCT session_id, segment_id FROM labelled) w"""

# Feature names in ascending order: the layout of the training feature array.
_SORTED_FEATURES = sorted(_FEATURES.split(", "))
_TRAIN = f"""
train AS (
  SELECT session_id, segment_id, window_start_s,
         [{", ".join(_SORTED_FEATURES)}] AS features, label_pushup
  FROM labelled
  WHERE label_pushup IS NOT NULL AND {" AND ".join(f + " IS NOT NULL" for f in _SORTED_FEATURES)})
"""

TRAINING_SET = f"{_W}, {_TRAIN} SELECT * FROM train"

STANDARDIZE_FEATURES = f"""{_W}, {_TRAIN},
cells AS (
  SELECT session_id, segment_id, window_start_s, j, features[j] AS x
  FROM (SELECT *, unnest(range(1, len(features) + 1)) AS j FROM train)),
scaled AS (
  SELECT *, (x - avg(x) OVER (PARTITION BY j))
            / CASE WHEN stddev_pop(x) OVER (PARTITION BY j) = 0 THEN 1.0
                   ELSE stddev_pop(x) OVER (PARTITION BY j) END AS z
  FROM cells)
SELECT session_id, segment_id, window_start_s, list(z ORDER BY j) AS z
FROM scaled GROUP BY session_id, segment_id, window_start_s"""

BALANCE_WEIGHTS = f"""{_W}, {_TRAIN}
SELECT session_id, segment_id, window_start_s, label_pushup,
       count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY label_pushup)) AS weight
FROM train"""
