"""Reference SQL for the line-log, attribution and audit jobs, for checking
them on another engine.

Each constant is one DuckDB query over the exported tables registered as
views under their names, and states the result of the job of the same name.
"""

_NUMBER = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*$"

_LINES = f"""
lines AS (
  SELECT device_id, ts, seq, s, string_split(s, ',') AS parts FROM (
    SELECT DISTINCT ON (device_id, seq) device_id, ts, seq,
           regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s
    FROM device_lines)),
samples AS (
  SELECT device_id, ts, seq,
         TRY_CAST(parts[1] AS DOUBLE) / 1000.0 AS device_ts_s,
         TRY_CAST(parts[2] AS DOUBLE) AS tof_mm, TRY_CAST(parts[3] AS DOUBLE) AS ax,
         TRY_CAST(parts[4] AS DOUBLE) AS ay, TRY_CAST(parts[5] AS DOUBLE) AS az,
         TRY_CAST(parts[6] AS DOUBLE) AS gx, TRY_CAST(parts[7] AS DOUBLE) AS gy,
         TRY_CAST(parts[8] AS DOUBLE) AS gz
  FROM lines
  WHERE s <> '' AND NOT starts_with(s, 'timestamp') AND s NOT IN ('RECORDING', 'STOPPED')
    AND len(parts) = 8
    AND list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '{_NUMBER}')))),
events AS (
  SELECT device_id, ts, seq,
         CASE WHEN regexp_full_match(parts[2], '^\\s*[+-]?[0-9]+\\s*$')
              THEN TRY_CAST(trim(parts[2]) AS BIGINT) END AS device_ts_ms,
         parts[3] AS event,
         CASE WHEN len(parts) >= 5 AND regexp_full_match(parts[4], '{_NUMBER}')
              THEN TRY_CAST(parts[4] AS DOUBLE) END AS value,
         CASE WHEN len(parts) = 4 THEN parts[4] ELSE parts[5] END AS state
  FROM lines WHERE starts_with(s, 'EVENT,') AND len(parts) >= 4),
markers AS (
  SELECT device_id, seq,
         CASE WHEN (starts_with(s, 'EVENT,') AND len(parts) >= 4 AND parts[3] = 'RECORDING_START')
                   OR s = 'RECORDING' THEN TRUE
              WHEN (starts_with(s, 'EVENT,') AND len(parts) >= 4
                    AND starts_with(parts[3], 'SESSION_STOPPED')) OR s = 'STOPPED' THEN FALSE
         END AS marker
  FROM lines),
flags AS (
  SELECT device_id, seq,
         coalesce(last_value(marker IGNORE NULLS) OVER (
           PARTITION BY device_id ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), FALSE) AS on_flag
  FROM markers)
"""

_SAMPLE_COLS = "device_id, ts, seq, device_ts_s, tof_mm, ax, ay, az, gx, gy, gz"

DECODE_SAMPLE_LINES = f"WITH {_LINES} SELECT {_SAMPLE_COLS} FROM samples"

DECODE_EVENT_LINES = f"""WITH {_LINES}
SELECT device_id, ts, seq, device_ts_ms, event, value, state FROM events"""

GATE_RECORDING = f"""WITH {_LINES}
SELECT {', '.join('s.' + c.strip() for c in _SAMPLE_COLS.split(','))}
FROM samples s JOIN flags f USING (device_id, seq) WHERE f.on_flag"""

LATEST_SAMPLES_PER_DEVICE = f"""WITH {_LINES}
SELECT * FROM (
  SELECT {_SAMPLE_COLS},
         CAST(row_number() OVER (PARTITION BY device_id ORDER BY seq DESC) AS INTEGER) AS position
  FROM samples) WHERE position <= 200"""

ATTRIBUTE_SUBMISSIONS = r"""
WITH calls AS (
  SELECT DISTINCT ON (req_id) req_id, user_id,
         regexp_replace(device_token, '^\s+|\s+$', '', 'g') AS tok
  FROM api_requests
  WHERE method = 'POST' AND regexp_extract(path, '^[^?]*') = '/api/reps')
SELECT c.req_id,
       CASE WHEN c.user_id > 0 THEN c.user_id
            WHEN c.tok IS NULL OR c.tok = '' THEN NULL
            ELSE t.user_id END AS user_id,
       CASE WHEN c.user_id > 0 THEN 'ok'
            WHEN c.tok IS NULL OR c.tok = '' THEN 'missing device token'
            WHEN t.user_id IS NULL THEN 'invalid device token'
            ELSE 'ok' END AS outcome
FROM calls c LEFT JOIN device_tokens t
  ON c.user_id <= 0 AND t.token_hash = sha256(c.tok)
"""

AUDIT_CONSTRAINTS = """
WITH uid AS (SELECT DISTINCT id FROM users),
found AS (
  SELECT 'users' AS table_name, 'duplicate_key' AS rule, CAST(id AS VARCHAR) AS row_key FROM users
    WHERE id IN (SELECT id FROM users GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'rep_sessions', 'duplicate_key', CAST(id AS VARCHAR) FROM rep_sessions
    WHERE id IN (SELECT id FROM rep_sessions GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'device_tokens', 'duplicate_key', CAST(id AS VARCHAR) FROM device_tokens
    WHERE id IN (SELECT id FROM device_tokens GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'refresh_tokens', 'duplicate_key', CAST(id AS VARCHAR) FROM refresh_tokens
    WHERE id IN (SELECT id FROM refresh_tokens GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'friend_requests', 'duplicate_key', CAST(id AS VARCHAR) FROM friend_requests
    WHERE id IN (SELECT id FROM friend_requests GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'friendships', 'duplicate_key', user_id || ',' || friend_user_id
    FROM friendships WHERE (user_id, friend_user_id) IN (
      SELECT (user_id, friend_user_id) FROM friendships GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'users', 'duplicate_username', CAST(id AS VARCHAR) FROM users
    WHERE username IN (SELECT username FROM users GROUP BY username HAVING count(*) > 1)
  UNION ALL SELECT 'device_tokens', 'duplicate_token_hash', CAST(id AS VARCHAR) FROM device_tokens
    WHERE token_hash IN (SELECT token_hash FROM device_tokens GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'refresh_tokens', 'duplicate_token_hash', CAST(id AS VARCHAR)
    FROM refresh_tokens
    WHERE token_hash IN (SELECT token_hash FROM refresh_tokens GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'users', 'null', CAST(id AS VARCHAR) FROM users
    WHERE id IS NULL OR username IS NULL OR created_at IS NULL
  UNION ALL SELECT 'rep_sessions', 'null', CAST(id AS VARCHAR) FROM rep_sessions
    WHERE id IS NULL OR user_id IS NULL OR reps IS NULL OR created_at IS NULL
  UNION ALL SELECT 'device_tokens', 'null', CAST(id AS VARCHAR) FROM device_tokens
    WHERE id IS NULL OR user_id IS NULL OR token_hash IS NULL OR created_at IS NULL
  UNION ALL SELECT 'friendships', 'null', concat_ws(',', user_id, friend_user_id) FROM friendships
    WHERE user_id IS NULL OR friend_user_id IS NULL OR created_at IS NULL
  UNION ALL SELECT 'friend_requests', 'null', CAST(id AS VARCHAR) FROM friend_requests
    WHERE id IS NULL OR sender_user_id IS NULL OR receiver_user_id IS NULL OR status IS NULL
       OR created_at IS NULL
  UNION ALL SELECT 'refresh_tokens', 'null', CAST(id AS VARCHAR) FROM refresh_tokens
    WHERE id IS NULL OR user_id IS NULL OR token_hash IS NULL OR expires_at IS NULL
       OR created_at IS NULL
  UNION ALL SELECT 'rep_sessions', 'missing_user', CAST(id AS VARCHAR) FROM rep_sessions
    WHERE user_id NOT IN (SELECT id FROM uid)
  UNION ALL SELECT 'device_tokens', 'missing_user', CAST(id AS VARCHAR) FROM device_tokens
    WHERE user_id NOT IN (SELECT id FROM uid)
  UNION ALL SELECT 'refresh_tokens', 'missing_user', CAST(id AS VARCHAR) FROM refresh_tokens
    WHERE user_id NOT IN (SELECT id FROM uid)
  UNION ALL SELECT 'friendships', 'missing_user', user_id || ',' || friend_user_id
    FROM friendships WHERE user_id NOT IN (SELECT id FROM uid)
                        OR friend_user_id NOT IN (SELECT id FROM uid)
  UNION ALL SELECT 'friend_requests', 'missing_user', CAST(id AS VARCHAR) FROM friend_requests
    WHERE sender_user_id NOT IN (SELECT id FROM uid)
       OR receiver_user_id NOT IN (SELECT id FROM uid)
  UNION ALL SELECT 'rep_sessions', 'negative_reps', CAST(id AS VARCHAR) FROM rep_sessions
    WHERE reps < 0
  UNION ALL SELECT 'friend_requests', 'bad_status', CAST(id AS VARCHAR) FROM friend_requests
    WHERE status NOT IN ('pending', 'accepted', 'denied', 'cancelled')
  UNION ALL SELECT 'friendships', 'self_edge', user_id || ',' || friend_user_id FROM friendships
    WHERE user_id = friend_user_id
  UNION ALL SELECT 'friend_requests', 'self_edge', CAST(id AS VARCHAR) FROM friend_requests
    WHERE sender_user_id = receiver_user_id
  UNION ALL SELECT 'friend_requests', 'duplicate_pending_pair', CAST(id AS VARCHAR) FROM (
    SELECT id, count(*) OVER (PARTITION BY least(sender_user_id, receiver_user_id),
                                           greatest(sender_user_id, receiver_user_id)) AS n
    FROM friend_requests WHERE status = 'pending'
      AND sender_user_id IS NOT NULL AND receiver_user_id IS NOT NULL) WHERE n > 1)
SELECT DISTINCT table_name, rule, row_key FROM found
"""

# Ordered per-device rules, stated as recursive walks over each device's readings.
_READINGS = """
r AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY device_ts_ms, seq) AS rn
  FROM (SELECT DISTINCT ON (device_id, seq) * FROM readings)),
walk(device_id, rn, s) AS (
  SELECT device_id, rn, CASE WHEN tof_mm = -1 THEN NULL ELSE tof_mm END FROM r WHERE rn = 1
  UNION ALL
  SELECT r.device_id, r.rn,
         CASE WHEN r.tof_mm = -1 THEN w.s WHEN w.s IS NULL THEN r.tof_mm
              ELSE 0.3 * r.tof_mm + 0.7 * w.s END
  FROM walk w JOIN r ON r.device_id = w.device_id AND r.rn = w.rn + 1)
"""

SMOOTH_READINGS = f"""
WITH RECURSIVE {_READINGS}
SELECT r.device_id, r.seq, r.device_ts_ms, r.tof_mm, r.tof_mm = -1 AS tof_error,
       w.s AS tof_smooth,
       coalesce(r.ax, 0.0) AS ax, coalesce(r.ay, 0.0) AS ay, coalesce(r.az, 0.0) AS az,
       coalesce(r.gx, 0.0) AS gx, coalesce(r.gy, 0.0) AS gy, coalesce(r.gz, 0.0) AS gz
FROM r JOIN walk w USING (device_id, rn)
"""

LOCK_BASELINES = f"""
WITH RECURSIVE {_READINGS},
v AS (
  SELECT r.device_id, r.seq, r.device_ts_ms, w.s,
         row_number() OVER (PARTITION BY r.device_id ORDER BY r.device_ts_ms, r.seq) AS vn
  FROM r JOIN walk w USING (device_id, rn) WHERE r.tof_mm <> -1),
hold(device_id, vn, start_ms, lo, hi, checked, span) AS (
  SELECT device_id, vn, device_ts_ms, s, s, FALSE, CAST(NULL AS DOUBLE) FROM v WHERE vn = 1
  UNION ALL
  SELECT v.device_id, v.vn,
         CASE WHEN v.device_ts_ms - h.start_ms >= 2000 THEN v.device_ts_ms ELSE h.start_ms END,
         CASE WHEN v.device_ts_ms - h.start_ms >= 2000 THEN v.s ELSE least(h.lo, v.s) END,
         CASE WHEN v.device_ts_ms - h.start_ms >= 2000 THEN v.s ELSE greatest(h.hi, v.s) END,
         v.device_ts_ms - h.start_ms >= 2000,
         greatest(h.hi, v.s) - least(h.lo, v.s)
  FROM hold h JOIN v ON v.device_id = h.device_id AND v.vn = h.vn + 1)
SELECT v.device_id, v.seq, v.device_ts_ms, h.span AS span_mm, h.span <= 25 AS locked,
       CASE WHEN h.span <= 25 THEN v.s END AS baseline_mm
FROM hold h JOIN v USING (device_id, vn) WHERE h.checked
"""

THROTTLE_AUTH_ATTEMPTS = r"""
WITH RECURSIVE a AS (
  SELECT req_id, epoch_us(ts) AS t,
         CASE WHEN regexp_full_match(remote_addr, '\[[^\]]*\]:[^:]*')
                THEN regexp_extract(remote_addr, '^\[([^\]]*)\]', 1)
              WHEN regexp_full_match(remote_addr, '[^:\[\]]*:[^:]*')
                THEN regexp_extract(remote_addr, '^([^:]*):', 1)
              ELSE remote_addr END AS addr_key
  FROM (SELECT DISTINCT ON (req_id) * FROM api_requests)
  WHERE method = 'POST'
    AND regexp_extract(path, '^[^?]*') IN ('/api/auth/register', '/api/auth/login')),
n AS (SELECT *, row_number() OVER (PARTITION BY addr_key ORDER BY t, req_id) AS k FROM a),
lim(addr_key, k, req_id, allowed, kept) AS (
  SELECT addr_key, k, req_id, TRUE, [t] FROM n WHERE k = 1
  UNION ALL
  SELECT n.addr_key, n.k, n.req_id,
         len(list_filter(l.kept, lambda x: x > n.t - 120000000)) < 10,
         CASE WHEN len(list_filter(l.kept, lambda x: x > n.t - 120000000)) < 10
              THEN list_append(list_filter(l.kept, lambda x: x > n.t - 120000000), n.t)
              ELSE list_filter(l.kept, lambda x: x > n.t - 120000000) END
  FROM lim l JOIN n ON n.addr_key = l.addr_key AND n.k = l.k + 1)
SELECT req_id, addr_key, allowed FROM lim
"""

# Stop commands interleaved with readings; a hold opens at the first valid reading after a stop.
# Per-step conditions, with x the next row and h the state after the previous one:
_VALID = "(x.kind = 1 AND x.valid)"
_OPENS = f"({_VALID} AND h.pending)"
_INSIDE = f"({_VALID} AND NOT h.pending AND h.active)"
_LO, _HI = "least(h.lo, x.s)", "greatest(h.hi, x.s)"
_ELAPSED = "(x.device_ts_ms - h.start_ms)"
_CHECK = f"({_INSIDE} AND NOT h.checked AND {_ELAPSED} >= 2000)"
_CLEAN = f"({_CHECK} AND {_HI} - {_LO} <= 25)"
_TIMEOUT = f"({_INSIDE} AND NOT {_CLEAN} AND (h.checked OR {_CHECK}) AND {_ELAPSED} >= 5000)"

CLASSIFY_END_HOLDS = f"""
WITH RECURSIVE {_READINGS},
sm AS (
  SELECT r.device_id, r.seq, r.device_ts_ms, 1 AS kind, r.tof_mm <> -1 AS valid, w.s
  FROM r JOIN walk w USING (device_id, rn)),
st AS (
  SELECT device_id, seq, device_ts_ms, 0 AS kind, TRUE AS valid, CAST(NULL AS DOUBLE) AS s
  FROM (SELECT DISTINCT ON (device_id, seq) * FROM device_commands)
  WHERE lower(regexp_replace(command, '^\\s+|\\s+$', '', 'g')) = 'stop'),
m AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY device_ts_ms, kind, seq) AS mn
  FROM (SELECT * FROM sm UNION ALL SELECT * FROM st)),
h(device_id, mn, pending, active, start_ms, lo, hi, checked, outcome, hold_start, end_ms, span)
AS (
  SELECT device_id, mn, kind = 0, FALSE, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE),
         CAST(NULL AS DOUBLE), FALSE, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
         CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE)
  FROM m WHERE mn = 1
  UNION ALL
  SELECT x.device_id, x.mn,
    CASE WHEN x.kind = 0 THEN TRUE WHEN {_OPENS} THEN FALSE ELSE h.pending END,
    CASE WHEN x.kind = 0 THEN FALSE WHEN {_OPENS} THEN TRUE
         WHEN {_CLEAN} OR {_TIMEOUT} THEN FALSE ELSE h.active END,
    CASE WHEN {_OPENS} THEN x.device_ts_ms ELSE h.start_ms END,
    CASE WHEN {_OPENS} THEN x.s WHEN {_INSIDE} THEN {_LO} ELSE h.lo END,
    CASE WHEN {_OPENS} THEN x.s WHEN {_INSIDE} THEN {_HI} ELSE h.hi END,
    CASE WHEN {_OPENS} THEN FALSE WHEN {_CHECK} THEN TRUE ELSE h.checked END,
    CASE WHEN {_CLEAN} THEN 'clean' WHEN {_TIMEOUT} THEN 'timeout' END,
    h.start_ms, x.device_ts_ms, {_HI} - {_LO}
  FROM h JOIN m x ON x.device_id = h.device_id AND x.mn = h.mn + 1)
SELECT device_id, hold_start AS hold_start_ms, end_ms, outcome, span AS span_mm
FROM h WHERE outcome IS NOT NULL
"""

_RESOLVE = r"""
c AS (
  SELECT req_id, ts, user_id, method, regexp_extract(path, '^[^?]*') AS route
  FROM (SELECT DISTINCT ON (req_id) * FROM api_requests)),
r AS (
  SELECT *,
         CASE WHEN route LIKE '%/accept' THEN 'accept' WHEN route LIKE '%/deny' THEN 'deny'
              ELSE 'cancel' END AS action,
         regexp_replace(regexp_extract(route, '^/api/friends/requests/([^/]+)(/accept|/deny)?$', 1),
                        '^\s+|\s+$', '', 'g') AS id_text
  FROM c
  WHERE (method = 'POST' AND regexp_full_match(route, '/api/friends/requests/[^/]+/(accept|deny)'))
     OR (method = 'DELETE' AND regexp_full_match(route, '/api/friends/requests/[^/]+'))),
p AS (
  SELECT *, CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+')
                  AND TRY_CAST(id_text AS BIGINT) > 0 THEN TRY_CAST(id_text AS BIGINT) END
              AS request_id
  FROM r),
e AS (
  SELECT p.*, f.sender_user_id AS snd, f.receiver_user_id AS rcv, f.status AS st,
         coalesce(p.user_id <> 0 AND p.request_id IS NOT NULL AND f.status = 'pending'
                  AND CASE WHEN p.action = 'cancel' THEN f.sender_user_id = p.user_id
                           ELSE f.receiver_user_id = p.user_id END, FALSE) AS eligible
  FROM p LEFT JOIN friend_requests f ON f.id = p.request_id),
w AS (
  SELECT *, eligible AND row_number() OVER (PARTITION BY request_id, eligible
                                            ORDER BY ts, req_id) = 1 AS wins
  FROM e),
resolved AS (
  SELECT req_id, ts, snd, rcv, request_id, action,
         CASE WHEN user_id = 0 THEN 'not logged in'
              WHEN request_id IS NULL THEN 'invalid request id'
              WHEN wins THEN CASE action WHEN 'accept' THEN 'accepted' WHEN 'deny' THEN 'denied'
                                         ELSE 'cancelled' END
              WHEN action <> 'accept' THEN 'friend request not found'
              WHEN st IS NULL THEN 'friend request not found'
              WHEN rcv <> user_id THEN 'not authorized to accept this request'
              ELSE 'friend request already handled' END AS outcome
  FROM w)
"""

RESOLVE_FRIEND_REQUESTS = f"""WITH {_RESOLVE}
SELECT req_id, request_id, action, outcome FROM resolved"""

ADD_ACCEPTED_FRIENDSHIPS = f"""WITH {_RESOLVE},
acc AS (SELECT ts, snd, rcv FROM resolved WHERE outcome = 'accepted'),
pairs AS (SELECT snd AS user_id, rcv AS friend_user_id, ts FROM acc
          UNION ALL SELECT rcv, snd, ts FROM acc),
firsts AS (SELECT user_id, friend_user_id, min(ts) AS created_at FROM pairs
           GROUP BY user_id, friend_user_id)
SELECT user_id, friend_user_id, created_at FROM friendships
UNION ALL
SELECT f.user_id, f.friend_user_id, f.created_at FROM firsts f
ANTI JOIN friendships g USING (user_id, friend_user_id)"""

REMOVE_FRIENDSHIPS = r"""
WITH c AS (
  SELECT req_id, ts, user_id, regexp_extract(path, '^[^?]*') AS route
  FROM (SELECT DISTINCT ON (req_id) * FROM api_requests) WHERE method = 'DELETE'),
d AS (
  SELECT *, regexp_extract(route, '^/api/friends/([^/]+)$', 1) AS raw FROM c
  WHERE regexp_full_match(route, '/api/friends/[^/]+')),
n AS (
  SELECT *, CASE WHEN regexp_full_match(raw, '([^%]|%[0-9A-Fa-f]{2})*')
                 THEN regexp_replace(url_decode(raw), '^\s+|\s+$', '', 'g') END AS name
  FROM d),
t AS (SELECT n.*, u.id AS target FROM n LEFT JOIN users u ON u.username = n.name),
e AS (
  SELECT t.*, coalesce(t.user_id <> 0 AND t.name <> '' AND EXISTS (
           SELECT 1 FROM friendships f
           WHERE (f.user_id = t.user_id AND f.friend_user_id = t.target)
              OR (f.user_id = t.target AND f.friend_user_id = t.user_id)), FALSE) AS eligible
  FROM t),
w AS (
  SELECT *, eligible AND row_number() OVER (
             PARTITION BY least(user_id, target), greatest(user_id, target), eligible
             ORDER BY ts, req_id) = 1 AS wins
  FROM e)
SELECT req_id, user_id,
       CASE WHEN user_id = 0 THEN 'not logged in'
            WHEN name IS NULL OR name = '' THEN 'missing username'
            WHEN wins THEN 'removed' ELSE 'friend not found in your list' END AS outcome
FROM w
"""

ERASE_USERS = """
WITH gone AS (
  SELECT DISTINCT user_id AS id
  FROM (SELECT DISTINCT ON (req_id) * FROM api_requests)
  WHERE method = 'DELETE' AND regexp_extract(path, '^[^?]*') = '/api/profiles/me'
    AND user_id > 0 AND user_id IN (SELECT id FROM users)),
kept AS (SELECT id FROM users WHERE id NOT IN (SELECT id FROM gone))
SELECT 'users' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE id IN (SELECT id FROM kept)) AS rows_after FROM users
UNION ALL SELECT 'rep_sessions', count(*),
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM gone)) FROM rep_sessions
UNION ALL SELECT 'device_tokens', count(*),
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM gone)) FROM device_tokens
UNION ALL SELECT 'friendships', count(*),
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM gone)
                          AND friend_user_id NOT IN (SELECT id FROM gone)) FROM friendships
UNION ALL SELECT 'friend_requests', count(*),
       count(*) FILTER (WHERE sender_user_id NOT IN (SELECT id FROM gone)
                          AND receiver_user_id NOT IN (SELECT id FROM gone)) FROM friend_requests
UNION ALL SELECT 'refresh_tokens', count(*),
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM gone)) FROM refresh_tokens
"""


def _fixed(col: str, digits: int) -> str:
    return (f"CASE WHEN isnan({col}) THEN 'nan' WHEN {col} = 'inf'::DOUBLE THEN 'inf' "
            f"WHEN {col} = '-inf'::DOUBLE THEN '-inf' ELSE printf('%.{digits}f', {col}) END")


_HOST_TIME = ("strftime(s.ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || "
              "CASE WHEN microsecond(s.ts) % 1000000 = 0 THEN '' "
              "ELSE '.' || lpad(CAST(microsecond(s.ts) % 1000000 AS VARCHAR), 6, '0') END")

WRITE_CAPTURE_FILES = f"""WITH {_LINES}
SELECT s.device_id, s.seq,
       concat_ws(',', {_HOST_TIME}, {_fixed('s.device_ts_s', 3)}, {_fixed('s.tof_mm', 2)},
                 {', '.join(_fixed('s.' + c, 4) for c in ['ax', 'ay', 'az', 'gx', 'gy', 'gz'])})
         AS csv_line
FROM samples s JOIN flags f USING (device_id, seq) WHERE f.on_flag"""
