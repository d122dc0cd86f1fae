"""Reference SQL for the social jobs, for checking them on another engine.

Each constant is one DuckDB query over the exported tables registered as
views under their table names; it states the result of the job of the same
name with default parameters (``as_of`` = newest submission, window
``month``, viewer 1). Times are compared as naive UTC.
"""

_BASE = """
p AS (SELECT max(created_at) AT TIME ZONE 'UTC' AS as_of FROM rep_sessions),
r AS (SELECT user_id, reps, created_at AT TIME ZONE 'UTC' AS ts FROM rep_sessions),
u AS (SELECT id, username, created_at FROM users, p
      WHERE created_at AT TIME ZONE 'UTC' <= p.as_of),
days AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS d FROM r, p WHERE ts <= p.as_of),
steps AS (SELECT user_id, d, d - lag(d) OVER (PARTITION BY user_id ORDER BY d) AS gap FROM days),
runs AS (SELECT user_id, max(d) AS ends, max(d) FILTER (WHERE gap IS NULL OR gap <> 1) AS begins
         FROM steps GROUP BY user_id),
streaks AS (SELECT user_id, CAST(CASE WHEN ends = CAST(p.as_of AS DATE) THEN ends - begins + 1
                                 ELSE 0 END AS INTEGER) AS streak_days
            FROM runs, p),
first_tokens AS (SELECT user_id, min(created_at) AS first_registered_at FROM device_tokens, p
                 WHERE created_at AT TIME ZONE 'UTC' <= p.as_of GROUP BY user_id),
founder_rows AS (SELECT CAST(row_number() OVER (ORDER BY first_registered_at, user_id) AS INTEGER)
                        AS position, user_id, first_registered_at
                 FROM first_tokens ORDER BY first_registered_at, user_id LIMIT 50)
"""

_MONTH = """
cut AS (SELECT as_of, date_trunc('month', as_of) - INTERVAL 1 MONTH
               + to_days(CAST(day(as_of) - 1 AS INTEGER)) + (as_of - date_trunc('day', as_of))
               AS cutoff FROM p),
totals AS (SELECT user_id, sum(reps) AS total FROM r, cut
           WHERE ts >= cut.cutoff AND ts <= cut.as_of GROUP BY user_id),
board AS (SELECT u.id AS user_id, u.username, CAST(coalesce(totals.total, 0) AS BIGINT) AS total_reps,
                 CAST(coalesce(streaks.streak_days, 0) AS INTEGER) AS streak_days,
                 founder_rows.user_id IS NOT NULL AS is_founder
          FROM u LEFT JOIN totals ON totals.user_id = u.id
                 LEFT JOIN streaks ON streaks.user_id = u.id
                 LEFT JOIN founder_rows ON founder_rows.user_id = u.id)
"""

WINDOW_TOTALS = f"""
WITH {_BASE}, {_MONTH}
SELECT user_id, total_reps FROM board ORDER BY user_id
"""

DAILY_ACTIVITY = f"""
WITH {_BASE}
SELECT user_id, d AS activity_day FROM days ORDER BY user_id, activity_day
"""

CURRENT_STREAKS = f"""
WITH {_BASE}
SELECT user_id, streak_days FROM streaks ORDER BY user_id
"""

FOUNDERS = f"""
WITH {_BASE}
SELECT position, user_id, first_registered_at FROM founder_rows ORDER BY position
"""

GLOBAL_LEADERBOARD = f"""
WITH {_BASE}, {_MONTH}
SELECT username, total_reps, streak_days, is_founder FROM board
ORDER BY total_reps DESC, username
"""

LEADERBOARD_BADGES = f"""
WITH {_BASE}, {_MONTH}
SELECT row_number() OVER (ORDER BY total_reps DESC, username) AS position, username, total_reps,
       CASE WHEN streak_days >= 5 THEN CAST(streak_days AS VARCHAR) || 'd streak' END
           AS streak_badge,
       is_founder AS founder_badge
FROM board ORDER BY position
"""

FRIENDS_LEADERBOARD = f"""
WITH {_BASE}, {_MONTH},
edges AS (
  SELECT DISTINCT f.user_id AS viewer_id, f.friend_user_id AS user_id
  FROM friendships f, p
  WHERE f.created_at AT TIME ZONE 'UTC' <= p.as_of AND f.user_id IN (SELECT id FROM u)
  UNION
  SELECT id AS viewer_id, id AS user_id FROM u)
SELECT e.viewer_id, b.username, b.total_reps, b.streak_days, b.is_founder
FROM edges e JOIN board b ON b.user_id = e.user_id
ORDER BY e.viewer_id, b.total_reps DESC, b.username
"""

FRIEND_COUNTS = f"""
WITH {_BASE},
counts AS (SELECT user_id, count(*) AS n FROM friendships, p
           WHERE created_at AT TIME ZONE 'UTC' <= p.as_of GROUP BY user_id)
SELECT users.id AS user_id, CAST(coalesce(counts.n, 0) AS INTEGER) AS friend_count
FROM users LEFT JOIN counts ON counts.user_id = users.id ORDER BY user_id
"""

USER_PROFILES = f"""
WITH {_BASE},
alltime AS (SELECT user_id, sum(reps) AS total FROM r, p WHERE ts <= p.as_of GROUP BY user_id),
counts AS (SELECT user_id, count(*) AS n FROM friendships, p
           WHERE created_at AT TIME ZONE 'UTC' <= p.as_of GROUP BY user_id)
SELECT u.username, u.created_at, CAST(coalesce(alltime.total, 0) AS BIGINT) AS total_reps,
       CAST(coalesce(streaks.streak_days, 0) AS INTEGER) AS streak_days,
       founder_rows.user_id IS NOT NULL AS is_founder,
       CAST(coalesce(counts.n, 0) AS INTEGER) AS friend_count, u.id = 1 AS is_self
FROM u LEFT JOIN alltime ON alltime.user_id = u.id
       LEFT JOIN streaks ON streaks.user_id = u.id
       LEFT JOIN founder_rows ON founder_rows.user_id = u.id
       LEFT JOIN counts ON counts.user_id = u.id
ORDER BY u.username
"""

FRIEND_LISTS = """
SELECT users.id AS user_id,
       coalesce((SELECT list(n.username ORDER BY n.username)
                 FROM friendships f JOIN users n ON n.id = f.friend_user_id
                 WHERE f.user_id = users.id), []) AS friends
FROM users ORDER BY user_id
"""

PENDING_FRIEND_REQUESTS = """
WITH pending AS (SELECT * FROM friend_requests WHERE status = 'pending'),
sides AS (
  SELECT receiver_user_id AS user_id, 'incoming' AS direction, id AS request_id,
         sender_user_id AS other, created_at FROM pending
  UNION ALL
  SELECT sender_user_id, 'outgoing', id, receiver_user_id, created_at FROM pending)
SELECT s.user_id, s.direction, s.request_id, o.username AS other_username, s.created_at
FROM sides s JOIN users o ON o.id = s.other
ORDER BY s.user_id, s.direction, s.created_at, other_username, s.request_id
"""
