"""Failed-login detection per user, as patterns and as a timer.

Rows of a user are taken in ``(ts_ms, seq)`` order. The pattern forms look
for three failures within five seconds, either directly consecutive (any
other event in between breaks the run) or with other events skipped. The
timer form arms five seconds at the first failure and alerts at the deadline
on more than two failures, a success resetting everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import carry_state
from eventide.operators.ordered import cut_lineage, prefix_aggregate, time_bucket
from eventide.operators.patterns import consecutive_matches
from eventide.operators.timers import failure_burst_alerts
from eventide.sources.tables import read_table

WITHIN_MS = 5000
#: Time slices in which a user's attempts are scanned.
BUCKET_MS = 300_000
MATCH_COLUMNS = ["user_id", "first_seq", "first_ts_ms", "third_ts_ms", "ip_1", "ip_2", "ip_3"]


def three_fails(events: DataFrame, within_ms: int = WITHIN_MS) -> DataFrame:
    """Three directly consecutive ``fail`` rows of a user within ``within_ms``."""
    m = consecutive_matches(events, "user_id", "ts_ms", "seq", F.col("event_type") == "fail", 3,
                            within_ms, ["ip_addr"])
    return m.select("user_id", "first_seq", "first_ts_ms", F.col("last_ts_ms").alias("third_ts_ms"),
                    F.col("ip_addr_1").alias("ip_1"), F.col("ip_addr_2").alias("ip_2"),
                    F.col("ip_addr_3").alias("ip_3"))


def three_fails_relaxed(events: DataFrame, within_ms: int = WITHIN_MS) -> DataFrame:
    """Three ``fail`` rows within ``within_ms``, other events skipped."""
    return three_fails(events.where(F.col("event_type") == "fail"), within_ms)


def login_fail_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    return three_fails(read_table(spark, base_dir, "login_events"))


def login_fail_relaxed(spark: SparkSession, base_dir: str) -> DataFrame:
    return three_fails_relaxed(read_table(spark, base_dir, "login_events"))


def login_fail_timer(spark: SparkSession, base_dir: str) -> DataFrame:
    events = read_table(spark, base_dir, "login_events").where(F.col("event_type").isNotNull())
    return failure_burst_alerts(events, "user_id", "ts_ms", "seq", F.col("event_type") == "success",
                                delay_ms=WITHIN_MS, more_than=2)


def suspect_logins(events: DataFrame, actions: DataFrame, within_ms: int = WITHIN_MS,
                   bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Successful logins after three failures in a row within ``within_ms``, with
    all failures since the last success and the user's actions before the next attempt.

    A round is a success with the failures that lead to it. Rounds are counted
    with a scan in time slices and summed up per address first, so a user under
    constant attack is spread over tasks.
    """
    attempts = events.where(F.col("event_type").isin("fail", "success"))
    bucket, ok, fail = time_bucket("ts_ms", bucket_ms), F.col("event_type") == "success", F.col("event_type") == "fail"
    attempts = cut_lineage(prefix_aggregate(
        attempts, ["user_id"], ["ts_ms", "seq"], bucket, F.when(ok, 1).otherwise(0).cast("bigint"), "round", kind="sum",
        inclusive=False), "login_rounds")

    per_address = attempts.groupBy("user_id", "round", "ip_addr").agg(
        F.count(F.when(fail, 1)).alias("fails"), F.min(F.when(fail, F.col("ts_ms"))).alias("first"),
        F.max(F.when(ok, F.struct("seq", "ts_ms", "ip_addr"))).alias("login"))
    same = F.col("ip_addr").isNotNull() & F.col("login").isNotNull() & (F.col("fails") > 0)
    rounds = per_address.groupBy("user_id", "round").agg(
        F.sum("fails").alias("fail_count"), F.min("first").alias("first_fail_ts_ms"), F.max(same).alias("same_address"),
        F.max("login").alias("login")).where(F.col("login").isNotNull())
    bursts = consecutive_matches(attempts, "user_id", "ts_ms", "seq", fail, 3, within_ms, ["round"], bucket_ms)
    bursts = bursts.select("user_id", F.col("round_1").alias("round")).distinct()

    latest = attempts.select("user_id", "ts_ms", "seq", F.when(ok, F.col("seq")).alias("state"), F.lit(False).alias("after"))
    acted = carry_state(actions.where(F.col("ts_ms").isNotNull()).select("user_id", "ts_ms"), latest, ["user_id"], "ts_ms",
                        bucket_ms)
    acted = acted.where(F.col("state").isNotNull()).groupBy(F.col("state").alias("success_seq")).agg(
        F.count(F.lit(1)).alias("action_count"))
    found = rounds.join(bursts, ["user_id", "round"], "left_semi").select(
        F.col("login.seq").alias("success_seq"), "user_id", F.col("login.ts_ms").alias("success_ts_ms"),
        F.col("login.ip_addr").alias("ip_addr"), "fail_count", "first_fail_ts_ms", "same_address")
    return found.join(acted, "success_seq", "left").fillna(0, ["action_count"])


def suspect_login_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins that succeeded after a burst of failures."""
    return suspect_logins(read_table(spark, base_dir, "login_events"), read_table(spark, base_dir, "user_actions"))


DAY_MS = 86_400_000
#: Accounts within a day that make an address suspicious.
SPRAY_ACCOUNTS = 3


def sprayed_addresses(events: DataFrame, within_ms: int = DAY_MS, accounts: int = SPRAY_ACCOUNTS) -> DataFrame:
    """Addresses whose failed logins hit ``accounts`` or more users within ``within_ms``.

    A failure counts its user for ``within_ms``. So a user comes in with a failure
    that has none shortly before, and goes out after the last of such a run. Adding
    up comings and goings gives the users at any time without looking back at rows.
    """
    address, ts = ["ip_addr"], F.col("ts_ms")
    tries = events.where(F.col("event_type").isin("fail", "success") & F.col("ip_addr").isNotNull())
    fails = tries.where("event_type = 'fail'").select("ip_addr", "user_id", "ts_ms").distinct()
    runs = cut_lineage(prefix_aggregate(fails, [*address, "user_id"], ["ts_ms"], time_bucket("ts_ms", within_ms), ts, "before",
                                        kind="max", inclusive=False), "failed_logins")
    starts = runs.where(F.col("before").isNull() | (ts - F.col("before") >= within_ms))
    last = runs.groupBy(*address, "user_id").agg((F.max("ts_ms") + within_ms).alias("ts_ms"))
    moves = starts.select(*address, "ts_ms", F.lit(1).alias("step")).unionByName(
        starts.where("before IS NOT NULL").select(*address, (F.col("before") + within_ms).alias("ts_ms"), F.lit(-1).alias("step"))
    ).unionByName(last.select(*address, "ts_ms", F.lit(-1).alias("step")))
    steps = moves.groupBy(*address, "ts_ms").agg(F.sum("step").alias("step"))
    reach = prefix_aggregate(steps, address, ["ts_ms"], time_bucket("ts_ms", within_ms), F.col("step"), "reach", kind="sum")
    peaks = reach.groupBy(*address).agg(F.max("reach").alias("peak_accounts"), F.max(
        F.struct("reach", (-ts).alias("t"))).alias("first")).where(F.col("peak_accounts") >= accounts)
    when = lambda kind: F.when(F.col("event_type") == kind, ts)
    users = tries.groupBy(*address, "user_id").agg(F.min(when("fail")).alias("failed"), F.max(when("success")).alias("got_in"))
    users = users.where("failed IS NOT NULL").groupBy(*address).agg(
        F.count(F.lit(1)).alias("account_count"), F.count(F.when(F.col("got_in") >= F.col("failed"), 1)).alias("breached_count"))
    return peaks.join(users, "ip_addr").select("ip_addr", "peak_accounts", (-F.col("first.t")).alias("peak_ts_ms"),
                                               "account_count", "breached_count")


def login_spray_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses that tried many accounts within a day, and how many of them they got into."""
    return sprayed_addresses(read_table(spark, base_dir, "login_events"))


# ------------------------------------------------------- reference SQL

def _three_fails_sql(source: str) -> str:
    return f"""
SELECT user_id, seq AS first_seq, ts_ms AS first_ts_ms, t3 AS third_ts_ms, ip_addr AS ip_1, ip2 AS ip_2, ip3 AS ip_3
FROM (SELECT *, lead(event_type, 1) OVER w AS e2, lead(event_type, 2) OVER w AS e3, lead(ts_ms, 2) OVER w AS t3,
             lead(ip_addr, 1) OVER w AS ip2, lead(ip_addr, 2) OVER w AS ip3
      FROM ({source}) WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))
WHERE event_type = 'fail' AND e2 = 'fail' AND e3 = 'fail' AND t3 - ts_ms < 5000
"""


LOGIN_FAIL_STRICT_SQL = _three_fails_sql("SELECT * FROM login_events")
LOGIN_FAIL_RELAXED_SQL = _three_fails_sql("SELECT * FROM login_events WHERE event_type = 'fail'")
SUSPECT_LOGIN_REPORT_SQL = """
WITH a AS (SELECT *, count(*) FILTER (event_type = 'success') OVER w - CAST(event_type = 'success' AS INT) AS round,
             event_type = 'fail' AND lead(event_type, 1) OVER w2 = 'fail' AND lead(event_type, 2) OVER w2 = 'fail'
             AND lead(ts_ms, 2) OVER w2 - ts_ms < 5000 AS burst
           FROM login_events WHERE event_type IN ('fail', 'success')
           WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING),
                  w2 AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
f AS (SELECT user_id, round, count(*) AS fail_count, min(ts_ms) AS first_fail_ts_ms, list(ip_addr) AS ips
      FROM a WHERE event_type = 'fail' GROUP BY ALL HAVING bool_or(burst)),
u AS (SELECT user_id, ts_ms, 1 AS kind, NULL AS seq, NULL AS login FROM user_actions WHERE ts_ms IS NOT NULL
      UNION ALL SELECT user_id, ts_ms, 0, seq, CASE WHEN event_type = 'success' THEN seq ELSE -1 END FROM a),
v AS (SELECT kind, last_value(login IGNORE NULLS) OVER (
        PARTITION BY user_id ORDER BY ts_ms, kind, seq ROWS UNBOUNDED PRECEDING) AS login FROM u),
n AS (SELECT login, count(*) AS action_count FROM v WHERE kind = 1 GROUP BY login)
SELECT a.seq AS success_seq, a.user_id, a.ts_ms AS success_ts_ms, a.ip_addr, fail_count, first_fail_ts_ms,
  coalesce(list_contains(ips, a.ip_addr), FALSE) AS same_address, coalesce(action_count, 0) AS action_count
FROM a JOIN f USING (user_id, round) LEFT JOIN n ON n.login = a.seq WHERE a.event_type = 'success'
"""

LOGIN_SPRAY_REPORT_SQL = """
WITH a AS (SELECT * FROM login_events WHERE event_type IN ('fail', 'success') AND ip_addr IS NOT NULL),
f AS (SELECT DISTINCT ip_addr, user_id, ts_ms FROM a WHERE event_type = 'fail'),
r AS (SELECT x.ip_addr, x.ts_ms, count(DISTINCT y.user_id) AS reach
      FROM f x JOIN f y ON x.ip_addr = y.ip_addr AND y.ts_ms > x.ts_ms - 86400000 AND y.ts_ms <= x.ts_ms GROUP BY ALL),
p AS (SELECT ip_addr, max(reach) AS peak_accounts, arg_min(ts_ms, (-reach, ts_ms)) AS peak_ts_ms FROM r GROUP BY ip_addr),
u AS (SELECT ip_addr, user_id, min(ts_ms) FILTER (event_type = 'fail') AS failed, max(ts_ms) FILTER (event_type = 'success') AS got_in
      FROM a GROUP BY ALL)
SELECT ip_addr, peak_accounts, peak_ts_ms, count(*) AS account_count, count(*) FILTER (got_in >= failed) AS breached_count
FROM p JOIN u USING (ip_addr) WHERE failed IS NOT NULL AND peak_accounts >= 3 GROUP BY ALL
"""
