"""Time-window aggregates over rows that share a key, computed without a row-level range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import skew_aware_join
from tallystar.operators.running import Ordering, integer_blocks, scan_groups
from tallystar.sources.frames import union_all
from tallystar.sources.scratch import materialize


def find_partners_in_window(
    df: DataFrame, key_cols: Sequence[str], reach: int
) -> DataFrame:
    """For each probe ``id``, summarize the candidate ids that have a row with the same key within ``reach`` of ``at``.

    ``df`` is a materialized table with the key columns, ``asks`` (true for probes, false for candidates), ``id``
    and the integer timestamp ``at``. An id may have many rows. Each probe id with a match is returned with the
    ``lowest`` matching id, the number of distinct matching ids as ``partners``, and ``since``: the earliest time,
    over all its matches, at which both rows existed.

    Each result comes from a running aggregate over the key's timeline:

    - Time is split into tiles as long as a row's window, so a window covers a suffix of one tile and a prefix of
      the next. Its lowest id is the lesser of a backward and a forward running minimum.
    - A backward running minimum of the timestamps gives the first match in the window.
    - Each id's rows are merged into sessions. The number that overlap a window is the number started by its end,
      minus the number ended before its start.
    """
    sessions = materialize(_sessionize(df, key_cols, reach), "spans")
    window_start = f"at - {reach}"
    window_end = f"at + {reach}"

    def event_sql(scan: str, timestamp: str, value: str = "NULL") -> str:
        tile = (
            f"{timestamp} - pmod({timestamp}, {2 * reach + 1})"
            if scan in ("tail", "head")
            else "0"
        )
        position = f"-({timestamp})" if scan in ("tail", "next") else timestamp
        return f"('{scan}' AS scan, bigint({tile}) AS tile, {position} AS position, bigint({value}) AS value)"

    def explode_events(
        source_df: DataFrame, probe_exprs: list[str], candidate_exprs: list[str]
    ) -> DataFrame:
        array_sql = f"IF(asks, array({', '.join(probe_exprs)}), array({', '.join(candidate_exprs)}))"
        return source_df.filter("asks IS NOT NULL").selectExpr(
            *key_cols, "asks", "id", f"inline({array_sql})"
        )

    row_events = explode_events(
        df,
        probe_exprs=[
            event_sql("tail", window_start),
            event_sql("head", window_end),
            event_sql("next", window_start),
        ],
        candidate_exprs=[
            event_sql("tail", "at", "id"),
            event_sql("head", "at", "id"),
            event_sql("next", "at", "at"),
        ],
    )
    session_events = explode_events(
        sessions,
        probe_exprs=[
            event_sql("begun", f"last + {reach}"),
            event_sql("ended", f"first - {reach + 1}"),
        ],
        candidate_exprs=[
            event_sql("begun", "first", "1"),
            event_sql("ended", "last", "-1"),
        ],
    )
    timeline = row_events.union(session_events)
    probes = timeline.filter("asks").drop("asks")

    def add_running_aggs(points: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.running(
            ordering.running(points, "least", "min", F.col("least")),
            "net",
            "sum",
            F.col("net"),
        )

    # Pre-aggregate events by timestamp, so a large batch of rows from one run becomes a single timeline point.
    point_keys = [*key_cols, "scan", "tile", "position"]
    points = timeline.groupBy(point_keys)
    points = points.agg(
        F.expr("min(value) AS least"),
        F.expr("sum(IF(scan IN ('begun', 'ended'), value, 0)) AS net"),
    )
    running_df = scan_groups(
        points,
        Ordering(point_keys[:-1], ["position"], integer_blocks("position")),
        add_running_aggs,
    )

    probe_time = f"{reach} - position"
    probe_results = skew_aware_join(probes, running_df, point_keys, "inner").selectExpr(
        "id",
        "IF(scan IN ('tail', 'head'), least, NULL) AS lowest",
        f"IF(scan = 'next' AND least <= {probe_time} + {reach}, greatest(least, {probe_time}), NULL) AS since",
        "net",
    )
    return (
        union_all([probe_results, _overcount_corrections(sessions, key_cols, reach)])
        .groupBy("id")
        .agg(
            F.expr("min(lowest) AS lowest"),
            F.expr("sum(net) AS partners"),
            F.expr("min(since) AS since"),
        )
        .filter("lowest IS NOT NULL")
    )


def _sessionize(df: DataFrame, key_cols: Sequence[str], reach: int) -> DataFrame:
    """Merge the rows of each key and id into sessions from ``first`` to ``last``, split at gaps over ``2 * reach``."""
    group_cols = [*key_cols, "asks", "id"]
    over_sql = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY first)"
    # Pre-aggregate by tile, so the time range bounds the size of each window partition.
    return (
        df.selectExpr(*group_cols, "at", f"at - pmod(at, {2 * reach + 1}) AS tile")
        .groupBy(*group_cols, "tile")
        .agg(F.expr("min(at) AS first"), F.expr("max(at) AS last"))
        .selectExpr(
            "*",
            f"first - lag(last) {over_sql} <= {2 * reach} AS continues",
            f"lead(first) {over_sql} AS next",
        )
        .withColumn("first", F.expr(f"max(IF(continues, NULL, first)) {over_sql}"))
        .filter(f"next IS NULL OR next - last > {2 * reach}")
        .select(*group_cols, "first", "last")
    )


def _overcount_corrections(
    sessions: DataFrame, key_cols: Sequence[str], reach: int
) -> DataFrame:
    """Return a ``net`` correction per probe id that subtracts repeat matches with the same candidate id.

    Double counting requires that both ids were resent, one of them under another key or after a long gap. Only
    those ids are compared, and ids with identical sessions are grouped into one cohort.
    """
    session_cols = [*key_cols, "first", "last"]
    # Identify an id's set of sessions by a 128-bit fingerprint, since there may be too many to collect into a list.
    fingerprint_sql = ", ".join(
        f"bit_xor(xxhash64({seed}, {', '.join(session_cols)}))" for seed in (1, 2)
    )
    resent_ids = (
        sessions.groupBy("asks", "id")
        .agg(
            F.expr(f"({fingerprint_sql}) AS cohort"),
            F.expr("count(*) > 1 AS scattered"),
            F.expr("max(last - first) AS long"),
        )
        .filter("scattered OR long > 0")
    )
    resent_sessions = materialize(
        skew_aware_join(sessions, resent_ids, ["asks", "id"], "inner"), "resent"
    )
    probes = (
        resent_sessions.filter("asks")
        .select(*session_cols, "cohort", "scattered")
        .distinct()
    )
    candidates = (
        resent_sessions.filter("NOT asks")
        .groupBy(
            *key_cols,
            F.expr("first AS begins"),
            F.expr("last AS ends"),
            F.expr("cohort AS partners"),
        )
        .agg(
            F.expr("count(*) AS ids"),
            F.expr("bool_or(scattered) AS partners_scattered"),
        )
    )
    # Multi-session (``scattered``) probe cohorts join to all candidates; the rest join only to multi-session ones.
    candidates = candidates.selectExpr(
        "*",
        "explode(IF(partners_scattered, array(true, false), array(true))) AS scattered",
    )
    session_pairs = skew_aware_join(
        probes, candidates, [*key_cols, "scattered"], "inner"
    )
    corrections = (
        session_pairs.filter(f"begins <= last + {reach} AND ends >= first - {reach}")
        .groupBy("cohort", "partners")
        .agg(F.expr("max(ids) - sum(ids) AS net"))
        .groupBy("cohort")
        .agg(F.expr("sum(net) AS net"))
    )
    return skew_aware_join(
        resent_sessions.filter("asks").select("id", "cohort").distinct(),
        corrections,
        ["cohort"],
        "inner",
    ).drop("cohort")
