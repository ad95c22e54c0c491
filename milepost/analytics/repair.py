"""Estimate true vehicle positions from duplicate, frozen, corrupt or shared-ID reports.

Reports are first grouped into tracks, each belonging to one physical vehicle. Suspect values are
then corrected from the neighbouring valid values in the same track.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from milepost.functions.clock import HOUR_S
from milepost.functions.numbers import abs_diff, floor_div, as_bigint
from milepost.functions.road import (
    CARRIAGEWAY_KEYS,
    along,
    ft_per_s,
    has_plausible_speed,
    direction_sign,
    is_on_road,
    mph,
)
from milepost.operators.graph import find_chain_roots
from milepost.operators.ranges import broadcast_if_small
from milepost.operators.ranking import top_n_per_key
from milepost.operators.sizing import task_rows, estimate_num_tasks
from milepost.rules import ROAD_FT, TRIP_GAP_S
from milepost.sources.scratch import materialize

# A device reports about every 30 seconds, and never twice within 25 seconds.
_PERIOD_S = 30
_JITTER_S = 2
_MIN_PERIOD_S = 25

# An ID is shared if, in a sliding window of non-empty periods, enough contain multiple reports or
# enough start with a jump. One corrupt report causes only one crowded period or two jumps.
_WATCHED_PERIODS = 6
_CROWDED_PERIODS = 3
_JUMPING_PERIODS = 5

# Gating threshold: maximum distance between a report and its prediction, per elapsed period.
_GATE_FT = 600
# Match cost, in feet, for each second of deviation from the reporting interval.
_FT_PER_JITTER_S = 50

# Number of predictions per observation, and the maximum prediction horizon.
_N_PREDICTIONS = 8 * _JITTER_S + 3
_MAX_LINK_GAP_S = 2 * (_PERIOD_S + _JITTER_S)
# Time bucket sizes for partitioning the matching and chaining stages, per ID and carriageway.
_MATCHED_S, _FOLLOWED_S = HOUR_S // 4, 4 * HOUR_S

_MAX_SPEED_MPH = 150
_SPEED_TOLERANCE_MPH = 5

_REPAIRED_COLUMNS = [*CARRIAGEWAY_KEYS, "pos", "spd"]
_STATE_COLUMNS = ["time_s", *_REPAIRED_COLUMNS]
_LOCATION_COLUMNS = ["time_s", "seq", "xway", "pos"]
_MATCH_KEYS = ["vid", *CARRIAGEWAY_KEYS, "block"]


def track_repair(reports: DataFrame) -> DataFrame:
    """Return one row per track and timestamp, with the estimated true position and speed.

    `track_id` is the `seq` of the track's first report. `repairs` lists which of xway, dir, pos
    and spd were changed, and `pos` or `spd` is null if it cannot be estimated. A single-device
    journey forms one track, with conflicting reports resolved by best fit. In a journey shared by
    several devices, a track also ends when no successor can be matched, such as after a road change
    or a long position freeze.
    """
    n_tasks = estimate_num_tasks(reports, weight=2)
    observations = materialize(_build_observations(reports, n_tasks))
    unshared, shared = (
        observations.filter(col("is_shared") == flag).drop("is_shared")
        for flag in (False, True)
    )
    tracks = unshared.unionByName(_split_shared_id_tracks(shared.drop("track_id")))
    tracks = _resolve_conflicts(tracks.repartition(n_tasks, "track_id"))

    tracks = tracks.withColumns(
        {f"reported_{name}": col(name) for name in _REPAIRED_COLUMNS}
    )
    changed_fields = [
        when(~col(name).eqNullSafe(col(f"reported_{name}")), name)
        for name in _REPAIRED_COLUMNS
    ]
    return (
        tracks.transform(_clean_faulty_values)
        .transform(_fill_positions)
        .transform(_reconcile_motion)
        .select(
            "seq",
            "vid",
            "track_id",
            "time_s",
            *_REPAIRED_COLUMNS,
            "reported_pos",
            "reported_spd",
            concat_ws(",", *changed_fields).alias("repairs"),
        )
    )


def _build_observations(reports: DataFrame, n_tasks: int) -> DataFrame:
    """Deduplicate reports and assign journeys. IDs that fit in one task are shuffled only once.

    To handle skew, hot IDs are reduced to the first and last observation of each period before
    sorting, which bounds their row count by the time range. The observations in between do not
    affect journey assignment.
    """
    dedup_keys = ["vid", "time_s", *CARRIAGEWAY_KEYS, "pos"]

    def deduplicate(df: DataFrame, *partition_cols: str) -> DataFrame:
        return (
            df.repartition(n_tasks, *partition_cols)
            .groupBy(*dict.fromkeys([*dedup_keys, *partition_cols]))
            .agg(F.min("seq").alias("seq"), max_by("spd", "seq").alias("spd"))
        )

    hot_ids = (
        reports.groupBy("vid").count().filter(col("count") > task_rows(reports) / 8)
    )
    hot_ids = broadcast_if_small(materialize(hot_ids.select("vid")), 8 * n_tasks)
    regular_reports = reports.dropna(subset=["vid", "time_s"]).join(
        hot_ids, "vid", "anti"
    )
    regular_obs = _assign_journeys(deduplicate(regular_reports, "vid"))

    period_keys = ["vid", "period"]
    location = struct(*_LOCATION_COLUMNS)
    hot_obs = deduplicate(
        reports.join(hot_ids, "vid", "semi").withColumn("period", _period_index()),
        *period_keys,
    )
    endpoints = (
        hot_obs.groupBy(*period_keys)
        .agg(array_distinct(array(F.min(location), F.max(location))).alias("ends"))
        .select("vid", inline("ends"))
    )
    periods = (
        _assign_journeys(endpoints)
        .filter("opens")
        .select(*period_keys, "track_id", "is_shared")
    )
    columns = [*dedup_keys, "seq", "spd", "track_id", "is_shared"]
    return regular_obs.select(*columns).union(
        hot_obs.join(periods, period_keys).select(*columns)
    )


def _period_index() -> Column:
    return floor_div("time_s", _MIN_PERIOD_S)


def _assign_journeys(observations: DataFrame) -> DataFrame:
    """Add the journey ID as `track_id`, and infer `is_shared` from report frequency and jumps.

    Each `period` is evaluated at its first observation, flagged by `opens`. All observations of an
    ID are shuffled to a single partition.
    """
    vehicle_window = Window.partitionBy("vid").orderBy("time_s", "seq")
    running_window = vehicle_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    journey_window = Window.partitionBy("vid", "track_id")
    sliding_window = journey_window.orderBy("period_no").rangeBetween(
        1 - _WATCHED_PERIODS, 0
    )
    prev = col("before")
    curr = struct(*_LOCATION_COLUMNS)
    period = col("period")
    is_period_start = col("opens")
    is_same_journey = abs_diff(curr.time_s, prev.time_s) <= TRIP_GAP_S
    neighbour_columns = {
        "before": lag(curr).over(vehicle_window),
        "opens": ~period.eqNullSafe(lag(period).over(vehicle_window)),
        "closes": ~period.eqNullSafe(lead(period).over(vehicle_window)),
    }
    journey_columns = {
        "track_id": last(when(is_same_journey, None).otherwise(curr.seq), True).over(
            running_window
        ),
        "period_no": count_if(is_period_start).over(running_window),
        "is_crowded": is_period_start & ~col("closes"),
        "jumps": is_period_start
        & is_same_journey
        & ((curr.xway != prev.xway) | _exceeds_max_speed(prev, curr)),
    }
    is_mixed = (count_if("is_crowded").over(sliding_window) >= _CROWDED_PERIODS) | (
        count_if("jumps").over(sliding_window) >= _JUMPING_PERIODS
    )
    return (
        observations.withColumn("period", _period_index())
        .withColumns(neighbour_columns)
        .withColumns(journey_columns)
        .withColumn("is_mixed", is_mixed)
        .withColumn("is_shared", F.max("is_mixed").over(journey_window))
    )


def _resolve_conflicts(tracks: DataFrame) -> DataFrame:
    """For each track and timestamp, keep the report that best fits the adjacent timestamps."""
    curr = struct(*_STATE_COLUMNS)
    track_window = Window.partitionBy("track_id")

    def adjacent_state(sort_key: Column) -> Column:
        preceding_window = track_window.orderBy(sort_key).rangeBetween(
            Window.unboundedPreceding, -1
        )
        return max_by(curr, struct(sort_key, "seq")).over(preceding_window)

    def prediction_error_ft(start: Column, end: Column) -> Column:
        speed = when(start.spd.between(0, _MAX_SPEED_MPH), start.spd).otherwise(0)
        driven_ft = (
            direction_sign() * ft_per_s(speed) * abs_diff(start.time_s, end.time_s)
        )
        changes_carriageway = (start.xway != end.xway) | (start.dir != end.dir)
        return (
            F.abs(as_bigint(end.pos) - start.pos - driven_ft)
            + changes_carriageway.cast("int") * ROAD_FT
        )

    errors = prediction_error_ft(col("before"), curr), prediction_error_ft(
        curr, col("after")
    )
    time_s = as_bigint("time_s")
    neighbour_columns = {
        "before": adjacent_state(time_s),
        "after": adjacent_state(-time_s),
    }
    order_by = [sum(map(zeroifnull, errors)), desc("seq")]
    return top_n_per_key(
        tracks.withColumns(neighbour_columns), ["track_id", "time_s"], order_by, 1
    )


def _split_shared_id_tracks(observations: DataFrame) -> DataFrame:
    """Split shared IDs into tracks by chaining observations that are mutual best matches."""
    n_tasks = estimate_num_tasks(observations, weight=1 + _N_PREDICTIONS)
    candidates = _find_candidate_successors(observations, n_tasks)
    partition_id = pmod(
        F.hash("vid", *CARRIAGEWAY_KEYS, floor_div("time_s", _FOLLOWED_S)), lit(n_tasks)
    )
    best_parents = top_n_per_key(
        candidates, [*_MATCH_KEYS, "node"], ["cost", "parent"], 1
    )
    edges = top_n_per_key(
        best_parents.withColumn("part", partition_id), ["parent"], ["cost", "node"], 1
    )
    roots = find_chain_roots(edges, "part").select(col("node").alias("seq"), "root")
    return observations.join(roots, "seq", "left").select(
        *observations.columns, coalesce("root", "seq").alias("track_id")
    )


def _predict_next_positions(observations: DataFrame) -> DataFrame:
    """Predict each observed vehicle's position at every second in which it could next report.

    A vehicle either maintains its speed, possibly missing one report, or repeats its position. The
    observation itself is emitted with `periods` = 0 and has `seq` set instead of `parent`.
    """

    def motion_model(n_periods: int, speed_ft_per_s: Column) -> Column:
        return struct(lit(n_periods).alias("periods"), speed_ft_per_s.alias("ft_per_s"))

    speed = zeroifnull(ft_per_s(when(has_plausible_speed(), col("spd"))))
    periods = col("periods")
    jitter_s = col("late_s")
    elapsed_s = periods * _PERIOD_S + jitter_s
    zero_speed = lit(0.0)
    models = array(
        motion_model(0, zero_speed),
        motion_model(1, speed),
        motion_model(2, speed),
        motion_model(1, zero_speed),
    )
    return (
        observations.select("*", inline(models))
        .withColumn(
            "late_s", explode(sequence(-periods * _JITTER_S, periods * _JITTER_S))
        )
        .select(
            *_MATCH_KEYS,
            (as_bigint("time_s") + elapsed_s).alias("time_s"),
            (along("pos") + col("ft_per_s") * elapsed_s).alias("along"),
            when(periods == 0, col("seq")).alias("seq"),
            when(periods > 0, col("seq")).alias("parent"),
            periods,
            jitter_s,
        )
    )


def _find_candidate_successors(observations: DataFrame, n_tasks: int) -> DataFrame:
    """Return (parent, node, cost) rows matching each prediction to its nearest in-gate observation.

    Predictions and observations with the same timestamp are sorted by position rather than joined
    pairwise, so the work stays linear however many vehicles share the ID. Predictions are generated
    only after the shuffle, by the task that owns their time `block`. Observations just before a
    block boundary are replicated into the next block for this purpose.
    """
    block = floor_div("time_s", _MATCHED_S)
    reachable_blocks = sequence(
        block, floor_div(as_bigint("time_s") + _MAX_LINK_GAP_S, _MATCHED_S)
    )
    partitioned = observations.withColumn(
        "block", explode(reachable_blocks)
    ).repartition(n_tasks, *_MATCH_KEYS)
    window_keys = [*_MATCH_KEYS, "time_s"]
    observation = when(col("seq").isNotNull(), struct("along", "seq"))

    def last_observation(sort_order: Column) -> Column:
        window = Window.partitionBy(*window_keys).orderBy(
            sort_order, asc_nulls_last("seq")
        )
        return last(observation, True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def match_within_gate(side: str) -> Column:
        error_ft = F.abs(col(side).along - col("along"))
        candidate = struct(error_ft.alias("miss_ft"), col(side).seq.alias("seq"))
        return when(error_ft <= col("periods") * _GATE_FT, candidate)

    nearest = least(match_within_gate("behind"), match_within_gate("ahead"))
    penalty = F.abs("late_s") * _FT_PER_JITTER_S + (col("periods") - 1) * _GATE_FT
    cost = nearest.miss_ft + penalty
    return (
        _predict_next_positions(partitioned)
        .filter(col("block") == block)
        .withColumns(
            {
                "behind": last_observation(asc("along")),
                "ahead": last_observation(desc("along")),
            }
        )
        .filter(col("parent").isNotNull() & nearest.isNotNull())
        .select(*window_keys, "parent", nearest.seq.alias("node"), cost.alias("cost"))
    )


def _clean_faulty_values(tracks: DataFrame) -> DataFrame:
    """Correct road and direction outliers; null out frozen positions and impossible values."""
    prev = col("before")
    curr = struct(*_STATE_COLUMNS)
    nxt = col("after")

    def majority_vote(name: str) -> Column:
        return when(prev[name] == nxt[name], prev[name]).otherwise(curr[name])

    is_spike = (
        _exceeds_max_speed(prev, curr)
        & _exceeds_max_speed(curr, nxt)
        & ~_exceeds_max_speed(prev, nxt)
    )
    is_frozen = (curr.pos == prev.pos) & (curr.spd > 0) & (prev.spd > 0)
    return _with_neighbours(tracks).withColumns(
        {
            **{name: majority_vote(name) for name in CARRIAGEWAY_KEYS},
            "pos": when(~is_on_road() | is_spike | is_frozen, None).otherwise(curr.pos),
            "spd": when(has_plausible_speed(), curr.spd),
        }
    )


def _fill_positions(tracks: DataFrame) -> DataFrame:
    """Impute null positions by dead reckoning from the reported speeds.

    Between two valid positions on the same carriageway, interpolate in proportion to the distance
    driven. With a valid position on only one side, extrapolate from it.
    """
    speed = coalesce(lag("spd").over(_track_window()), "spd")
    driven_ft = ft_per_s(speed) * abs_diff(
        "time_s", lag("time_s").over(_track_window())
    )
    position_fix = when(
        col("pos").isNotNull(), struct("odometer", "pos", *CARRIAGEWAY_KEYS)
    )
    forward_window = _track_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    backward_window = forward_window.orderBy(desc("time_s"), desc("seq"))

    def same_carriageway_fix(name: str) -> Column:
        other = col(name)
        return when((other.xway == col("xway")) & (other.dir == col("dir")), other)

    prev_fix = same_carriageway_fix("last_fix")
    next_fix = same_carriageway_fix("next_fix")
    fraction = try_divide(
        col("odometer") - prev_fix.odometer, next_fix.odometer - prev_fix.odometer
    )
    estimate = coalesce(
        prev_fix.pos + fraction * (next_fix.pos - prev_fix.pos),
        *[
            fix.pos + direction_sign() * (col("odometer") - fix.odometer)
            for fix in (prev_fix, next_fix)
        ],
    )
    valid_estimate = when(
        col("estimate").between(0, ROAD_FT - 1), F.round("estimate").cast("int")
    )
    return (
        tracks.withColumn("driven_ft", zeroifnull(driven_ft))
        .withColumn("odometer", F.sum("driven_ft").over(forward_window))
        .withColumn("last_fix", last(position_fix, True).over(forward_window))
        .withColumn("next_fix", last(position_fix, True).over(backward_window))
        .withColumn("estimate", when(col("pos").isNull(), estimate))
        .withColumn("pos", coalesce("pos", valid_estimate))
    )


def _reconcile_motion(tracks: DataFrame) -> DataFrame:
    """Replace a direction or speed that contradicts the positions with the value they imply."""
    prev = col("before")
    curr = struct(*_STATE_COLUMNS)
    nxt = col("after")
    step_in = as_bigint(curr.pos) - prev.pos
    step_out = as_bigint(nxt.pos) - curr.pos
    speed = mph(try_divide(F.abs(step_out), abs_diff(nxt.time_s, curr.time_s)))
    is_plausible = (nxt.xway == curr.xway) & (speed <= _MAX_SPEED_MPH)

    implied_spd = col("implied_spd")
    is_speed_mismatch = curr.spd.isNull() | (
        F.abs(implied_spd - curr.spd) > _SPEED_TOLERANCE_MPH
    )
    is_monotonic = implied_spd.isNotNull() & (step_in * step_out > 0)
    return (
        _with_neighbours(tracks)
        .withColumn("implied_spd", when(is_plausible, speed))
        .withColumn(
            "dir", when(is_monotonic, (step_out < 0).cast("int")).otherwise(curr.dir)
        )
        .withColumn(
            "spd",
            when(is_speed_mismatch, F.round(implied_spd).cast("int")).otherwise(
                curr.spd
            ),
        )
    )


def _exceeds_max_speed(a: Column, b: Column) -> Column:
    return abs_diff(a.pos, b.pos) > ft_per_s(lit(_MAX_SPEED_MPH)) * abs_diff(
        a.time_s, b.time_s
    )


def _track_window() -> WindowSpec:
    return Window.partitionBy("track_id").orderBy("time_s", "seq")


def _with_neighbours(tracks: DataFrame) -> DataFrame:
    state = struct(*_STATE_COLUMNS)
    return tracks.withColumns(
        {
            "before": lag(state).over(_track_window()),
            "after": lead(state).over(_track_window()),
        }
    )
