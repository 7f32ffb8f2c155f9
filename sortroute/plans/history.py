"""Snapshot and route history of every run, computed in one pass.

Processing batch J at time T keeps a snapshot S(J) of active parcels: a
parcel's newest row of batch J always enters; otherwise its row carried from
the newest earlier snapshot that holds it stays unless the parcel was
scanned in [T - 7 days, T] or its update is older than T - 21 days. Routes
are derived at every run from each parcel's last known row (evicted or not)
joined on the 3-character code to the routing version in force.

Run by run this is a loop over all earlier snapshots. Here it is not: every
snapshot row is a copy of the parcel's newest batch row at or before the
run, so each batch row is valid over an integer range of run numbers, and
the work reduces to ranges:

* snapshots: the range of a row is cut at its expiry and at the runs within
  7 days after a scan (the row's own run always keeps it);
* routes: the range is cut where the routing version changes, giving
  "pieces" with one code and one version each. The served port, its
  history, and lookups as of any time are read off the pieces without ever
  listing every (run, parcel) pair.

All windows below are partitioned by serial number over rows that are at
most one per batch (or per run) and serial, so those of one very busy parcel are
bounded by the number of batches. The newest rows come spread by parcel
(``session.by_parcel``), so the windows and joins need no shuffle of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroute.functions.columns import later
from sortroute.functions.zones import EXPIRY, SCAN_LOOKBACK
from sortroute.operators.runs import locate, map_segments
from sortroute.session import by_parcel


def batch_visibility(newest_rows: DataFrame, index: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """For each batch with rows: the first run that sees it (job_ref >= batch).

    Columns: job_ref, vis_ord (null when no run comes at or after it).
    ``batches`` (column job_ref) may name the batches with rows when they
    are known from a per-batch table already; otherwise they are read off
    ``newest_rows``. Both sides are small (one row per batch), so the ordered window
    is cheap.
    """
    if batches is None:
        batches = newest_rows.select("job_ref").distinct()
    batches = batches.select(
        "job_ref", F.lit(None).cast("int").alias("ord"), F.lit(0).alias("kind")
    )
    run_rows = index.select("job_ref", "ord", F.lit(1).alias("kind"))
    ahead = Window.orderBy("job_ref", "kind").rowsBetween(0, Window.unboundedFollowing)
    both = batches.unionByName(run_rows).withColumn(
        "vis_ord", F.first("ord", ignorenulls=True).over(ahead)
    )
    return both.where(F.col("kind") == 0).select("job_ref", "vis_ord")


def run_rows(newest_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Batch rows of parcels for batches that are runs, with the run's ord.

    Columns: serial_number, numeration, updated_at, job_ref, ord, end_ord,
    where [ord, end_ord] are the runs until the parcel's next run row.
    """
    runs = index.select("job_ref", "ord", "n_runs")
    rows = newest_rows.join(runs, "job_ref")
    nxt = F.lead("ord").over(Window.partitionBy("serial_number").orderBy("job_ref"))
    return rows.select(
        "serial_number",
        "numeration",
        "updated_at",
        "job_ref",
        "ord",
        F.coalesce(nxt - 1, F.col("n_runs")).alias("end_ord"),
    )


def merged_exclusions(scans: DataFrame, index: DataFrame) -> DataFrame:
    """Runs at which a carried parcel is held back by a recent scan, as ranges.

    A scan at c holds the parcel back at every run with c <= run_at <= c + 7
    days. Each scan becomes a range of run numbers; ranges are first reduced
    to one per (serial, first run) with map-side combining, so a parcel
    scanned very often does not flood one task, then merged per serial into
    disjoint ranges. Columns: serial_number, first_ord, last_ord.
    """
    s = scans.select("serial_number", "created_at").withColumn("until", later("created_at", SCAN_LOOKBACK))
    s = locate(s, "created_at", index, "before_ord", strict=True)
    s = locate(s, "until", index, "last_ord")
    ranges = (
        s.select(
            "serial_number",
            (F.coalesce("before_ord", F.lit(0)) + 1).alias("first_ord"),
            F.coalesce("last_ord", F.lit(0)).alias("last_ord"),
        )
        .where(F.col("first_ord") <= F.col("last_ord"))
        .groupBy("serial_number", "first_ord")
        .agg(F.max("last_ord").alias("last_ord"))
    )
    w = Window.partitionBy("serial_number").orderBy("first_ord")
    reach = F.max("last_ord").over(w.rowsBetween(Window.unboundedPreceding, -1))
    whole = F.max("last_ord").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    begun = ranges.withColumns({"_reach": reach, "_whole": whole}).where(F.col("_reach").isNull() | (F.col("first_ord") > F.col("_reach") + 1))
    return begun.select("serial_number", "first_ord", F.coalesce(F.lead("_reach").over(w), "_whole").alias("last_ord"))


def job_ref_of(index: DataFrame, ord_col):
    """The job_ref of run number ``ord_col``, read from one array of all runs.

    The run table is as small as the run calendar, so it is handed to every
    task as a scalar array instead of being joined to each result row.
    """
    refs = index.agg(F.array_sort(F.collect_list(F.struct("ord", "job_ref")))).scalar()
    return F.element_at(refs, ord_col.cast("int"))["job_ref"]


def exclusion_lists(scans: DataFrame, index: DataFrame) -> DataFrame:
    """Per serial, its merged scan exclusion ranges as one sorted array.

    Columns: serial_number, excl (array of struct first_ord, last_ord). The
    ranges are disjoint run-number ranges, so a serial has at most as many
    as there are runs: the array is bounded by the run calendar, not by how
    often the parcel is scanned.
    """
    return merged_exclusions(scans, index).groupBy("serial_number").agg(
        F.array_sort(F.collect_list(F.struct("first_ord", "last_ord"))).alias("excl")
    )


def _held(lo: Column, hi: Column, own: Column, inside: Column) -> Column:
    """Pieces (struct lo, hi) of [lo, hi] outside the sorted exclusion ranges ``inside`` that reach into it.

    The run ``own`` (null if it isn't covered) always holds the row, and is part of the first piece.
    """
    starts = F.concat(F.array(lo), F.transform(inside, lambda x: x["last_ord"] + 1))
    ends = F.concat(F.transform(inside, lambda x: F.greatest(own, x["first_ord"] - 1)), F.array(F.greatest(own, hi)))
    cut = F.filter(F.arrays_zip(starts.alias("lo"), ends.alias("hi")), lambda p: p["lo"] <= p["hi"])
    return F.when(F.size(inside) > 0, cut).otherwise(F.array(F.struct(lo.alias("lo"), F.greatest(own, hi).alias("hi"))))


def _start(since: DataFrame) -> Column:
    """The run number in ``since``; one past all runs if it is null, so that nothing is produced."""
    return F.coalesce(since.select("_since").scalar(), F.lit(2**31 - 1))


def snapshot_ranges(
    newest_rows: DataFrame, scans: DataFrame, index: DataFrame, since: DataFrame | None = None
) -> DataFrame:
    """The snapshots of all runs in compact form: each row holds over a run range.

    A batch row enters at its own run and is carried over the following
    runs up to its next run row and its expiry, except at runs held back by
    a recent scan. The carried range is cut by the serial's exclusion
    ranges. With ``since`` (one row, column ``_since``: a run number) only
    runs from that number on are covered. Columns: serial_number,
    numeration, updated_at, lo, hi (run numbers, inclusive).
    """
    rows = run_rows(newest_rows, index)
    cap = locate(
        rows.withColumn("_expires", later("updated_at", EXPIRY)),
        "_expires",
        index,
        "cap_ord",
    )
    ranged = cap.select(
        "serial_number",
        "numeration",
        "updated_at",
        "ord",
        F.greatest(F.col("ord"), F.lit(0) if since is None else _start(since)).alias("from_ord"),
        F.least("end_ord", F.coalesce("cap_ord", F.lit(0))).alias("carry_to"),
    )
    own = F.when(F.col("ord") == F.col("from_ord"), F.col("ord").cast("long"))
    first, last = F.greatest(F.col("ord") + 1, "from_ord"), F.col("carry_to")
    inside = F.filter("excl", lambda x: (x["last_ord"] >= first) & (x["first_ord"] <= last))
    return (
        ranged.join(exclusion_lists(scans, index), "serial_number", "left")
        .withColumn("inside", F.when(F.col("excl").isNotNull(), inside))
        .withColumn("held", _held(F.col("from_ord"), last.cast("long"), own, F.col("inside")))
        .select("serial_number", "numeration", "updated_at", F.inline("held"))
        .where("lo <= hi")
    )


def snapshot_history(
    newest_rows: DataFrame, scans: DataFrame, index: DataFrame, since: DataFrame | None = None
) -> DataFrame:
    """Every snapshot S(J) of every run J, equal to taking them one by one.

    The compact ranges of ``snapshot_ranges`` are expanded to one row per
    run only after the last shuffle, so the (large) result is produced as
    it is written. Columns: job_ref, serial_number, numeration, updated_at.
    """
    return (
        snapshot_ranges(newest_rows, scans, index, since)
        .transform(by_parcel)
        .select(
            "serial_number",
            "numeration",
            "updated_at",
            F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("ord"),
        )
        .select(job_ref_of(index, F.col("ord")).alias("job_ref"), "serial_number", "numeration", "updated_at")
    )


def snapshot_stretches(newest_rows: DataFrame, scans: DataFrame, index: DataFrame) -> DataFrame:
    """The snapshots of all runs as one row per parcel and stretch of equal rows.

    Neighbouring ranges of a parcel are joined when a later batch only
    repeated its code and time. Columns: serial_number, from_job_ref,
    to_job_ref, numeration, updated_at.
    """
    w = Window.partitionBy("serial_number").orderBy("lo")
    before = F.lag("hi").over(w)
    repeats = (
        (before + 1 == F.col("lo"))
        & (F.lag("numeration").over(w) == F.col("numeration"))
        & (F.lag("updated_at").over(w) == F.col("updated_at"))
    )
    last = F.last("hi").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    marked = snapshot_ranges(newest_rows, scans, index).withColumns({"_before": before, "_last": last, "_repeats": repeats})
    begun = marked.where(~F.coalesce("_repeats", F.lit(False)))
    stretches = begun.withColumn("hi", F.coalesce(F.lead("_before").over(w), "_last"))
    return stretches.select(
        "serial_number",
        job_ref_of(index, F.col("lo")).alias("from_job_ref"),
        job_ref_of(index, F.col("hi")).alias("to_job_ref"),
        "numeration",
        "updated_at",
    )


def stretches_at(stretches: DataFrame, job_ref: int) -> DataFrame:
    """One run's snapshot, read off the stored stretches."""
    held = stretches.where((F.col("from_job_ref") <= job_ref) & (F.col("to_job_ref") >= job_ref))
    return held.select(F.lit(job_ref).cast("long").alias("job_ref"), "serial_number", "numeration", "updated_at")


def by_version(ranges: DataFrame, index: DataFrame) -> DataFrame:
    """Run ranges (columns lo, hi) cut where the routing version changes.

    Each output row keeps its input columns, with lo and hi narrowed to one
    version stretch, and gains map_ref. A range touches a contiguous run of
    stretches, found from the stretch numbers of its two ends; the stretch
    table is as small as the run calendar and is joined by number, so no
    range join is needed.
    """
    seg_of = index.select("ord", "seg")
    keep = [c for c in ranges.columns if c not in ("lo", "hi")]
    return (
        ranges.join(seg_of.withColumnRenamed("ord", "lo").withColumnRenamed("seg", "seg_a"), "lo")
        .join(seg_of.withColumnRenamed("ord", "hi").withColumnRenamed("seg", "seg_b"), "hi")
        .withColumn("seg", F.explode(F.sequence("seg_a", "seg_b")))
        .join(map_segments(index), "seg")
        .select(
            *keep,
            "map_ref",
            F.greatest("lo", "seg_from").alias("lo"),
            F.least("hi", "seg_to").alias("hi"),
        )
    )


def port_load_history(newest_rows: DataFrame, scans: DataFrame, index: DataFrame, winners: DataFrame) -> DataFrame:
    """Active parcels per sorter port at every run, without listing snapshots.

    Snapshot ranges are cut by routing version and matched to the winning
    entry of their code; each piece adds +1 at its first run and -1 after
    its last. The events are summed per (port, run) with map-side combining,
    and a running sum per port over at most one row per run gives the load,
    which is then spread over the runs until the port's next change.
    Columns: ord, port, parcels (runs where a port has no parcel are left
    out).
    """
    pieces = by_version(snapshot_ranges(newest_rows, scans, index).select("numeration", "lo", "hi"), index)
    routed = pieces.join(winners.select("map_ref", "numeration", "port"), ["map_ref", "numeration"])
    events = routed.select(
        "port",
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("ord"), F.lit(1).alias("d")),
                F.struct((F.col("hi") + 1).alias("ord"), F.lit(-1).alias("d")),
            )
        ).alias("e"),
    ).groupBy("port", F.col("e.ord").alias("ord")).agg(F.sum("e.d").alias("d"))
    w = Window.partitionBy("port").orderBy("ord")
    n = index.select(F.max("n_runs")).scalar()
    steps = events.select(
        "port",
        "ord",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("parcels"),
        F.coalesce(F.lead("ord").over(w) - 1, n).alias("until"),
    ).where((F.col("parcels") > 0) & (F.col("ord") <= F.col("until")))
    return steps.select("port", "parcels", F.explode(F.sequence("ord", "until")).alias("ord")).select(
        "ord", "port", "parcels"
    )


def known_ranges(newest_rows: DataFrame, index: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Each parcel's last known row as a range of runs, evicted or not.

    The row of batch b is what the parcel's last known state holds at every
    run from the first run at or after b until the run before its next
    batch's first run. Rows superseded before any run sees them drop out.
    Columns: serial_number, numeration, updated_at, job_ref (the batch),
    vis_ord, end_ord.
    """
    vis = batch_visibility(newest_rows, index, batches)
    n = index.select(F.max("n_runs")).scalar()
    rows = newest_rows.join(F.broadcast(vis), "job_ref").where(F.col("vis_ord").isNotNull()).withColumn("n_runs", n)
    nxt = F.lead("vis_ord").over(Window.partitionBy("serial_number").orderBy("job_ref"))
    return (
        rows.select(
            "serial_number",
            "numeration",
            "updated_at",
            "job_ref",
            "vis_ord",
            F.coalesce(nxt - 1, F.col("n_runs")).alias("end_ord"),
        )
        .where(F.col("end_ord") >= F.col("vis_ord"))
    )


def _raw_pieces(newest_rows: DataFrame, index: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Known ranges cut where the routing version changes."""
    ranges = known_ranges(newest_rows, index, batches).select(
        "serial_number", "numeration", F.col("vis_ord").alias("lo"), F.col("end_ord").alias("hi")
    )
    return by_version(ranges, index).select(
        "serial_number", "numeration", "map_ref", F.col("lo").alias("from_ord"), F.col("hi").alias("to_ord")
    )


def route_pieces(
    newest_rows: DataFrame, index: DataFrame, winners: DataFrame, batches: DataFrame | None = None
) -> DataFrame:
    """Stretches of runs over which a parcel has one code and one version.

    Columns: serial_number, numeration, map_ref, from_ord, to_ord, and the
    winning entry (pos, port) of that code in that version, both null when
    the code is unmapped there.
    """
    return _raw_pieces(newest_rows, index, batches).join(winners, ["map_ref", "numeration"], "left")


def derivation_ranges(
    newest_rows: DataFrame,
    index: DataFrame,
    maps: DataFrame,
    since: DataFrame | None = None,
    batches: DataFrame | None = None,
) -> DataFrame:
    """The route derivations of all runs in compact form: each row holds over a run range.

    Duplicate codes fan out to one row per entry. With ``since`` (one row, column ``_since``: a run number)
    only runs from that number on are covered. Columns: map_ref, pos, serial_number, port, lo, hi
    (run numbers, inclusive).
    """
    pieces = _raw_pieces(newest_rows, index, batches)
    lo = F.col("from_ord")
    if since is not None:
        lo = F.greatest(lo, _start(since))
        pieces = pieces.where(F.col("to_ord") >= lo)
    entries = maps.select(F.col("job_ref").alias("map_ref"), "numeration", "pos", "port")
    matched = pieces.join(entries, ["map_ref", "numeration"])
    return matched.select("map_ref", "pos", "serial_number", "port", lo.alias("lo"), F.col("to_ord").alias("hi"))


def route_history(
    newest_rows: DataFrame,
    index: DataFrame,
    maps: DataFrame,
    since: DataFrame | None = None,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Every route derivation: at each run, last known state joined to its map.

    The compact ranges of ``derivation_ranges`` are expanded to one row per run only
    after the last shuffle, so the (large) result is written as it comes.
    Columns: job_ref, map_ref, pos, serial_number, port.
    """
    return (
        derivation_ranges(newest_rows, index, maps, since, batches)
        .transform(by_parcel)
        .select("map_ref", "pos", "serial_number", "port", F.explode(F.sequence("lo", "hi")).alias("ord"))
        .select(job_ref_of(index, F.col("ord")).alias("job_ref"), "map_ref", "pos", "serial_number", "port")
    )


def current_routes(pieces: DataFrame, index: DataFrame, up_to_ord=None) -> DataFrame:
    """Served port per parcel: the last-written derivation over the runs.

    The winner is the derivation with the greatest job_ref, then the
    greatest pos. A parcel whose code lost its entry keeps its older port.
    With ``up_to_ord`` (a Column or int) only runs up to that number count.
    Columns: serial_number, port, job_ref, map_ref, pos.
    """
    mapped = pieces.where(F.col("port").isNotNull())
    if up_to_ord is not None:
        bound = up_to_ord if not isinstance(up_to_ord, int) else F.lit(up_to_ord)
        mapped = mapped.where(F.col("from_ord") <= bound).withColumn(
            "to_ord", F.least("to_ord", bound)
        )
    best = mapped.groupBy("serial_number").agg(
        F.max(F.struct("to_ord", "pos", "port", "map_ref")).alias("w")
    )
    runs = index.select(F.col("ord").alias("w_ord"), "job_ref")
    return best.select(
        "serial_number",
        F.col("w.to_ord").alias("w_ord"),
        F.col("w.port").alias("port"),
        F.col("w.map_ref").alias("map_ref"),
        F.col("w.pos").alias("pos"),
    ).join(runs, "w_ord").select("serial_number", "port", "job_ref", "map_ref", "pos")


def served_intervals(pieces: DataFrame, index: DataFrame) -> DataFrame:
    """Each parcel's served port as maximal stretches of runs.

    Within a piece the served port is the piece's own port, or, when its
    code is unmapped, the port carried from the last mapped piece. Columns:
    serial_number, stretch (1 for the parcel's first port, counting up at
    each change), port, from_ord, to_ord.
    """
    w = Window.partitionBy("serial_number").orderBy("from_ord")
    served = pieces.withColumn(
        "served", F.last("port", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).where(F.col("served").isNotNull())
    marked = served.withColumns({
        "_prev": F.lag("served").over(w),
        "_before": F.lag("to_ord").over(w),
        "_last": F.last("to_ord").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    begun = marked.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("served")))
    return begun.select(
        "serial_number",
        F.row_number().over(w).cast("long").alias("stretch"),
        F.col("served").alias("port"),
        "from_ord",
        F.coalesce(F.lead("_before").over(w), "_last").alias("to_ord"),
    )
