"""Damped weighted PageRank over many graphs at once.

A round gives every node v of a graph

    raw(v) = (1 - d) * base + d * sum(weight(u, v) * rank(u))   over edges u -> v

and stores raw rounded half up to six decimals.  Ranks are not divided by
the node count and the rank of a node without out-edges is not
redistributed.  v moved when |raw(v) - old(v)| > tol (a missing old rank is 0).

Arithmetic is decimal in millionths of a rank unit, so results do not depend
on shuffle order (see ``rank_round``).
Graphs are keyed by ``group`` columns and iterate together; a graph leaves
the working set as soon as it stops (no node moved), cycles (its ranks equal
those two rounds earlier, so rounding locks it into a two-round cycle and it
is answered with the state of the cap's parity), or reaches the round cap.
The stop test runs once per batch of rounds and returns at most one count
per round of the batch to the driver.  Every round's state is cut
from its lineage, by a reliable checkpoint or, when ``state_dir`` is given,
by a Parquet table that lets a stopped job resume from its last round.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castnet.operators.ordering import dense_positions
from castnet.operators.placed import PlacedEdges, placed_by_source
from castnet.operators.rounds import RoundStore
from castnet.session import new_output_dir

RANK_TYPE = "decimal(20,6)"
#: What flows into a node in one round counts as this at most, so that no graph of growing ranks stops the others.
LARGEST_INFLOW = 10**12


#: Edge weights of stored graphs.
WEIGHT_TYPE = "decimal(38,18)"


# A round's expressions are SQL text: it runs up to a thousand times, and building them from columns,
# call by call, would take as long as the round itself.


def _decimal(x: float | Decimal, typ: str = "decimal(12,9)") -> str:
    return f"CAST('{Decimal(str(x)):f}' AS {typ})"


#: Nodes up to which a round's ranks, of some 50 bytes each, may be sent to every task.  They pass
#: through the driver in each of up to 1000 rounds, so this many make half a gigabyte at most.
BROADCAST_NODES = 10_000

# Ranks are computed in millionths ("micro" units), where the stored rank is an integer.
MICRO = 1_000_000
#: Added to sums of quotients cnt / strength, whose terms are cut off after at least 16 places: more
#: than a million of them can lose together, so that an exact half does not fall a hair short.
DIVISION_GUARD = "0.0000000001"


def _split_weights(edges: DataFrame) -> DataFrame:
    """``edges`` with the ``whole`` and the fractional ``part`` of their ``weight``, where they have one."""
    if "weight" not in edges.columns:
        return edges
    whole = F.floor("weight").cast("decimal(18,0)")
    return edges.withColumns({"whole": whole.cast("long"), "part": (F.col("weight") - whole).cast("decimal(18,18)")}).drop("weight")


def _edge_term(edges: DataFrame) -> str:
    """Each edge's contribution weight * rank in micro units (``_r``), null beyond ``LARGEST_INFLOW``.

    Edges given as (cnt, strength) use cnt * rank / strength, one division per edge and
    round.  Otherwise the ``whole`` and the fractional ``part`` of a weight with 18 places are
    multiplied apart, which keeps every place of the product.  Most weights are below one and
    need one product only."""
    if "strength" in edges.columns:
        return "CAST(CAST(cnt AS decimal(20,0)) * _r AS decimal(22,0)) / CAST(strength AS decimal(16,0))"
    rank = "CAST(_r AS decimal(19,0))"
    below_one = f"CAST(part * {rank} AS decimal(38,18))"
    whole = f"TRY_CAST(CAST(whole AS decimal(18,0)) * {rank} AS decimal(38,18))"
    size = "(whole + CAST(part AS double)) * CAST(_r AS double)"
    return f"CASE WHEN whole = 0 AND _usual THEN {below_one} WHEN {size} < {float(LARGEST_INFLOW * MICRO)!r} THEN {below_one} + {whole} END"


def _inflow(term: str) -> str:
    """The sum of an edge column's terms; one that is missing or a sum too large counts as the largest inflow."""
    most = _decimal(LARGEST_INFLOW * MICRO, "decimal(38,18)")
    total = f"COALESCE(CAST(TRY_SUM({term}) AS decimal(38,18)), {most})"
    return f"CASE WHEN BOOL_OR({term} IS NULL) THEN {most} ELSE LEAST({total}, {most}) END"


def _micro_rank(inflow: str, teleport: str, damping: float) -> tuple[str, str]:
    """teleport + damping * inflow, as a whole number and the exact rest below one."""
    factor = _decimal(damping)
    whole = f"CAST(FLOOR({inflow}) AS decimal(20,0))"
    raw = f"CAST({teleport} + {factor} * {whole} AS decimal(34,9))"
    rest = f"(CAST({raw} - FLOOR({raw}) AS decimal(9,9)) + {factor} * CAST({inflow} - {whole} AS decimal(18,18)))"
    carried = f"FLOOR({rest})"
    return f"CAST(FLOOR({raw}) + {carried} AS decimal(20,0))", f"CAST({rest} - {carried} AS decimal(27,27))"


def rank_round(edges: DataFrame | PlacedEdges, state: DataFrame, group: Sequence[str],
               damping: float = 0.8, base: float = 1.0, tol: float = 1e-6,
               carry: Sequence[str] = (), few_nodes: bool = False) -> DataFrame:
    """One round.  ``state`` holds (group, node, rank) for every node (rank may be
    null for a node not yet ranked); returns (group, node, old, rank, moved)
    plus the ``carry`` columns of the state.  ``edges`` hold (group, src, dst)
    and either ``weight`` or ``cnt`` and ``strength`` (weight = cnt / strength).  Edges that are
    placed by source stay where they are; ``few_nodes`` sends all ranks to every task instead.

    The new rank is rounded half up to whole millionths, and a node has moved if its rank
    before rounding differs by more than ``tol``; both are decided on exact decimals."""
    group = list(group)
    keys = [f"`{g}`" for g in group]
    ranks = state.selectExpr(*keys, "node AS src", f"CAST(rank * {MICRO} AS decimal(20,0)) AS _r", f"rank < {LARGEST_INFLOW} AS _usual")
    if not isinstance(edges, PlacedEdges):
        edges = _split_weights(edges)
    if isinstance(edges, PlacedEdges):
        sent, edges = edges.join(ranks), edges.edges
    else:
        sent = edges.join(F.broadcast(ranks) if few_nodes else ranks, [*group, "src"])
    inflow = sent.selectExpr(*keys, "dst AS node", f"{_edge_term(edges)} AS _term").groupBy(*group, "node").agg(
        F.expr(_inflow("_term")).alias("_in"))
    guard = _decimal(DIVISION_GUARD if "strength" in edges.columns else "0", "decimal(10,10)")
    teleport_u = _decimal((1 - Decimal(str(damping))) * Decimal(str(base)) * MICRO, "decimal(20,6)")
    whole, rest = _micro_rank("_arrived", teleport_u, damping)
    old_u = f"CAST(COALESCE(rank, CAST(0 AS {RANK_TYPE})) * {MICRO} AS decimal(20,0))"
    limit = Decimal(str(tol)) * MICRO
    far = int(limit) + 2
    apart = f"CAST(GREATEST(LEAST(_whole - {old_u}, {far}), -{far}) AS decimal(10,0))"
    bound = _decimal(limit, "decimal(10,6)")
    kept = [*keys, "node", *(f"`{c}`" for c in carry), "rank"]
    return (
        # Merged, since a broadcast would pass through the driver in every round.
        state.join(inflow.hint("merge"), [*group, "node"], "left")
        .selectExpr(*kept, f"CAST(COALESCE(_in + {guard}, 0) AS decimal(38,18)) AS _arrived")
        .selectExpr(*kept, f"{whole} AS _whole", f"{rest} AS _rest")
        .selectExpr(*kept[:-1], "rank AS old",
                    f"CAST(CAST(_whole + IF(_rest >= 0.5BD, 1, 0) AS decimal(20,0)) / {MICRO} AS {RANK_TYPE}) AS rank",
                    f"{apart} + _rest > {bound} + {guard} OR {apart} + _rest < -{bound} AS moved")
    )


def initial_state(edges: DataFrame, group: Sequence[str], initial: DataFrame | None = None,
                  start_rank: float = 1.0) -> DataFrame:
    """Every node of every graph with its starting rank (null when a given
    ``initial`` table does not list it)."""
    group = list(group)
    nodes = edges.select(*group, F.col("src").alias("node")).unionByName(
        edges.select(*group, F.col("dst").alias("node")))
    if initial is None:
        return nodes.distinct().withColumn("rank", F.expr(_decimal(start_rank, RANK_TYPE)))
    nodes = nodes.unionByName(initial.select(*group, "node")).distinct()
    return nodes.join(initial.select(*group, "node", F.col("rank").cast(RANK_TYPE).alias("rank")),
                      [*group, "node"], "left")


def pagerank_step(edges: DataFrame, initial: DataFrame, group: Sequence[str] = ("run_id",),
                  damping: float = 0.8, base: float = 1.0, tol: float = 1e-6) -> DataFrame:
    """One round from the given ranks over all nodes: (group, node, rank, moved)."""
    state = initial_state(edges, group, initial)
    out = rank_round(edges, state, group, damping, base, tol)
    return out.select(*group, "node", F.col("rank").cast("double").alias("rank"), "moved")


def _stop_flags(stepped: DataFrame, group: list[str], rnd: int, max_iter: int,
                tol: float | None) -> DataFrame:
    """Per graph of one stored round: (group, _round, _stop, converged, _cycle)."""
    status = stepped.groupBy(*group).agg(
        F.count_if("moved").alias("_moved"),
        F.count_if(~F.col("rank").eqNullSafe(F.col("prev2"))).alias("_diff2"))
    if tol is None:
        conv, cyc = F.lit(False), F.lit(False)
    else:
        conv = F.col("_moved") == 0
        cyc = ~conv & (F.col("_diff2") == 0) & F.lit(rnd >= 2)
    return status.select(*group, F.lit(rnd).alias("_round"),
                         (conv | cyc | F.lit(rnd >= max_iter)).alias("_stop"),
                         conv.alias("converged"), cyc.alias("_cycle"))


def pagerank(edges: DataFrame, group: Sequence[str] = ("run_id",), initial: DataFrame | None = None,
             damping: float = 0.8, base: float = 1.0, tol: float | None = 1e-6,
             max_iter: int = 1000, state_dir: str | None = None, check_every: int = 4,
             buckets: int | None = None) -> DataFrame:
    """Iterate ranks per graph; returns (group, node, rank, rounds, converged).

    ``tol=None`` runs exactly ``max_iter`` rounds with no stop test.
    ``initial`` (group, node, rank) gives starting ranks; without it every
    node starts at 1.0.

    Every round is one stored Spark job that also keeps each node's moved
    flag and its rank of two rounds before.  The stop test reads the flags
    of the last ``check_every`` stored rounds in one pass, so it costs two
    small jobs per ``check_every`` rounds instead of one per round; a graph
    that stopped at an earlier round of the batch is answered from that
    round's stored state, so the result equals a test after every round.
    Graphs that stop leave the working set.

    No round shuffles the edges: ranks of up to ``BROADCAST_NODES`` nodes are sent to all tasks,
    and for more nodes, or where ``buckets`` is given, the edges are first placed by source.
    Rounds know a node by a number that no other node of any graph has, which sorts and joins
    faster than its graph and name.
    """
    group = list(group)
    spark = edges.sparkSession
    store = RoundStore(spark, state_dir)
    check_every = max(1, int(check_every))
    result_types = {g: edges.schema[g].dataType.simpleString() for g in group}
    if "strength" in edges.columns:
        edges = edges.select(*group, "src", "dst", F.col("cnt").cast("long"), F.col("strength").cast("long"))
    else:
        edges = edges.select(*group, "src", "dst", F.col("weight").cast(WEIGHT_TYPE).alias("weight"))
    # Stored as they come: a stored copy does not keep a hash partitioning under
    # adaptive execution, and hashing on the source would put a hub's edges in one task.
    edges = store.keep(edges, "edges")
    done_at, stopped_at = store.progress()
    finished = [store.kept(f"finished-{r:05d}") for r in stopped_at]
    if done_at is None:
        names = store.keep(initial_state(edges, group, initial).select(
            *group, F.col("node").alias("name"), "rank", F.monotonically_increasing_id().alias("node")), "nodes")
        state = names.select(*group, "node", "rank", F.lit(None).cast(RANK_TYPE).alias("prev"))
        start = 1
    else:
        # Resume after the last checked round, without the graphs that stopped.
        names = store.kept("nodes")
        state = store.kept(f"round-{done_at:05d}")
        for stopped in finished:
            state = state.join(stopped.select(*group).distinct(), group, "left_anti")
        state = state.select(*group, "node", "rank", "prev")
        start = done_at + 1
    few_nodes = names.limit(BROADCAST_NODES + 1).count() <= BROADCAST_NODES
    edges = store.keep(_between_numbers(_split_weights(edges), names, group, few_nodes), "numbered-edges")
    if buckets is None and not few_nodes:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placement = nullcontext(edges) if buckets is None else placed_by_source(
        edges, [], state_dir or new_output_dir(spark, "ranking"), buckets)
    with placement as edges:
        finished += _rank_rounds(edges, state, group, store, start, damping, base, tol, max_iter, check_every, few_nodes)
    schema = f"{', '.join(f'`{g}` {result_types[g]}' for g in group)}, " \
             f"node string, rank {RANK_TYPE}, rounds int, converged boolean"
    result = finished[0] if finished else spark.createDataFrame([], schema)
    for p in finished[1:]:
        result = result.unionByName(p)
    if finished:
        result = _with_names(result, names)
    return result.select(*group, "node", F.col("rank").cast("double").alias("rank"),
                         F.col("rounds").cast("int").alias("rounds"), "converged")


def _between_numbers(edges: DataFrame, names: DataFrame, group: list[str], few_nodes: bool) -> DataFrame:
    """``edges`` with the numbers of their nodes in ``names`` (group, name, node) in place of graphs and names."""
    for end in ("src", "dst"):
        numbers = names.select(*group, F.col("name").alias(end), F.col("node").alias(f"_{end}"))
        edges = edges.join(F.broadcast(numbers) if few_nodes else numbers, [*group, end]).drop(end)
    return edges.drop(*group).withColumnsRenamed({"_src": "src", "_dst": "dst"})


def _with_names(ranks: DataFrame, names: DataFrame) -> DataFrame:
    """``ranks`` with the names of their nodes in place of the numbers."""
    return ranks.join(names.select("node", "name"), "node").drop("node").withColumnRenamed("name", "node")


def _rank_rounds(edges: DataFrame | PlacedEdges, state: DataFrame, group: list[str], store: RoundStore, start: int,
                 damping: float, base: float, tol: float | None, max_iter: int, check_every: int, few_nodes: bool) -> list[DataFrame]:
    """Rounds from ``start`` on until every graph has stopped; the finished graphs of each stop round."""
    finished: list[DataFrame] = []
    rnd = start
    active = state.limit(1).count() if start <= max_iter else 0
    pending: list[tuple[int, DataFrame]] = []
    while active > 0 and rnd <= max_iter:
        stepped = rank_round(edges, state, [], damping, base, tol if tol is not None else 0.0,
                             carry=["prev", *group], few_nodes=few_nodes)
        stepped = stepped.select(*group, "node", "rank", F.col("old").alias("prev"),
                                 F.col("prev").alias("prev2"), "moved")
        stepped = store.keep(stepped, f"round-{rnd:05d}")
        pending.append((rnd, stepped))
        state = stepped.select(*group, "node", "rank", "prev")
        last = rnd >= max_iter
        if not last and (tol is None or len(pending) < check_every):
            rnd += 1
            continue
        if tol is None:
            pending = pending[-1:]
        flags = None
        for r, df in pending:
            f = _stop_flags(df, group, r, max_iter, tol)
            flags = f if flags is None else flags.unionByName(f)
        # The first stopping round of every graph of the batch (null: still going).
        first = flags.groupBy(*group).agg(F.min(F.when(
            F.col("_stop"), F.struct("_round", "converged", "_cycle"))).alias("_s"))
        first = store.keep(first, f"status-{rnd:05d}")
        tally = {row["_r"]: int(row["n"]) for row in
                 first.groupBy(F.col("_s._round").alias("_r")).agg(F.count(F.lit(1)).alias("n")).collect()}
        active = tally.pop(None, 0)
        for r, df in pending:
            if r not in tally:
                continue
            fin = df.join(first.where(F.col("_s._round") == r), group).select(
                *group, "node",
                F.when(F.col("_s._cycle") & F.lit((max_iter - r) % 2 == 1), F.col("prev"))
                .otherwise(F.col("rank")).alias("rank"),
                F.when(F.col("_s.converged"), F.lit(r)).otherwise(F.lit(max_iter)).cast("int").alias("rounds"),
                F.col("_s.converged").alias("converged"))
            finished.append(store.keep(fin, f"finished-{r:05d}"))
        if tally and active:
            state = state.join(first.where(F.col("_s").isNull()), group, "left_semi")
        store.mark(rnd, sorted(tally))
        pending = []
        rnd += 1
    return finished


def rank_trajectory(edges: DataFrame, group: Sequence[str], state_dir: str, **options) -> DataFrame:
    """(group, node, round, rank, moved) after every round of every graph, up to the round in which it stopped.

    Runs ``pagerank`` with its ``options`` and returns the rounds that it keeps in ``state_dir``.
    A graph also stops in the first round whose ranks equal those of two rounds before.
    """
    group = list(group)
    pagerank(edges, group, state_dir=state_dir, **options)
    store = RoundStore(edges.sparkSession, state_dir)
    done, stopped = store.progress()
    if done is None:  # no edges, no rounds
        return edges.limit(0).select(*group, F.col("src").alias("node"), F.lit(0).alias("round"),
                                     F.lit(0.0).alias("rank"), F.lit(False).alias("moved"))
    last = store.kept_rounds("finished", stopped).select(*group, F.col("round").alias("_last")).distinct()
    rounds = store.kept_rounds("round", range(1, done + 1)).join(last, group).where(F.col("round") <= F.col("_last"))
    return _with_names(rounds, store.kept("nodes")).select(
        *group, "node", "round", F.col("rank").cast("double").alias("rank"), "moved")


def sort_by_rank(df: DataFrame, group: Sequence[str] = ("run_id",), out: str = "position") -> DataFrame:
    """Adds a 1-based position per graph: rank descending, then node ascending.

    The numbering is range-partitioned, so one huge graph is sorted by many tasks.
    """
    return dense_positions(df, list(group), [F.col("rank").desc(), F.col("node")], out, start=1)
