"""Iterative graph algorithms: transitive closure, connected components and
RDF list unrolling.

Each is a driver-side loop of DataFrame joins over a frontier. Every round is
written to the shared checkpoint folder, so lineage stays short and a lost
executor recomputes one round, not the whole history. Loops stop when the
frontier is empty.
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import term_text
from ..session import cut_lineage
from .sizing import BROADCAST_MAX_ROWS, broadcast_if_small, join_spread

#: Every loop ends by itself on finite data; callers may set a lower limit.
MAX_ROUNDS = sys.maxsize


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def transitive_closure(edges: DataFrame, src: str = "start", dst: str = "end",
                       with_depth: bool = False, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Distinct (start, end) pairs joined by one or more edges.

    Without depths, pairs are combined with pairs (semi-naive path doubling:
    new pairs join the known pairs on either side), so a chain of length d
    needs about log2(d) rounds. With `with_depth`, each round extends the
    last round's pairs by one edge (breadth-first), so a pair is first found
    at its shortest distance. Either way only pairs not seen before go on to
    the next round, cycles end, and a node reaches itself only through a
    cycle.
    """
    e = cut_lineage(
        edges.select(F.col(src).alias("start"), F.col(dst).alias("end"))
        .where(F.col("start").isNotNull() & F.col("end").isNotNull())
        .distinct()
    )
    if with_depth:
        out = _closure_by_steps(e, max_rounds)
    else:
        out = _closure_by_doubling(e, max_rounds)
    out = out.select(F.col("start").alias(src), F.col("end").alias(dst), *(["depth"] if with_depth else []))
    return out


def _closure_by_doubling(e: DataFrame, max_rounds: int) -> DataFrame:
    found = [e]
    n_known = e.count()
    frontier = e
    for _ in range(max_rounds):
        known = _union_all(found)
        # The known pairs are counted as they are found, so they are broadcast
        # only while their size is proven small.
        side = F.broadcast(known) if n_known <= BROADCAST_MAX_ROWS else known
        right = side.select(F.col("start").alias("mid"), F.col("end").alias("far"))
        left = side.select(F.col("start").alias("near"), F.col("end").alias("mid"))
        fwd = frontier.join(right, frontier["end"] == right["mid"]).select("start", F.col("far").alias("end"))
        back = left.join(frontier, left["mid"] == frontier["start"]).select(F.col("near").alias("start"), "end")
        new = cut_lineage(fwd.unionByName(back).distinct().join(side, ["start", "end"], "left_anti"))
        n_new = new.count()
        if n_new == 0:
            return known
        n_known += n_new
        found.append(new)
        frontier = new
        if len(found) % 16 == 0:
            found = [cut_lineage(_union_all(found))]
    raise RuntimeError(f"transitive closure did not converge in {max_rounds} rounds")


def _closure_by_steps(e: DataFrame, max_rounds: int) -> DataFrame:
    step_edges = broadcast_if_small(e.select(F.col("start").alias("via"), F.col("end").alias("next")))
    frontier = e.withColumn("depth", F.lit(1))
    found = [frontier]
    n_known = e.count()
    for rnd in range(2, max_rounds + 2):
        known = _union_all(found).select("start", "end")
        side = F.broadcast(known) if n_known <= BROADCAST_MAX_ROWS else known
        cand = (
            frontier.join(step_edges, frontier["end"] == step_edges["via"])
            .select("start", F.col("next").alias("end"))
            .distinct()
        )
        new = cut_lineage(cand.join(side, ["start", "end"], "left_anti").withColumn("depth", F.lit(rnd)))
        n_new = new.count()
        if n_new == 0:
            return _union_all(found)
        n_known += n_new
        found.append(new)
        frontier = new
        if len(found) % 16 == 0:
            found = [cut_lineage(_union_all(found))]
    raise RuntimeError(f"transitive closure did not converge in {max_rounds} rounds")


def connected_components(nodes: DataFrame, links: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label each node with the smallest node of its component (direction ignored).

    Links are kept as (big, small) pairs and contracted in two steps that take
    turns (alternating stars): first every `small` that has a smaller
    neighbour itself is replaced by it, then all neighbours of a `big` are tied
    to the smallest of them. Each step keeps components together and moves
    links towards smaller nodes, until every component is a star around its
    smallest node. The number of rounds grows with the logarithm of the longest
    chain. No node, however many links it has, gathers them in one task.
    """

    def stored(rows: DataFrame) -> tuple[DataFrame, int, tuple]:
        found = cut_lineage(rows.where("big != small").distinct())
        state = found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
        return found, state[0], tuple(state)

    def smallest(found: DataFrame, key: str) -> DataFrame:
        return found.groupBy(F.col("big").alias(key)).agg(F.min("small").alias("least"))

    stars, size, before = stored(links.where("a != b").select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")))
    for _ in range(max_rounds):
        if not size:
            break
        lowered = join_spread(stars, smallest(stars, "small"), "small", size).select("big", F.coalesce("least", "small").alias("small")).distinct()
        tied = join_spread(lowered, smallest(lowered, "big"), "big", size)
        stars, size, now = stored(tied.select(F.inline(F.array(
            F.struct(F.col("big"), F.col("least").alias("small")), F.struct(F.col("small").alias("big"), F.col("least").alias("small"))))))
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = stars.select(F.col("big").alias("node"), F.col("small").alias("grp"))
    return nodes.select("node").distinct().join(labels, "node", "left").select("node", F.coalesce("grp", "node").alias("grp"))


def list_items(g: DataFrame, heads: DataFrame, terms: bool = False) -> DataFrame:
    """Unroll RDF lists into (head, pos, item) rows, all lists at once.

    Cell k gives the text of its smallest rdf:first object; the next cell is
    its smallest rdf:rest object. A list stops at rdf:nil, at a cell with no
    rdf:first, or after a cell with no rdf:rest. A list that comes back to an
    earlier cell raises. With `terms`, the item's full term is kept as
    item_o, item_kind, item_dt and item_lang.
    """
    first = F.when(
        F.col("p") == V.RDF_FIRST,
        F.struct(term_text().alias("text"), F.col("o").alias("o"), F.col("o_kind").alias("kind"),
                 F.col("o_dt").alias("dt"), F.col("o_lang").alias("lang")),
    )
    cells = cut_lineage(
        g.where(F.col("p").isin(V.RDF_FIRST, V.RDF_REST))
        .groupBy(F.col("s").alias("cell"))
        .agg(
            F.min(first).alias("it"),
            F.min(F.when((F.col("p") == V.RDF_REST) & (F.col("o_kind") != "literal"), F.col("o"))).alias("nxt"),
        )
        .where(F.col("it").isNotNull())
    )
    n_cells = cells.count()
    ids = cells.select("cell")
    found = cut_lineage(
        heads.select("head", F.col("head").alias("cell"), F.lit(0).cast("long").alias("pos")).distinct().join(ids, "cell", "left_semi")
    )
    jump = cut_lineage(
        cells.where(F.col("nxt").isNotNull() & (F.col("nxt") != V.RDF_NIL)).select("cell", "nxt")
        .join(ids.select(F.col("cell").alias("nxt")), "nxt", "left_semi").select("cell", "nxt")
    )
    length = 1
    while True:
        ahead = cut_lineage(found.join(jump, "cell").select("head", F.col("nxt").alias("cell"), (F.col("pos") + length).alias("pos")))
        if ahead.isEmpty():
            break
        if length > n_cells:  # more places than cells: some cell came twice
            raise ValueError("an RDF list returns to an earlier cell")
        found = found.unionByName(ahead)
        length *= 2
        jump = cut_lineage(jump.join(jump.select(F.col("cell").alias("nxt"), F.col("nxt").alias("far")), "nxt").select("cell", F.col("far").alias("nxt")))
    res = found.join(cells.select("cell", "it"), "cell")
    cols = [F.col("head"), F.col("pos").cast("int").alias("pos"), F.col("it.text").alias("item")]
    if terms:
        cols += [F.col("it.o").alias("item_o"), F.col("it.kind").alias("item_kind"),
                 F.col("it.dt").alias("item_dt"), F.col("it.lang").alias("item_lang")]
    return res.select(*cols)
