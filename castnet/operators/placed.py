"""Edges stored by their source, so that rounds over a large graph move node states and never edges.

The edges are a bucketed table.  A join on its bucket columns shuffles only the node side, to
the buckets in which the edges already lie.  A source with very many edges would fill one
bucket, so its edges are dealt over several parts, and its state goes to each of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castnet.operators.rounds import output_folder

#: Edges of one source in a part.
PART_EDGES = 1_000_000


@dataclass(frozen=True)
class PlacedEdges:
    """``edges`` with their ``_part``, and ``hubs`` (group, src, _parts) for sources with several parts."""

    edges: DataFrame
    hubs: DataFrame
    group: list[str]

    def join(self, states: DataFrame) -> DataFrame:
        """Every edge with the columns of its source in ``states`` (group, src, ...)."""
        parts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
        sent = states.join(self.hubs, [*self.group, "src"], "left").withColumn("_part", F.explode(parts)).drop("_parts")
        return self.edges.join(sent.hint("merge"), [*self.group, "src", "_part"])


@contextmanager
def placed_by_source(edges: DataFrame, group: Sequence[str], folder: str, buckets: int, part_edges: int = PART_EDGES) -> Iterator[PlacedEdges]:
    """Stores ``edges`` (group, src, dst, ...) in ``buckets`` by source, below ``folder``, unless an earlier run has.

    The table is known to the catalog inside the block only; its files stay.
    """
    spark, group = edges.sparkSession, list(group)
    keys = [*group, "src", "_part"]
    hubs = edges.groupBy(*group, "src").agg(F.ceil(F.count(F.lit(1)) / part_edges).cast("int").alias("_parts")).where(
        "_parts > 1").checkpoint(eager=True)
    part = F.pmod(F.hash("dst"), F.coalesce("_parts", F.lit(1))).cast("int")
    placed = edges.join(hubs, [*group, "src"], "left").withColumn("_part", part).drop("_parts")

    name = f"edges_{uuid.uuid4().hex}"
    path, finished = output_folder(spark, f"{folder}/edges-in-{buckets}-buckets-{part_edges}")
    if finished:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
        listed = ", ".join(f"`{k}`" for k in keys)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({listed}) SORTED BY ({listed}) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")
    else:
        # Dealt to tasks as to buckets, so that each task writes one file.
        (placed.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
         .option("path", path).saveAsTable(name))
    try:
        yield PlacedEdges(spark.table(name), hubs, group)
    finally:
        spark.sql(f"DROP TABLE {name}")
