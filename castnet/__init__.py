"""castnet: entity co-occurrence networks from large text collections, on Spark.

The library finds known names in ordered text, groups them into scenes with an
adaptive line window, counts which names share scenes, and analyses the
resulting weighted graph (PageRank, label propagation, structure metrics).
Every operator is a function from DataFrames to DataFrames so that Catalyst
plans the whole flow; iterative operators cut lineage with reliable
checkpoints in the session's checkpoint folder.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
