"""The cost of a ranking round beside the work on its edges."""

from castnet.operators import ranking


def test_a_round_is_built_with_few_calls(spark, monkeypatch):
    """Up to a thousand rounds are built; with thousands of calls to the JVM each, that took as long as running them."""
    edges = spark.createDataFrame([("A", "B", 1, 1), ("B", "A", 1, 1)], "src string, dst string, cnt long, strength long")
    state = spark.createDataFrame([("A",), ("B",)], "node string").selectExpr("node", "CAST(1 AS decimal(20,6)) AS rank")
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *args, **kw: calls.append(1) or send(*args, **kw))
    stepped = ranking.rank_round(edges, state, [])
    assert len(calls) <= 300
    assert [tuple(map(str, r)) for r in stepped.select("node", "rank", "moved").orderBy("node").collect()] == [
        ("A", "1.000000", "False"), ("B", "1.000000", "False")]
