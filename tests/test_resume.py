"""Jobs that were stopped go on in the same folder and give the rows of an undisturbed run."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from castnet.operators import labels, ranking
from castnet.plans import corpus as plans
from castnet.plans import jobs

PAIRS = ["A,B\t3", "B,A\t3", "B,C\t2", "C,B\t2", "C,D\t1", "D,C\t1", "A,C\t1", "C,A\t1"]
RANKED = ["A\t1.0|B 0.6 C 0.4 ", "B\t1.0|A 0.7 C 0.3 ", "C\t1.0|A 1.0 "]


@pytest.mark.parametrize("stop_at", ["step", "numbering", "text"])
@pytest.mark.parametrize("job, table, lines, module, step, after", [
    (jobs.label_propagation_job, "pair_lines", PAIRS, labels, "label_step", "number_communities"),
    (jobs.pagerank_job, "ranked_graph_lines", RANKED, ranking, "rank_round", "sort_by_rank"),
])
def test_a_stopped_job_goes_on(spark, tmp_path, monkeypatch, job, table, lines, module, step, after, stop_at):
    spark.createDataFrame([(1, x) for x in lines], "run_id long, line string").write.parquet(str(tmp_path / f"{table}.parquet"))
    want = sorted(map(str, job(spark, str(tmp_path), out_dir=str(tmp_path / "whole")).collect()))
    calls, real = [], getattr(module, step)

    def counted(*args, **kw):
        calls.append(1)
        if stop_at == "step" and len(calls) == 5:
            raise KeyboardInterrupt
        return real(*args, **kw)

    def stop(*args, **kw):
        raise KeyboardInterrupt

    out = str(tmp_path / "stopped")
    with monkeypatch.context() as m:
        m.setattr(module, step, counted)
        if stop_at == "numbering":
            m.setattr(module, after, stop)
        if stop_at == "text":
            m.setattr(jobs.FM, "write_lines", stop)
        with pytest.raises(KeyboardInterrupt):
            job(spark, str(tmp_path), out_dir=out)
    before = len(calls)
    with monkeypatch.context() as m:
        m.setattr(module, step, lambda *a, **k: calls.append(1) or real(*a, **k))
        assert sorted(map(str, job(spark, str(tmp_path), out_dir=out).collect())) == want
    if stop_at != "step":
        assert len(calls) == before


@pytest.fixture
def corpus(spark, tmp_path):
    """A made-up corpus of single letters as names."""
    draw = random.Random(6)
    lines = [(f"b{k % 3}.txt.segmented", k // 3, " ".join(draw.sample("ABCDEFG", draw.randint(0, 3)))) for k in range(120)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").withColumn(
        "arrived_at", F.lit("2026-01-01").cast("timestamp_ntz")).write.parquet(str(tmp_path / "novel_lines.parquet"))
    spark.createDataFrame([("names.txt", 0, "A B C D E F G")], "list_name string, line_no long, line string").write.parquet(
        str(tmp_path / "name_lists.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("module, stage, done", [
    (ranking, "rank_round", ["assign_scenes", "segment_scenes"]),
    (labels, "label_step", ["assign_scenes", "segment_scenes", "rank_round"]),
    (ranking, "sort_by_rank", ["assign_scenes", "segment_scenes", "rank_round", "label_step"]),
])
def test_a_stopped_network_job_goes_on(spark, corpus, monkeypatch, module, stage, done):
    want = sorted(map(str, jobs.entity_network_job(spark, corpus, f"{corpus}/whole").collect()))
    assert len(want) == 7
    calls, real = Counter(), {"assign_scenes": (plans, plans.assign_scenes), "segment_scenes": (plans, plans.segment_scenes),
                              "rank_round": (ranking, ranking.rank_round),
                              "label_step": (labels, labels.label_step), "sort_by_rank": (ranking, ranking.sort_by_rank)}

    def counted(name, stop):
        def call(*args, **kw):
            calls[name] += 1
            if stop and name == stage and calls[name] == (1 if name == "sort_by_rank" else 3):
                raise KeyboardInterrupt
            return real[name][1](*args, **kw)
        return call

    for stop in (True, False):
        with monkeypatch.context() as m:
            for name, (where, _) in real.items():
                m.setattr(where, name, counted(name, stop))
            if stop:
                with pytest.raises(KeyboardInterrupt):
                    jobs.entity_network_job(spark, corpus, f"{corpus}/stopped")
                before = Counter(calls)
            else:
                assert sorted(map(str, jobs.entity_network_job(spark, corpus, f"{corpus}/stopped").collect())) == want
    assert all(calls[name] == before[name] for name in done)
