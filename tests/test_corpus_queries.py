"""Queries over a small made-up corpus and made-up stored graphs, against plain Python."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from castnet.plans import corpus, jobs, runs
from tests.models import labels_model, pairs_model, ranks_model, scenes_model

NAMES = "ABCDEFGHIJ"


def _lines(seed, n, draw_from=NAMES):
    draw = random.Random(seed)
    return [draw.choices(draw_from, k=draw.choice([0, 0, 1, 1, 2, 3])) for _ in range(n)]


BOOKS = {"b1": _lines(1, 60), "b2": _lines(2, 45, NAMES[4:]), "b3": _lines(3, 30, "AJ"), "b4": [["A"]]}
TAGGED = {"t1": _lines(4, 50), "t2": _lines(5, 40, NAMES[:5])}
PAIRS = {1: [("A", "B", 2), ("B", "A", 2), ("B", "C", 4), ("C", "D", 1), ("D", "B", 1), ("E", "E", 9), ("F", "G", 1)],
         2: [(a, b, 1) for a in "ABCD" for b in "ABCD" if a != b] + [("D", "X", 1), ("X", "Y", 5)]}
RANKED = {1: {"A": ("1.0", {"B": "0.75", "C": "0.25"}), "B": ("0.5", {"A": "1.0"}), "C": ("2.1234567", {})},
          2: {f"n{k:02}": ("1.0", {f"n{(k * 5 + 1) % 12:02}": "0.5", f"n{(k + 3) % 12:02}": "0.5"}) for k in range(12)}}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))

    lines = [(f"{book}.txt.segmented", k, " ".join(names)) for book, own in BOOKS.items() for k, names in enumerate(own)]
    spark.createDataFrame(lines + lines[5:9], "file_name string, line_no long, line string").withColumn(
        "arrived_at", F.lit("2026-01-01").cast("timestamp_ntz")).write.parquet(str(folder / "novel_lines.parquet"))
    write("name_lists", [("names.txt", 0, " ".join(NAMES))], "list_name string, line_no long, line string")
    # Every line has a token that is no name, so that the line exists.
    write("tagged_tokens", [(f, k, i, t, "nr" if i else "w") for f, own in TAGGED.items() for k, names in enumerate(own)
                            for i, t in enumerate([".", *names])], "file_name string, line_no long, pos int, token string, tag string")
    write("pair_lines", [(g, f"{a},{b}\t{n}") for g, edges in PAIRS.items() for a, b, n in edges], "run_id long, line string")
    write("ranked_graph_lines", [(g, f"{v}\t{rank}|" + "".join(f"{w} {x} " for w, x in near.items()))
                                 for g, nodes in RANKED.items() for v, (rank, near) in nodes.items()], "run_id long, line string")
    return str(folder)


def _scenes(books):
    return {book: [names for _, _, names in scenes_model([set(x) for x in own])] for book, own in books.items()}


CORPUS_PAIRS = pairs_model([s for own in _scenes(BOOKS).values() for s in own])


def _weights(pairs):
    total = Counter()
    for (a, _), n in pairs.items():
        total[a] += n
    return {(a, b): Fraction(n, total[a]) for (a, b), n in pairs.items()}


CORPUS_RANKS = ranks_model(_weights(CORPUS_PAIRS), {v: 1 for edge in CORPUS_PAIRS for v in edge}, 1000)
CORPUS_LABELS = labels_model(CORPUS_PAIRS, 5)
IDS = {label: k for k, label in enumerate(sorted(set(CORPUS_LABELS.values())), 1)}


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def _same(got, want):
    assert got == sorted(want, key=str)


def test_ranks_and_communities(spark, tables):
    ranks, rounds, settled = CORPUS_RANKS
    _same(_rows(corpus.corpus_pagerank(spark, tables), "node", "rank", "rounds", "converged"),
          [(v, float(r), rounds, settled) for v, r in ranks.items()])
    members = [(v, IDS[label], label) for v, label in CORPUS_LABELS.items()]
    _same(_rows(corpus.corpus_communities(spark, tables), "node", "community_id", "label"), members)
    _same(_rows(jobs.community_text_roundtrip(spark, tables), "node", "community_id", "label"), members)
    order = sorted(ranks, key=lambda v: (-ranks[v], v))
    _same(_rows(jobs.entity_network_job(spark, tables), "node", "position", "rank", "community_id", "label", "rounds", "converged"),
          [(v, k, float(ranks[v]), IDS[CORPUS_LABELS[v]], CORPUS_LABELS[v], rounds, settled) for k, v in enumerate(order, 1)])


def test_community_tables(spark, tables):
    ranks, want, ties = CORPUS_RANKS[0], [], Counter()
    for label, k in IDS.items():
        own = [v for v in CORPUS_LABELS if CORPUS_LABELS[v] == label]
        inside = sum(n for (a, b), n in CORPUS_PAIRS.items() if a in own and b in own)
        want.append((k, label, len(own), inside, min(own, key=lambda v: (-ranks[v], v)), round(float(sum(ranks[v] for v in own)), 9)))
    got = corpus.community_summary(spark, tables).withColumn("rank_sum", F.round("rank_sum", 9))
    _same(_rows(got, "community_id", "label", "members", "internal_cnt", "top_member", "rank_sum"), want)
    for (a, b), n in CORPUS_PAIRS.items():
        ties[IDS[CORPUS_LABELS[a]], IDS[CORPUS_LABELS[b]]] += n
    _same(_rows(corpus.cross_community_ties(spark, tables), "src_community", "dst_community", "cnt"),
          [(a, b, n) for (a, b), n in ties.items() if a != b])


def test_names_of_books(spark, tables):
    mentions = Counter(n for own in BOOKS.values() for line in own for n in line)
    center = min(mentions, key=lambda v: (-mentions[v], v))
    weights = _weights(CORPUS_PAIRS)
    _same(_rows(corpus.ego_network(spark, tables), "center", "neighbour", "cnt", "weight"),
          [(center, b, n, float(weights[a, b])) for (a, b), n in CORPUS_PAIRS.items() if a == center])
    _same(_rows(corpus.approx_distinct_names_per_book(spark, tables), "book", "distinct_names"),
          [(book, len({n for line in own for n in line})) for book, own in BOOKS.items()])
    want = []
    for book, scenes in _scenes(BOOKS).items():
        pairs = pairs_model(scenes)
        ranks = ranks_model(_weights(pairs), {v: 1 for edge in pairs for v in edge}, 10, settle=False)[0]
        want += [(book, v, k, float(ranks[v])) for k, v in enumerate(sorted(ranks, key=lambda v: (-ranks[v], v)), 1)]
    _same(_rows(corpus.per_book_rank(spark, tables), "book", "node", "position", "rank"), want)


def test_texts_are_read_back(spark, tables):
    _same(_rows(jobs.scene_text_roundtrip(spark, tables), "book", "names"),
          [(book, names) for book, scenes in _scenes(BOOKS).items() for names in scenes])
    _same(_rows(jobs.pair_text_roundtrip(spark, tables), "src", "dst", "cnt"), [(*p, n) for p, n in CORPUS_PAIRS.items()])
    got = {(r["run_id"], r["node"]): (r["rank"], dict(r["neighbors"])) for r in jobs.adjacency_text_roundtrip(spark, tables).collect()}
    assert got == {(g, v): (round(float(rank), 6), {w: float(x) for w, x in near.items()})
                   for g, nodes in RANKED.items() for v, (rank, near) in nodes.items()}


def test_tagged_books(spark, tables):
    want = [(f, k, a, b, names) for f, own in TAGGED.items() for k, (a, b, names) in enumerate(scenes_model([set(x) for x in own]))]
    _same(_rows(corpus.tagged_scenes(spark, tables), "file_name", "scene_no", "first_line", "last_line", "names"), want)
    _same(_rows(corpus.tagged_pair_counts(spark, tables), "src", "dst", "cnt"),
          [(*p, n) for p, n in pairs_model([row[4] for row in want]).items()])


def test_structure_of_stored_graphs(spark, tables):
    hops, cores = [], []
    for g, edges in PAIRS.items():
        strength, ahead, near = Counter(), defaultdict(set), defaultdict(set)
        for a, b, n in edges:
            strength[a] += n
            ahead[a].add(b)
            if a != b:
                near[a].add(b)
                near[b].add(a)
        source = min(strength, key=lambda v: (-strength[v], v))
        reached = {source: 0}
        for v in (queue := [source]):
            for w in ahead[v] - set(reached):
                reached[w] = reached[v] + 1
                queue.append(w)
        hops += [(g, source, v, h) for v, h in reached.items()]
        nodes = {v for a, b, _ in edges for v in (a, b)}
        core = dict.fromkeys(nodes, 0)
        for k in range(1, len(nodes)):
            left = set(nodes)
            while weak := {v for v in left if len(near[v] & left) < k}:
                left -= weak
            core |= dict.fromkeys(left, k)
        cores += [(g, v, k) for v, k in core.items()]
    _same(_rows(runs.hop_distance(spark, tables), "run_id", "source", "node", "hops"), hops)
    _same(_rows(runs.k_core_numbers(spark, tables), "run_id", "node", "core"), cores)


def test_top_ranks_of_stored_graphs(spark, tables):
    want = []
    for g, nodes in RANKED.items():
        weights = {(v, w): Fraction(x) for v, (_, near) in nodes.items() for w, x in near.items()}
        ranks = ranks_model(weights, {v: Fraction(round(float(rank), 6)).limit_denominator(10**6) for v, (rank, _) in nodes.items()}, 1000)[0]
        order = sorted(ranks, key=lambda v: (-ranks[v], v))[:10]
        want += [(g, k, v, float(ranks[v]), len(nodes[v][1])) for k, v in enumerate(order, 1)]
    _same(_rows(runs.top_ranked_entities(spark, tables), "run_id", "position", "node", "rank", "degree"), want)


def test_every_stored_line_is_matched_once(spark, tables, monkeypatch):
    read, match = spark.sparkContext.accumulator(0), corpus.M.match_names

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    monkeypatch.setattr(corpus.M, "match_names", lambda lines, names: match(
        lines.withColumn("line", counted.asNondeterministic()("line")), names))
    flow = corpus.CorpusFlow(spark, str(tables))
    assert flow.matched.count() == sum(map(len, BOOKS.values()))
    assert read.value == flow.novel_lines.count()
