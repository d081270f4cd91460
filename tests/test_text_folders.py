"""Jobs that continue from the text files of the job before, starting with plain text."""

from pyspark.sql import functions as F

from castnet.operators import graph, labels, ranking
from castnet.plans import jobs
from castnet.plans.corpus import CorpusFlow
from tests.models import scenes_model

# Made-up book: one string is one line, names are single letters.
LINES = ["A B C", "", "A B", "C", "B", "A", "D A B", "C D E", "A E B"]


def test_every_job_reads_the_files_of_the_one_before(spark, tmp_path):
    (tmp_path / "books").mkdir()
    (tmp_path / "books" / "b1.txt.segmented").write_text("\n".join(LINES) + "\n")
    (tmp_path / "names").mkdir()
    (tmp_path / "names" / "list.txt").write_text("A B\nC D E\n")
    out = {k: str(tmp_path / k) for k in ("scenes", "pairs", "graph", "ranks", "sorted", "labels", "listing")}

    scenes = jobs.extract_scenes_job(spark, "", out["scenes"], corpus_files=str(tmp_path / "books"),
                                     name_files=str(tmp_path / "names"))
    want = [names for _, _, names in scenes_model([set(x.split()) for x in LINES])]
    assert [r["names"] for r in scenes.orderBy("scene_no").collect()] == want

    pairs = jobs.count_cooccurrence_job(spark, "", out["pairs"], text_dir=f"{out['scenes']}/scene_text")
    counted = {}
    for names in want:
        for a in names:
            for b in names:
                if a != b:
                    counted[a, b] = counted.get((a, b), 0) + 1
    assert {(r["src"], r["dst"]): r["cnt"] for r in pairs.collect()} == counted

    graph = jobs.normalize_graph_job(spark, "", out["graph"], text_dir=f"{out['pairs']}/pair_text")
    assert {r["node"] for r in graph.collect()} == set("ABCDE")

    ranks = jobs.pagerank_job(spark, "", out["ranks"], text_dir=f"{out['graph']}/adjacency_text")
    ranked = [r["node"] for r in ranks.orderBy("position").collect()]
    assert sorted(ranked) == list("ABCDE")

    again = jobs.sort_ranks_job(spark, "", out["sorted"], text_dir=f"{out['ranks']}/sorted_text")
    assert [r["node"] for r in again.orderBy("position").collect()] == ranked

    jobs.label_propagation_job(spark, "", out_dir=out["labels"], text_dir=f"{out['pairs']}/pair_text")
    listing = jobs.gather_communities_job(spark, "", out["listing"], text_dir=f"{out['labels']}/member_text")
    assert {r["node"] for r in listing.collect()} == set("ABCDE")
    for name in ("pairs", "graph", "ranks", "sorted", "labels", "listing"):
        assert spark.read.parquet(f"{out[name]}/quarantine").count() == 0


def test_text_folders_give_the_network_of_the_tables(spark, tmp_path):
    books = {"b1.txt.segmented": LINES, "b 2+%.txt.segmented": ["X,Y A B", "C X,Y", "D B", "", "E A", "E B", "A D"]}
    for folder in ("books", "names"):
        (tmp_path / folder).mkdir()
    for name, lines in books.items():
        (tmp_path / "books" / name).write_text("\n".join(lines) + "\n")
    (tmp_path / "names" / "list.txt").write_text("A B\nC D E X,Y\n")
    got = jobs.text_folder_job(spark, str(tmp_path / "books"), str(tmp_path / "names"), str(tmp_path / "out")).collect()

    pairs = CorpusFlow(spark, "", corpus_files=str(tmp_path / "books"), name_files=str(tmp_path / "names")).pairs
    pairs = pairs.where("src not like '%,%' and dst not like '%,%'").withColumn("run_id", F.lit(0))
    ranks = {r["node"]: r["rank"] for r in ranking.pagerank(graph.with_strength(pairs, ["run_id"])).collect()}
    communities = labels.number_communities(labels.label_propagation(pairs, 5)).collect()
    assert {r["node"]: (r["community_id"], r["label"]) for r in got} == {r["node"]: (r["community_id"], r["label"]) for r in communities}
    assert all(abs(r["rank"] - ranks[r["node"]]) < 1e-5 for r in got)
    assert [r["position"] for r in sorted(got, key=lambda r: (-r["rank"], r["node"]))] == list(range(1, len(got) + 1))
