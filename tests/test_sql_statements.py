"""Every query with a DuckDB statement of its result returns exactly that result."""

import os

import duckdb
import pytest

from castnet.plans import corpus, duckdb_sql, jobs, runs

TABLES = ["novel_lines", "name_lists", "tagged_tokens", "scene_lines", "pair_lines",
          "ranked_graph_lines", "community_lines"]

CASES = [
    (corpus.read_corpus, duckdb_sql.CORPUS_LINES_SQL),
    (corpus.assign_book, duckdb_sql.BOOK_FILES_SQL),
    (corpus.load_dictionary, duckdb_sql.DICTIONARY_SQL),
    (corpus.extract_mentions, duckdb_sql.MENTIONS_SQL),
    (corpus.filter_entities, duckdb_sql.TAGGED_NAMES_SQL),
    (corpus.line_entities, duckdb_sql.LINE_NAMES_SQL),
    (corpus.segment_scenes_query, duckdb_sql.SCENES_SQL),
    (corpus.mention_counts_by_book, duckdb_sql.BOOK_MENTION_COUNTS_SQL),
    (corpus.unlisted_person_names, duckdb_sql.UNLISTED_NAMES_SQL),
    (corpus.count_pairs, duckdb_sql.PAIR_COUNTS_SQL),
    (corpus.per_book_pair_counts, duckdb_sql.BOOK_PAIR_COUNTS_SQL),
    (corpus.top_cooccurring_pairs, duckdb_sql.TOP_PAIRS_SQL),
    (corpus.pair_association, duckdb_sql.PAIR_ASSOCIATION_SQL),
    (corpus.scene_stats_by_book, duckdb_sql.BOOK_SCENE_STATS_SQL),
    (corpus.dictionary_coverage, duckdb_sql.NAME_COVERAGE_SQL),
    (corpus.corpus_adjacency, duckdb_sql.CORPUS_ADJACENCY_SQL),
    (corpus.late_line_report, duckdb_sql.LATE_LINES_SQL),
    (corpus.corpus_ingest_validation, duckdb_sql.FILE_VALIDATION_SQL),
    (corpus.name_list_validation, duckdb_sql.NAME_ISSUES_SQL),
    (runs.import_pair_lines, duckdb_sql.RUN_EDGES_SQL),
    (runs.import_scene_lines, duckdb_sql.STORED_SCENES_SQL),
    (runs.expand_pairs, duckdb_sql.SCENE_POSITION_PAIRS_SQL),
    (jobs.count_cooccurrence_job, duckdb_sql.RUN_PAIR_COUNTS_SQL),
    (runs.out_strength, duckdb_sql.OUT_STRENGTH_SQL),
    (runs.normalize_edges, duckdb_sql.EDGE_WEIGHTS_SQL),
    (runs.build_adjacency, duckdb_sql.START_ADJACENCY_SQL),
    (runs.import_ranked_graph, duckdb_sql.STORED_ADJACENCY_SQL),
    (runs.pagerank_step, duckdb_sql.ONE_RANK_ROUND_SQL),
    (runs.rank_delta, duckdb_sql.RANK_CHANGES_SQL),
    (runs.pagerank_fixed_rounds, duckdb_sql.TEN_ROUND_RANKS_SQL),
    (runs.sort_by_rank, duckdb_sql.ADJACENCY_BY_RANK_SQL),
    (runs.init_labels, duckdb_sql.START_LABELS_SQL),
    (runs.label_step, duckdb_sql.ONE_ROUND_LABELS_SQL),
    (runs.label_edges, duckdb_sql.LABELLED_EDGES_SQL),
    (runs.label_votes, duckdb_sql.SECOND_ROUND_VOTES_SQL),
    (runs.label_propagation, duckdb_sql.FIVE_ROUND_LABELS_SQL),
    (runs.number_communities, duckdb_sql.FIVE_ROUND_COMMUNITIES_SQL),
    (runs.import_community_lines, duckdb_sql.STORED_MEMBERS_SQL),
    (runs.gather_communities, duckdb_sql.MEMBERS_BY_ID_SQL),
    (jobs.gather_communities_job, duckdb_sql.MEMBERS_BY_TEXT_SQL),
    (runs.graph_symmetry_check, duckdb_sql.ASYMMETRIC_EDGES_SQL),
    (runs.degree_distribution, duckdb_sql.DEGREE_HISTOGRAM_SQL),
    (runs.connected_components, duckdb_sql.COMPONENTS_SQL),
    (runs.triangle_counts, duckdb_sql.TRIANGLES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def small_tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(small_tables):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(small_tables, t)}.parquet'")
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_sql(spark, duck, small_tables, query, sql):
    rel = duck.sql(sql)
    columns = rel.columns
    want = sorted(map(_norm, rel.fetchall()), key=repr)
    got = sorted(map(_norm, (tuple(r) for r in query(spark, small_tables).select(*columns).collect())), key=repr)
    assert got == want
