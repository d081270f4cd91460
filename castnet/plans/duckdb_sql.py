"""DuckDB statements of what the queries return, over the same tables.

Each constant states one query's result in plain SQL, with the tables
registered as views under their own names (novel_lines, name_lists,
tagged_tokens, pair_lines, scene_lines, ranked_graph_lines,
community_lines).  They are independent restatements used to test the Spark
plans: sequential rules (scene windows, greedy name matching) are written as
recursive CTEs that walk one line or one match at a time, and iterative
graph algorithms are unrolled one CTE per round.  They are meant for test
data, not for large inputs.

The character class below is the white space that separates names: tab,
line feed, vertical tab, form feed, carriage return, and the Unicode space
separators except the no-break spaces U+00A0, U+2007 and U+202F.
"""

_WS = r"[\t\n\x0B\f\r \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]"
_BOOK = r"regexp_replace(file_name, '(\.txt\.segmented|\.TXT\.segmented).*$', '', 's')"

_LINES = f"""
lines AS (
  SELECT {_BOOK} AS book, file_name, line_no,
         coalesce(regexp_replace(line, '\\r$', '', 's'), '') AS line, arrived_at
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY arrived_at) AS rn FROM novel_lines)
  WHERE rn = 1
),
blines AS (
  SELECT *, row_number() OVER (PARTITION BY book ORDER BY file_name, line_no) - 1 AS book_pos FROM lines
)"""

_DICT = f"""
pieces AS (
  SELECT list_name, unnest(regexp_split_to_array(line, '{_WS}+')) AS name FROM name_lists
),
dict AS (
  SELECT name, min(list_name) AS first_list FROM pieces WHERE name <> '' GROUP BY name
)"""

CORPUS_LINES_SQL = f"WITH {_LINES} SELECT book, file_name, line_no, book_pos, line FROM blines"
BOOK_FILES_SQL = f"""
WITH f AS (SELECT DISTINCT file_name, {_BOOK} AS book FROM novel_lines)
SELECT file_name, book, count(*) OVER (PARTITION BY book) AS files_in_book,
       CAST(row_number() OVER (PARTITION BY book ORDER BY file_name) AS INTEGER) AS file_rank FROM f"""
DICTIONARY_SQL = f"WITH {_DICT} SELECT name, first_list FROM dict"
TAGGED_NAMES_SQL = f"""
WITH {_DICT}, t AS (SELECT DISTINCT ON (file_name, line_no, pos) * FROM tagged_tokens)
SELECT file_name, line_no, pos, token AS name FROM t WHERE tag = 'nr' AND token IN (SELECT name FROM dict)"""
UNLISTED_NAMES_SQL = f"""
WITH {_DICT}, t AS (SELECT DISTINCT ON (file_name, line_no, pos) * FROM tagged_tokens),
tt AS (SELECT file_name, regexp_replace(token, '^{_WS}+|{_WS}+$', '', 'gs') AS token FROM t WHERE tag = 'nr')
SELECT token, count(*) AS occurrences, count(DISTINCT file_name) AS files FROM tt
WHERE token <> '' AND token NOT IN (SELECT name FROM dict) GROUP BY token"""

_PAIRS = r"""
pl AS (
  SELECT run_id, line,
    regexp_matches(line, '^[^\t]*\t[^\t]*$') AS one_tab,
    regexp_extract(line, '^([^,\t]+),([^,\t]+)\t([0-9]+)$', 1) AS src,
    regexp_extract(line, '^([^,\t]+),([^,\t]+)\t([0-9]+)$', 2) AS dst,
    TRY_CAST(regexp_extract(line, '^([^,\t]+),([^,\t]+)\t([0-9]+)$', 3) AS BIGINT) AS c
  FROM pair_lines
),
valid AS (
  SELECT run_id, src, dst, c FROM pl
  WHERE src <> '' AND dst <> '' AND c >= 1
    AND NOT regexp_matches(src || dst, '""" + _WS + r"""')
),
edges AS (SELECT run_id, src, dst, sum(c)::BIGINT AS cnt, count(*)::INTEGER AS parallel FROM valid GROUP BY ALL)"""
RUN_EDGES_SQL = f"WITH {_PAIRS} SELECT * FROM edges"
OUT_STRENGTH_SQL = f"WITH {_PAIRS} SELECT run_id, src AS node, sum(cnt)::BIGINT AS strength, count(DISTINCT dst) AS degree FROM edges GROUP BY ALL"
EDGE_WEIGHTS_SQL = f"WITH {_PAIRS} SELECT run_id, src, dst, cnt, cnt / sum(cnt) OVER (PARTITION BY run_id, src) AS weight FROM edges"
ASYMMETRIC_EDGES_SQL = f"""WITH {_PAIRS}
SELECT e.run_id, e.src, e.dst, e.cnt, r.cnt AS reverse_cnt FROM edges e LEFT JOIN edges r
ON e.run_id = r.run_id AND e.src = r.dst AND e.dst = r.src
WHERE e.src <> e.dst AND (r.cnt IS NULL OR r.cnt <> e.cnt)"""
DEGREE_HISTOGRAM_SQL = f"""WITH {_PAIRS}, s AS (SELECT run_id, src, sum(cnt) AS strength, count(DISTINCT dst) AS degree FROM edges GROUP BY ALL)
SELECT run_id, degree, count(*) AS nodes, sum(strength)::BIGINT AS cnt_total FROM s GROUP BY ALL"""
START_LABELS_SQL = f"WITH {_PAIRS} SELECT DISTINCT run_id, node, node AS label FROM (SELECT run_id, src AS node FROM edges UNION ALL SELECT run_id, dst FROM edges)"
_ONE_LABEL_ROUND = f"""{_PAIRS},
nodes AS (SELECT DISTINCT run_id, node FROM (SELECT run_id, src AS node FROM edges UNION ALL SELECT run_id, dst FROM edges)),
votes0 AS (SELECT run_id, src AS node, dst AS label, sum(cnt) AS votes FROM edges GROUP BY ALL),
best1 AS (SELECT run_id, node, arg_min(label, (-votes, label)) AS label FROM votes0 GROUP BY ALL),
lab1 AS (SELECT n.run_id, n.node, coalesce(b.label, n.node) AS label FROM nodes n LEFT JOIN best1 b USING (run_id, node))"""
ONE_ROUND_LABELS_SQL = f"WITH {_ONE_LABEL_ROUND} SELECT * FROM lab1"
LABELLED_EDGES_SQL = f"WITH {_ONE_LABEL_ROUND} SELECT e.run_id, e.src, e.dst, e.cnt, l.label AS dst_label FROM edges e JOIN lab1 l ON e.run_id = l.run_id AND e.dst = l.node"
SECOND_ROUND_VOTES_SQL = f"WITH {_ONE_LABEL_ROUND} SELECT e.run_id, e.src AS node, l.label, sum(e.cnt)::BIGINT AS votes FROM edges e JOIN lab1 l ON e.run_id = l.run_id AND e.dst = l.node GROUP BY ALL"

_STORED_SCENES = f"""
sl AS (SELECT run_id, line FROM scene_lines WHERE strpos(line, chr(9)) > 0),
sc AS (SELECT run_id, split_part(line, chr(9), 1) AS book,
  list_filter(regexp_split_to_array(substr(line, strpos(line, chr(9)) + 1), '{_WS}+'), lambda x: x <> '') AS names FROM sl)"""
STORED_SCENES_SQL = f"WITH {_STORED_SCENES} SELECT run_id, book, names FROM sc"
_EXPAND = f"""{_STORED_SCENES}, sid AS (SELECT row_number() OVER () AS id, * FROM sc),
a AS (SELECT id, run_id, names, generate_subscripts(names, 1) AS i FROM sid),
ex AS (SELECT a.run_id, a.names[a.i] AS src, a.names[j.j] AS dst FROM a, (SELECT id, generate_subscripts(names, 1) AS j FROM sid) j WHERE a.id = j.id AND a.i <> j.j)"""
SCENE_POSITION_PAIRS_SQL = f"WITH {_EXPAND} SELECT run_id, src, dst FROM ex"

_MEMBERS = f"""
cl AS (SELECT run_id, line, regexp_extract(line, '^([^\\t]*)\\t([0-9]+) (.*)$', 1) AS node,
  TRY_CAST(regexp_extract(line, '^([^\\t]*)\\t([0-9]+) (.*)$', 2) AS BIGINT) AS community_id,
  regexp_replace(regexp_extract(line, '^([^\\t]*)\\t([0-9]+) (.*)$', 3), '{_WS}+$', '', 's') AS label FROM community_lines),
mem AS (SELECT DISTINCT run_id, node, community_id, label FROM cl WHERE regexp_matches(line, '^([^\\t]*)\\t([0-9]+) (.*)$', 's') AND community_id >= 1 AND label <> '' AND node <> '')"""
STORED_MEMBERS_SQL = f"WITH {_MEMBERS} SELECT * FROM mem"
MEMBERS_BY_ID_SQL = f"WITH {_MEMBERS} SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY community_id, node, label) AS position, node, community_id, label FROM mem"
MEMBERS_BY_TEXT_SQL = f"""WITH {_MEMBERS} SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY community_id::VARCHAR || ' ' || label, node) AS position, node, community_id, label,
 node || chr(9) || community_id::VARCHAR || ' ' || label AS member_text FROM mem"""

LATE_LINES_SQL = """
WITH d AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, arrived_at FROM novel_lines),
w AS (SELECT *, min(arrived_at) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later FROM d)
SELECT file_name, count(*) AS late_lines, max(floor(epoch(arrived_at) - epoch(later)))::BIGINT AS max_delay_seconds
FROM w WHERE later < arrived_at GROUP BY file_name"""
FILE_VALIDATION_SQL = f"""
WITH r AS (SELECT file_name, count(*) AS rows FROM novel_lines GROUP BY 1),
d AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM novel_lines),
p AS (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE line IS NULL) AS null_lines,
  count(*) FILTER (WHERE line IS NOT NULL AND regexp_matches(regexp_replace(line, '\\r$', '', 's'), '^{_WS}*$', 's')) AS blank_lines,
  count(*) FILTER (WHERE line LIKE '%' || chr(13)) AS cr_lines, max(line_no) AS mx FROM d GROUP BY 1)
SELECT file_name, rows, lines, rows - lines AS repeated, null_lines, blank_lines, cr_lines, mx + 1 - lines AS missing FROM r JOIN p USING (file_name)"""
NAME_ISSUES_SQL = f"""
WITH pieces AS (SELECT unnest(regexp_split_to_array(line, '{_WS}+')) AS name FROM name_lists),
occ AS (SELECT name, count(*) AS occurrences FROM pieces WHERE name <> '' GROUP BY 1),
pre AS (SELECT DISTINCT a.name FROM occ a JOIN occ b ON starts_with(b.name, a.name) AND b.name <> a.name),
iss AS (
  SELECT name, 'repeated' AS issue, occurrences FROM occ WHERE occurrences > 1
  UNION ALL SELECT name, 'delimiter', occurrences FROM occ WHERE regexp_matches(name, '[,\\t]')
  UNION ALL SELECT name, 'bom', occurrences FROM occ WHERE strpos(name, chr(65279)) > 0
  UNION ALL SELECT name, 'fullwidth', occurrences FROM occ WHERE regexp_matches(name, '[\\x{{FF01}}-\\x{{FF5E}}]')
  UNION ALL SELECT name, 'latin', occurrences FROM occ WHERE regexp_matches(name, '[A-Za-z]')
  UNION ALL SELECT name, 'prefix', occurrences FROM occ WHERE name IN (SELECT name FROM pre))
SELECT * FROM iss"""

MENTIONS_CTE = f"""{_LINES}, {_DICT},
lens AS (SELECT DISTINCT length(name) AS L FROM dict),
sp AS (SELECT book, file_name, line_no, book_pos,
         list_filter(regexp_split_to_array(line, '{_WS}+'), lambda x: x <> '') AS ws
       FROM blines WHERE strpos(file_name, '.segmented') > 0),
sptok AS (SELECT book, file_name, line_no, book_pos, unnest(ws) AS name, generate_subscripts(ws, 1) AS i FROM sp),
sphit AS (SELECT book, file_name, line_no, book_pos, name, i FROM sptok WHERE name IN (SELECT name FROM dict)),
up AS (SELECT book, file_name, line_no, book_pos, line, unnest(range(1, length(line) + 1)) AS p
       FROM blines WHERE strpos(file_name, '.segmented') = 0),
cand AS (SELECT up.book, up.file_name, up.line_no, up.book_pos, up.p, max(lens.L) AS L,
           arg_max(substr(up.line, up.p, lens.L), lens.L) AS name
         FROM up, lens WHERE substr(up.line, up.p, lens.L) IN (SELECT name FROM dict) AND length(substr(up.line, up.p, lens.L)) = lens.L
         GROUP BY ALL),
nxt AS (SELECT c.file_name, c.line_no, c.p, min(n.p) AS np FROM cand c LEFT JOIN cand n
          ON n.file_name = c.file_name AND n.line_no = c.line_no AND n.p >= c.p + c.L GROUP BY ALL),
walk AS (
  SELECT c.book, c.file_name, c.line_no, c.book_pos, c.p, c.L, c.name, 0 AS k FROM cand c
  WHERE c.p = (SELECT min(p) FROM cand c2 WHERE c2.file_name = c.file_name AND c2.line_no = c.line_no)
  UNION ALL
  SELECT c.book, c.file_name, c.line_no, c.book_pos, c.p, c.L, c.name, w.k + 1 FROM walk w
  JOIN nxt ON nxt.file_name = w.file_name AND nxt.line_no = w.line_no AND nxt.p = w.p
  JOIN cand c ON c.file_name = w.file_name AND c.line_no = w.line_no AND c.p = nxt.np
),
mentions AS (
  SELECT book, file_name, line_no, book_pos, CAST(row_number() OVER (PARTITION BY file_name, line_no ORDER BY i) - 1 AS INTEGER) AS pos, name FROM sphit
  UNION ALL SELECT book, file_name, line_no, book_pos, CAST(k AS INTEGER), name FROM walk
)"""
MENTIONS_SQL = "WITH RECURSIVE " + MENTIONS_CTE[1:] + " SELECT book, file_name, line_no, pos, name FROM mentions"
BOOK_MENTION_COUNTS_SQL = "WITH RECURSIVE " + MENTIONS_CTE[1:] + """ SELECT book, name, count(*) AS mentions,
  count(DISTINCT (file_name, line_no)) AS lines, min(book_pos) AS first_pos FROM mentions GROUP BY ALL"""
_LINE_NAMES = MENTIONS_CTE + """,
le AS (SELECT b.book, b.file_name, b.line_no, b.book_pos,
  coalesce((SELECT list_sort(list_distinct(list(m.name))) FROM mentions m WHERE m.file_name = b.file_name AND m.line_no = b.line_no), []::VARCHAR[]) AS names
  FROM blines b)"""
LINE_NAMES_SQL = "WITH RECURSIVE " + _LINE_NAMES[1:] + " SELECT book, file_name, line_no, book_pos, names FROM le"
_SCENES = _LINE_NAMES + """,
seg AS (
  SELECT book, book_pos, CASE WHEN emit THEN 0 ELSE n END AS n, CASE WHEN emit THEN []::VARCHAR[] ELSE s END AS s,
         CASE WHEN emit THEN NULL ELSE f END AS f, emit, s AS out_s, f AS out_f
  FROM (SELECT book, book_pos, 1 AS n, names AS s, book_pos AS f, len(names) >= 3 AS emit FROM le WHERE book_pos = 0)
  UNION ALL
  SELECT book, book_pos, CASE WHEN emit THEN 0 ELSE n END, CASE WHEN emit THEN []::VARCHAR[] ELSE s END,
         CASE WHEN emit THEN NULL ELSE f END, emit, s, f
  FROM (SELECT book, book_pos, n, s, f, (len(s) >= 3 OR (n >= 5 AND len(s) >= 2)) AS emit FROM (
          SELECT le.book, le.book_pos, r.n + 1 AS n, list_sort(list_distinct(list_concat(r.s, le.names))) AS s,
                 coalesce(r.f, le.book_pos) AS f
          FROM seg r JOIN le ON le.book = r.book AND le.book_pos = r.book_pos + 1))
),
scenes AS (SELECT book, row_number() OVER (PARTITION BY book ORDER BY book_pos) - 1 AS scene_no, out_f AS first_pos,
  book_pos AS last_pos, CAST(len(out_s) AS INTEGER) AS n_names, out_s AS names FROM seg WHERE emit)"""
SCENES_SQL = "WITH RECURSIVE " + _SCENES[1:] + " SELECT * FROM scenes"
_SCENE_PAIRS = _SCENES + """,
sp2 AS (SELECT book, scene_no, names, unnest(names) AS a FROM scenes),
cpairs AS (SELECT book, a AS src, unnest(names) AS dst FROM sp2)"""
PAIR_COUNTS_SQL = "WITH RECURSIVE " + _SCENE_PAIRS[1:] + " SELECT src, dst, count(*) AS cnt FROM cpairs WHERE src <> dst GROUP BY ALL"
BOOK_PAIR_COUNTS_SQL = "WITH RECURSIVE " + _SCENE_PAIRS[1:] + " SELECT book, src, dst, count(*) AS cnt FROM cpairs WHERE src <> dst GROUP BY ALL"
TOP_PAIRS_SQL = "WITH RECURSIVE " + _SCENE_PAIRS[1:] + """, c AS (SELECT src, dst, count(*) AS cnt FROM cpairs WHERE src < dst GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, src, dst) AS INTEGER) AS position, src AS name_a, dst AS name_b, cnt FROM c ORDER BY position LIMIT 100"""
PAIR_ASSOCIATION_SQL = "WITH RECURSIVE " + _SCENE_PAIRS[1:] + """, c AS (SELECT src, dst, count(*) AS cnt FROM cpairs WHERE src < dst GROUP BY ALL),
single AS (SELECT a AS name, count(*) AS n FROM sp2 GROUP BY 1)
SELECT src AS name_a, dst AS name_b, cnt, x.n AS scenes_a, y.n AS scenes_b,
  CAST(cnt AS DOUBLE) * (SELECT count(*) FROM scenes) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM c JOIN single x ON x.name = src JOIN single y ON y.name = dst"""
NAME_COVERAGE_SQL = "WITH RECURSIVE " + _SCENE_PAIRS[1:] + """, mc AS (SELECT name, count(DISTINCT book) AS books, count(*) AS mentions FROM mentions GROUP BY 1)
SELECT d.name, coalesce(mc.books, 0) AS books, coalesce(mc.mentions, 0) AS mentions,
  d.name IN (SELECT src FROM cpairs WHERE src <> dst) AS in_pairs FROM dict d LEFT JOIN mc USING (name)"""
BOOK_SCENE_STATS_SQL = "WITH RECURSIVE " + _SCENES[1:] + """,
lastemit AS (SELECT book, max(book_pos) AS lp FROM seg WHERE emit GROUP BY 1),
tail AS (SELECT le.book, count(*) AS tail_lines, CAST(len(list_distinct(flatten(list(le.names)))) AS INTEGER) AS tail_names FROM le LEFT JOIN lastemit USING (book)
         WHERE le.book_pos > coalesce(lastemit.lp, -1) GROUP BY 1),
st AS (SELECT book, count(*) AS scenes, count(*) FILTER (WHERE n_names < 3) AS by_lines, CAST(max(n_names) AS INTEGER) AS max_names FROM scenes GROUP BY 1),
ln AS (SELECT book, count(*) AS lines FROM le GROUP BY 1)
SELECT ln.book, lines, coalesce(scenes, 0) AS scenes, coalesce(by_lines, 0) AS by_lines, coalesce(max_names, 0) AS max_names,
  coalesce(tail_lines, 0) AS tail_lines, coalesce(tail_names, 0) AS tail_names FROM ln LEFT JOIN st USING (book) LEFT JOIN tail USING (book)"""
CORPUS_ADJACENCY_SQL = "WITH RECURSIVE " + _SCENE_PAIRS[1:] + """, c AS (SELECT src, dst, count(*) AS cnt FROM cpairs WHERE src <> dst GROUP BY ALL),
s AS (SELECT src, sum(cnt) AS strength FROM c GROUP BY 1)
SELECT c.src AS node, 1.0::DOUBLE AS rank, s.strength::BIGINT AS strength,
  list_sort(list({'dst': c.dst, 'weight': c.cnt / s.strength})) AS neighbors FROM c JOIN s USING (src) GROUP BY c.src, s.strength"""

_ADJACENCY = r"""
rg0 AS (SELECT DISTINCT run_id, line FROM ranked_graph_lines),
rg1 AS (SELECT run_id, line, split_part(line, chr(9), 1) AS node, substr(line, strpos(line, chr(9)) + 1) AS body,
        len(string_split(line, chr(9))) - 1 AS tabs FROM rg0),
rg2 AS (SELECT *, strpos(body, '|') AS bar, split_part(body, '|', 1) AS rank_t,
        list_filter(string_split(substr(body, strpos(body, '|') + 1), ' '), lambda t: t <> '') AS toks FROM rg1),
rgv AS (SELECT * FROM rg2 WHERE tabs = 1 AND bar > 0 AND node <> ''
        AND regexp_matches(rank_t, '^([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$')
        AND len(toks) % 2 = 0
        AND len(list_filter(list_transform(range(1, len(toks) + 1, 2), lambda i: toks[i + 1]),
                lambda w: NOT regexp_matches(w, '^([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$'))) = 0),
rnodes AS (SELECT run_id, node, max(CAST(rank_t AS DOUBLE)) AS rank FROM rgv GROUP BY ALL),
rtok AS (SELECT run_id, node, toks, unnest(range(1, len(toks) + 1, 2)) AS i FROM rgv),
redges AS (SELECT run_id, node AS src, toks[i] AS dst, sum(CAST(toks[i + 1] AS DOUBLE)) AS weight FROM rtok GROUP BY ALL),
adj AS (SELECT n.run_id, n.node, n.rank,
  coalesce((SELECT list_sort(list({'dst': e.dst, 'weight': e.weight})) FROM redges e WHERE e.run_id = n.run_id AND e.src = n.node),
           []::STRUCT(dst VARCHAR, weight DOUBLE)[]) AS neighbors FROM rnodes n)"""
STORED_ADJACENCY_SQL = f"WITH {_ADJACENCY} SELECT * FROM adj"
ADJACENCY_BY_RANK_SQL = f"WITH {_ADJACENCY} SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY rank DESC, node) AS position, node, rank, neighbors FROM adj"
_STEP = _ADJACENCY + """,
allnodes AS (SELECT DISTINCT run_id, node FROM (SELECT run_id, node FROM rnodes UNION ALL SELECT run_id, dst FROM redges)),
inflow AS (SELECT e.run_id, e.dst AS node, sum(CAST(e.weight AS DECIMAL(38,18)) * CAST(n.rank AS DECIMAL(38,12))) AS s
           FROM redges e JOIN rnodes n ON n.run_id = e.run_id AND n.node = e.src GROUP BY ALL),
step AS (SELECT a.run_id, a.node, 0.2 + 0.8 * coalesce(i.s, 0) AS raw, coalesce(CAST(o.rank AS DECIMAL(38,12)), 0) AS old
         FROM allnodes a LEFT JOIN inflow i USING (run_id, node) LEFT JOIN rnodes o USING (run_id, node))"""
ONE_RANK_ROUND_SQL = f"WITH {_STEP} SELECT run_id, node, CAST(round(raw, 6) AS DOUBLE) AS rank, abs(raw - old) > 0.000001 AS moved FROM step"
RANK_CHANGES_SQL = f"WITH {_STEP} SELECT run_id, count(*) AS nodes, count(*) FILTER (WHERE abs(raw - old) > 0.000001) AS changed FROM step GROUP BY 1"

_RUN_COUNTS = _EXPAND + """,
cc AS (SELECT run_id, src, dst, count(*) AS cnt FROM ex GROUP BY ALL)"""
RUN_PAIR_COUNTS_SQL = f"""WITH {_RUN_COUNTS} SELECT run_id, src, dst, cnt,
  CASE WHEN regexp_matches(src || dst, '[,\\t]|{_WS}') THEN NULL ELSE src || ',' || dst || chr(9) || cnt::VARCHAR END AS pair_text FROM cc"""
_UNDIRECTED = _PAIRS + """,
und AS (SELECT DISTINCT run_id, least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
nb AS (SELECT run_id, a AS u, b AS v FROM und UNION ALL SELECT run_id, b, a FROM und),
gnodes AS (SELECT DISTINCT run_id, node FROM (SELECT run_id, src AS node FROM edges UNION ALL SELECT run_id, dst FROM edges))"""
TRIANGLES_SQL = f"""WITH {_UNDIRECTED},
deg AS (SELECT run_id, u AS node, count(*) AS degree FROM nb GROUP BY ALL),
tri AS (SELECT x.run_id, x.u AS node, count(*) / 2 AS t FROM nb x JOIN nb y ON x.run_id = y.run_id AND x.u = y.u AND x.v < y.v
        JOIN und z ON z.run_id = x.run_id AND z.a = x.v AND z.b = y.v GROUP BY ALL)
SELECT g.run_id, g.node, coalesce(d.degree, 0) AS degree, coalesce(CAST(t.t * 2 AS BIGINT), 0) AS triangles,
  CASE WHEN coalesce(d.degree, 0) >= 2 THEN coalesce(t.t * 2, 0) / (d.degree * (d.degree - 1) / 2) END AS clustering
FROM gnodes g LEFT JOIN deg d USING (run_id, node) LEFT JOIN tri t USING (run_id, node)"""
START_ADJACENCY_SQL = f"""WITH {_PAIRS}, w AS (SELECT run_id, src, dst, cnt / sum(cnt) OVER (PARTITION BY run_id, src) AS weight FROM edges)
SELECT run_id, src AS node, 1.0::DOUBLE AS rank, list_sort(list({{'dst': dst, 'weight': weight}})) AS neighbors FROM w GROUP BY run_id, src"""

def _label_rounds(rounds):
    parts = [f"{_PAIRS}", "lnodes AS (SELECT DISTINCT run_id, node FROM (SELECT run_id, src AS node FROM edges UNION ALL SELECT run_id, dst FROM edges))",
             "lab0 AS MATERIALIZED (SELECT run_id, node, node AS label FROM lnodes)"]
    for r in range(1, rounds + 1):
        parts.append(f"""lab{r} AS MATERIALIZED (SELECT n.run_id, n.node, coalesce(b.label, n.label) AS label FROM lab{r-1} n LEFT JOIN (
  SELECT run_id, node, arg_min(label, (-votes, label)) AS label FROM (
    SELECT e.run_id, e.src AS node, l.label, sum(e.cnt) AS votes FROM edges e JOIN lab{r-1} l ON l.run_id = e.run_id AND l.node = e.dst GROUP BY ALL)
  GROUP BY ALL) b USING (run_id, node))""")
    return ",\n".join(parts)
_FIVE_LABEL_ROUNDS = _label_rounds(5)
FIVE_ROUND_LABELS_SQL = f"WITH {_FIVE_LABEL_ROUNDS} SELECT * FROM lab5"
FIVE_ROUND_COMMUNITIES_SQL = f"WITH {_FIVE_LABEL_ROUNDS} SELECT run_id, node, dense_rank() OVER (PARTITION BY run_id ORDER BY label) AS community_id, label FROM lab5"

def _rank_rounds(rounds):
    parts = [_ADJACENCY.strip().rstrip(","), """rk0 AS MATERIALIZED (SELECT a.run_id, a.node, CAST(o.rank AS DECIMAL(38,12)) AS rank FROM
  (SELECT DISTINCT run_id, node FROM (SELECT run_id, node FROM rnodes UNION ALL SELECT run_id, dst FROM redges)) a LEFT JOIN rnodes o USING (run_id, node))"""]
    for r in range(1, rounds + 1):
        parts.append(f"""rk{r} AS MATERIALIZED (SELECT a.run_id, a.node, CAST(round(0.2 + 0.8 * coalesce(i.s, 0), 6) AS DECIMAL(38,12)) AS rank FROM rk{r-1} a LEFT JOIN (
  SELECT e.run_id, e.dst AS node, sum(CAST(e.weight AS DECIMAL(38,18)) * n.rank) AS s FROM redges e JOIN rk{r-1} n ON n.run_id = e.run_id AND n.node = e.src
  WHERE n.rank IS NOT NULL GROUP BY ALL) i USING (run_id, node))""")
    return ",\n".join(parts)
TEN_ROUND_RANKS_SQL = f"WITH {_rank_rounds(10)} SELECT run_id, node, CAST(rank AS DOUBLE) AS rank FROM rk10"

COMPONENTS_SQL = "WITH RECURSIVE " + _UNDIRECTED.strip() + """,
reach AS (SELECT run_id, node AS start, node AS node FROM gnodes
  UNION SELECT r.run_id, r.start, nb.v FROM reach r JOIN nb ON nb.run_id = r.run_id AND nb.u = r.node)
SELECT run_id, node, min(start) AS component FROM reach GROUP BY ALL"""
