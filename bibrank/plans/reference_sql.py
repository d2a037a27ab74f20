"""DuckDB statements that state what the catalog's jobs return, for checking them.

Each constant is one self-contained statement over views named after the tables
(``pub_records``, ``roster_lines``, ``rank_state``, ``dump_lines``).  They are
written independently of the Spark plans, as plain set-based SQL, with the ranking
recurrence as a recursive CTE.  Ranks are doubles on both sides; ``1 - 0.85`` is
computed in double precision.
"""

from __future__ import annotations

# Shared building blocks -------------------------------------------------------------

_PUBLICATIONS = """
publications AS (
  SELECT record_id, record_type, xml FROM pub_records
  WHERE record_type IN ('article', 'inproceedings', 'proceedings', 'book',
                        'incollection', 'phdthesis', 'mastersthesis')
)"""

_AUTHORS = """
authors AS (
  SELECT record_id,
         regexp_extract_all(xml, '<(?:author|editor).*>(.*)</(?:author|editor)>', 1) AS authors
  FROM publications
)"""

_VENUES = """
venues AS (
  SELECT record_id,
         CASE WHEN regexp_matches(xml, '<(?:journal|publisher|school|booktitle)>(.*)</(?:journal|publisher|school|booktitle)>')
              THEN regexp_extract(xml, '<(?:journal|publisher|school|booktitle)>(.*)</(?:journal|publisher|school|booktitle)>', 1)
         END AS venue
  FROM publications
)"""

_ALIASES = r"""
parsed AS (
  SELECT line_no,
         regexp_extract(line, '^\s*(.+?)\s*=\s*(.+?)\s*$', 1) AS alias,
         regexp_extract(line, '^\s*(.+?)\s*=\s*(.+?)\s*$', 2) AS canonical
  FROM roster_lines
  WHERE NOT regexp_matches(line, '^\s*$')
),
aliases AS (
  SELECT alias, arg_max(canonical, line_no) AS canonical FROM parsed GROUP BY alias
)"""

_MENTIONS = """
mentions AS (
  SELECT record_id,
         unnest(generate_series(1, len(authors)))::INTEGER AS name_pos,
         unnest(authors) AS name
  FROM authors
)"""

_RESOLVED = """
resolved AS (
  SELECT m.record_id, m.name_pos, m.name, a.canonical
  FROM mentions m JOIN aliases a ON m.name = a.alias
)"""

_ROSTERED = """
rostered AS (
  SELECT r.record_id, list_sort(list_distinct(list(r.canonical))) AS canonical_authors, any_value(v.venue) AS venue
  FROM resolved r JOIN venues v USING (record_id)
  GROUP BY r.record_id
)"""

_CONTRIB = """
contrib AS (SELECT * FROM rostered WHERE venue IS NOT NULL),
contrib_names AS (SELECT record_id, unnest(canonical_authors) AS name, venue FROM contrib)"""

_EDGES = """
coauthor AS (
  SELECT DISTINCT a.name AS src, b.name AS dst
  FROM contrib_names a JOIN contrib_names b ON a.record_id = b.record_id AND a.name <> b.name
),
venue_edges AS (SELECT DISTINCT name AS src, venue AS dst FROM contrib_names),
edges AS (SELECT src, dst FROM coauthor UNION SELECT src, dst FROM venue_edges)"""

_GRAPH = ",".join([_PUBLICATIONS, _AUTHORS, _VENUES, _ALIASES, _MENTIONS, _RESOLVED, _ROSTERED, _CONTRIB, _EDGES])


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(parts)


def _ranks_after(rounds: int) -> str:
    """A CTE ``ranks(node, rank)`` after ``rounds`` rounds, built on ``edges``."""
    return f"""
weighted AS (SELECT src, dst, count(*) OVER (PARTITION BY src)::DOUBLE AS deg FROM edges),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
history(i, node, rank) AS (
  SELECT 0, node, 1.0::DOUBLE FROM nodes
  UNION ALL
  SELECT h.i + 1, w.dst, (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * sum(h.rank / w.deg)
  FROM history h JOIN weighted w ON h.node = w.src
  WHERE h.i < {rounds}
  GROUP BY h.i, w.dst
),
ranks AS (SELECT node, rank FROM history WHERE i = {rounds})"""


_SAVED = """
saved AS (SELECT DISTINCT node, rank FROM rank_state)"""


# Records and fields -------------------------------------------------------------------

PUBLICATION_RECORD_TYPES = _with(_PUBLICATIONS) + "\nSELECT record_id, record_type FROM publications"

RECORD_AUTHORS = _with(_PUBLICATIONS, _AUTHORS) + "\nSELECT record_id, authors FROM authors"

RECORD_VENUES = _with(_PUBLICATIONS, _VENUES) + "\nSELECT record_id, venue FROM venues"

RECORD_CITATIONS = (
    _with(_PUBLICATIONS)
    + """
, cites AS (
  SELECT record_id,
         list_filter(regexp_extract_all(xml, '<cite>(.*?)</cite>', 1), lambda c: c <> '...') AS cites
  FROM publications
)
SELECT record_id, cites FROM cites WHERE len(cites) > 0"""
)

# Roster ------------------------------------------------------------------------------

ALIAS_TABLE = _with(_ALIASES) + "\nSELECT alias, canonical FROM aliases"

ROSTER_CONFLICTS = (
    _with(_ALIASES)
    + """
SELECT alias, list_sort(list_distinct(list(canonical))) AS canonicals, arg_max(canonical, line_no) AS chosen
FROM parsed GROUP BY alias HAVING count(DISTINCT canonical) >= 2"""
)

CANONICALS_NOT_ALIASES = (
    _with(_ALIASES)
    + """
SELECT canonical, count(*) AS aliases FROM aliases
WHERE canonical NOT IN (SELECT alias FROM aliases)
GROUP BY canonical"""
)

RESOLVED_NAMES = (
    _with(_PUBLICATIONS, _AUTHORS, _ALIASES, _MENTIONS, _RESOLVED)
    + "\nSELECT record_id, name_pos, name, canonical FROM resolved"
)

ROSTERED_RECORDS = (
    _with(_PUBLICATIONS, _AUTHORS, _VENUES, _ALIASES, _MENTIONS, _RESOLVED, _ROSTERED)
    + "\nSELECT record_id, canonical_authors, venue FROM rostered"
)

CONTRIBUTING_RECORDS = (
    _with(_PUBLICATIONS, _AUTHORS, _VENUES, _ALIASES, _MENTIONS, _RESOLVED, _ROSTERED)
    + "\nSELECT record_id, canonical_authors, venue FROM rostered WHERE venue IS NOT NULL"
)

# Graph -------------------------------------------------------------------------------

COAUTHOR_EDGES = "WITH RECURSIVE " + _GRAPH + "\nSELECT src, dst FROM coauthor"

VENUE_EDGES = "WITH RECURSIVE " + _GRAPH + "\nSELECT src, dst FROM venue_edges"

GRAPH_EDGES = "WITH RECURSIVE " + _GRAPH + "\nSELECT src, dst FROM edges"

RECORD_ADJACENCY = (
    "WITH RECURSIVE "
    + _GRAPH
    + """
SELECT c.record_id, c.name AS node,
       list_sort(list_distinct(list_concat(list_filter(r.canonical_authors, lambda x: x <> c.name), [c.venue]))) AS neighbors
FROM contrib_names c JOIN contrib r USING (record_id)
UNION ALL
SELECT record_id, venue AS node, []::VARCHAR[] AS neighbors FROM contrib"""
)

ADJACENCY_SETS = (
    "WITH RECURSIVE "
    + _GRAPH
    + """
, nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
SELECT n.node, coalesce(list_sort(list(e.dst) FILTER (WHERE e.dst IS NOT NULL)), []::VARCHAR[]) AS neighbors
FROM nodes n LEFT JOIN edges e ON n.node = e.src
GROUP BY n.node"""
)

OUT_DEGREES = "WITH RECURSIVE " + _GRAPH + "\nSELECT src AS node, count(*) AS out_degree FROM edges GROUP BY src"

DEGREE_DISTRIBUTION = (
    "WITH RECURSIVE "
    + _GRAPH
    + """
, nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
per_node AS (
  SELECT n.node,
         (SELECT count(*) FROM edges e WHERE e.src = n.node) AS out_deg,
         (SELECT count(*) FROM edges e WHERE e.dst = n.node) AS in_deg
  FROM nodes n
)
SELECT 'out' AS direction, out_deg AS degree, count(*) AS nodes FROM per_node GROUP BY out_deg
UNION ALL
SELECT 'in', in_deg, count(*) FROM per_node GROUP BY in_deg"""
)

INITIAL_RANKS = (
    "WITH RECURSIVE "
    + _GRAPH
    + "\nSELECT node, 1.0::DOUBLE AS rank FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges)"
)

# One round from saved ranks -------------------------------------------------------------

SAVED_RANK_LINKS = (
    "WITH RECURSIVE "
    + _GRAPH
    + ","
    + _SAVED
    + "\nSELECT e.src, e.dst, s.rank FROM edges e JOIN saved s ON e.src = s.node"
)

SAVED_RANK_SHARES = (
    "WITH RECURSIVE "
    + _GRAPH
    + ","
    + _SAVED
    + """
, deg AS (SELECT src, count(*)::DOUBLE AS d FROM edges GROUP BY src)
SELECT e.src, e.dst, s.rank / deg.d AS contribution
FROM edges e JOIN saved s ON e.src = s.node JOIN deg ON deg.src = e.src"""
)

ONE_ROUND_FROM_SAVED = (
    "WITH RECURSIVE "
    + _GRAPH
    + ","
    + _SAVED
    + """
, deg AS (SELECT src, count(*)::DOUBLE AS d FROM edges GROUP BY src)
SELECT e.dst AS node, (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * sum(s.rank / deg.d) AS rank
FROM edges e JOIN saved s ON e.src = s.node JOIN deg ON deg.src = e.src
GROUP BY e.dst"""
)

# Full ranking ---------------------------------------------------------------------------

FINAL_RANKS = "WITH RECURSIVE " + _GRAPH + "," + _ranks_after(100) + "\nSELECT node, rank FROM ranks"

RESUMED_RANKS = (
    "WITH RECURSIVE "
    + _GRAPH
    + ","
    + _SAVED
    + """
, weighted AS (SELECT src, dst, count(*) OVER (PARTITION BY src)::DOUBLE AS deg FROM edges),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
start_round AS (SELECT max(saved_round) AS r FROM rank_state),
history(i, node, rank) AS (
  SELECT (SELECT r FROM start_round), s.node, s.rank FROM saved s JOIN nodes n ON s.node = n.node
  UNION ALL
  SELECT h.i + 1, w.dst, (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * sum(h.rank / w.deg)
  FROM history h JOIN weighted w ON h.node = w.src
  WHERE h.i < 100
  GROUP BY h.i, w.dst
)
SELECT node, rank FROM history WHERE i = 100"""
)

_FULL_HISTORY = (
    "WITH RECURSIVE "
    + _GRAPH
    + ","
    + _ranks_after(100)
)

SURVIVAL_BY_ROUND = (
    _FULL_HISTORY
    + "\nSELECT i::INTEGER AS round, count(*) AS nodes, sum(rank) AS rank_sum FROM history GROUP BY i"
)

VANISHED_NODES = (
    _FULL_HISTORY
    + "\nSELECT node, max(i)::INTEGER AS last_round FROM history GROUP BY node HAVING max(i) < 100"
)

# Reports ---------------------------------------------------------------------------------

AUTHOR_RANKS = (
    "WITH RECURSIVE "
    + _GRAPH
    + ","
    + _ranks_after(100)
    + "\nSELECT node, rank FROM ranks WHERE node IN (SELECT alias FROM aliases)"
)

VENUE_RANKS = (
    "WITH RECURSIVE "
    + _GRAPH
    + ","
    + _ranks_after(100)
    + "\nSELECT node, rank FROM ranks WHERE node NOT IN (SELECT alias FROM aliases)"
)

RANK_POSITIONS = (
    "WITH RECURSIVE "
    + _GRAPH
    + ","
    + _ranks_after(100)
    + """
SELECT node, rank, row_number() OVER (ORDER BY round(rank, 9) DESC, node) AS position FROM ranks"""
)

TOP_VENUES = (
    "WITH RECURSIVE "
    + _GRAPH
    + ","
    + _ranks_after(100)
    + """
, v AS (SELECT node, rank FROM ranks WHERE node NOT IN (SELECT alias FROM aliases))
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY round(rank, 9) DESC, node) AS position, node, rank FROM v
) WHERE position <= 100"""
)

_KINDED = (
    "WITH RECURSIVE "
    + _GRAPH
    + ","
    + _ranks_after(100)
    + """
, kinded AS (
  SELECT node, CASE WHEN node IN (SELECT alias FROM aliases) THEN 'author' ELSE 'venue' END AS kind, rank
  FROM ranks
),
report AS (
  SELECT node, kind, rank, row_number() OVER (PARTITION BY kind ORDER BY round(rank, 9) DESC, node) AS position
  FROM kinded
)"""
)

RANKING_REPORT = _KINDED + "\nSELECT node, kind, rank, position FROM report"

RANKING_REPORT_LINES = (
    _KINDED
    + """
SELECT CASE WHEN kind = 'author' THEN 'ranks_faculty' ELSE 'ranks_venues' END AS folder,
       position, node, rank, node || chr(9) || CAST(rank AS VARCHAR) AS line
FROM report"""
)

SAVED_RANK_LINES = (
    "WITH RECURSIVE " + _SAVED + "\nSELECT node, node || chr(9) || CAST(rank AS VARCHAR) AS line FROM saved"
)

SAVED_RANKING_FILE = (
    "WITH RECURSIVE "
    + _SAVED
    + """
SELECT row_number() OVER (ORDER BY rank DESC, node) AS position, node || chr(9) || CAST(rank AS VARCHAR) AS line
FROM saved"""
)


# Counts and checks ------------------------------------------------------------------------

_KEYED = r"""
keyed AS (
  SELECT p.record_id, p.xml, v.venue,
         CASE WHEN regexp_matches(split_part(p.xml, '>', 1), '\skey="([^"]*)"')
              THEN regexp_extract(split_part(p.xml, '>', 1), '\skey="([^"]*)"', 1) END AS rec_key
  FROM publications p JOIN venues v USING (record_id)
),
resolved_k AS (
  SELECT r.record_id, r.name_pos, r.name, r.canonical, k.rec_key, k.venue
  FROM resolved r JOIN keyed k USING (record_id)
)"""

_KEYED_ALL = _with(_PUBLICATIONS, _AUTHORS, _VENUES, _ALIASES, _MENTIONS, _RESOLVED, _KEYED)

AUTHOR_PUBLICATION_COUNTS = (
    _KEYED_ALL
    + """
, counts AS (
  SELECT canonical AS author, count(DISTINCT rec_key) AS records,
         count(DISTINCT CASE WHEN venue IS NOT NULL THEN rec_key END) AS with_venue,
         count(DISTINCT venue) AS venues
  FROM resolved_k GROUP BY canonical
),
co AS (
  SELECT a.canonical AS author, count(DISTINCT b.canonical) AS coauthors
  FROM resolved_k a JOIN resolved_k b ON a.record_id = b.record_id AND a.canonical <> b.canonical
  GROUP BY a.canonical
)
SELECT c.author, c.records, c.with_venue, c.venues, coalesce(co.coauthors, 0) AS coauthors
FROM counts c LEFT JOIN co USING (author)"""
)

VENUE_AUTHOR_COUNTS = (
    _KEYED_ALL
    + """
, per_venue AS (SELECT venue, count(DISTINCT rec_key) AS records FROM keyed WHERE venue IS NOT NULL GROUP BY venue),
people AS (SELECT venue, count(DISTINCT canonical) AS n FROM resolved_k WHERE venue IS NOT NULL GROUP BY venue)
SELECT p.venue, p.records, coalesce(people.n, 0) AS roster_authors FROM per_venue p LEFT JOIN people USING (venue)"""
)

AUTHOR_TOP_VENUES = (
    _KEYED_ALL
    + """
, pairs AS (
  SELECT canonical AS author, venue, count(DISTINCT rec_key) AS records
  FROM resolved_k WHERE venue IS NOT NULL GROUP BY canonical, venue
),
ordered AS (
  SELECT author, row_number() OVER (PARTITION BY author ORDER BY records DESC, venue) AS position, venue, records
  FROM pairs
)
SELECT author, position::INTEGER AS position, venue, records FROM ordered WHERE position <= 3"""
)

ALIAS_USAGE = (
    _with(_PUBLICATIONS, _AUTHORS, _ALIASES, _MENTIONS)
    + """
, counts AS (SELECT name, count(*) AS mentions FROM mentions GROUP BY name)
SELECT a.alias, a.canonical, coalesce(c.mentions, 0) AS mentions FROM aliases a LEFT JOIN counts c ON a.alias = c.name"""
)

UNRESOLVED_NAME_COUNTS = (
    _KEYED_ALL
    + """
, m AS (SELECT m.name, k.rec_key FROM mentions m JOIN keyed k USING (record_id))
SELECT name, count(*) AS mentions, count(DISTINCT rec_key) AS records
FROM m WHERE name NOT IN (SELECT alias FROM aliases) GROUP BY name"""
)

ROSTER_NEAR_MISSES = (
    _with(_PUBLICATIONS, _AUTHORS, _ALIASES, _MENTIONS)
    + r"""
, counts AS (SELECT name, count(*) AS mentions FROM mentions GROUP BY name),
unmatched AS (SELECT * FROM counts WHERE name NOT IN (SELECT alias FROM aliases)),
forms AS (
  SELECT trim(regexp_replace(replace(lower(alias), '.', ''), '\s+', ' ', 'g')) AS form, min(alias) AS alias
  FROM aliases GROUP BY 1
)
SELECT u.name, f.alias, u.mentions
FROM unmatched u JOIN forms f ON trim(regexp_replace(replace(lower(u.name), '.', ''), '\s+', ' ', 'g')) = f.form"""
)

_RECORD_KEY = r"""CASE WHEN regexp_matches(split_part(xml, '>', 1), '\skey="([^"]*)"')
              THEN regexp_extract(split_part(xml, '>', 1), '\skey="([^"]*)"', 1) END"""

RECORD_TYPE_COUNTS = f"""
SELECT record_type, count(*) AS rows, count(DISTINCT {_RECORD_KEY}) AS keys
FROM pub_records GROUP BY record_type"""

DUPLICATE_RECORD_KEYS = f"""
WITH k AS (
  SELECT {_RECORD_KEY} AS rec_key, xml,
         try_strptime(regexp_extract(split_part(xml, '>', 1), '\\smdate="([^"]*)"', 1), '%Y-%m-%d')::DATE AS mdate
  FROM pub_records
)
SELECT rec_key, count(*) AS rows, count(DISTINCT xml) AS versions, min(mdate) AS first_mdate, max(mdate) AS last_mdate
FROM k WHERE rec_key IS NOT NULL GROUP BY rec_key HAVING count(*) >= 2"""

LATE_LOADED_RECORDS = r"""
WITH t AS (
  SELECT record_id, path, loaded_at,
         (year(loaded_at AT TIME ZONE 'UTC') * 12 + month(loaded_at AT TIME ZONE 'UTC'))
         - (regexp_extract(path, 'dumps/(\d{4})-(\d{2})', 1)::INTEGER * 12
            + regexp_extract(path, 'dumps/(\d{4})-(\d{2})', 2)::INTEGER) AS months_late
  FROM pub_records
  WHERE loaded_at IS NOT NULL AND regexp_matches(path, 'dumps/(\d{4})-(\d{2})')
)
SELECT record_id, path, loaded_at, months_late::INTEGER AS months_late FROM t WHERE months_late >= 1"""

CITATION_COUNTS = (
    _with(_PUBLICATIONS)
    + f"""
, cites AS (
  SELECT {_RECORD_KEY} AS rec_key,
         unnest(list_filter(regexp_extract_all(xml, '<cite>(.*?)</cite>', 1), lambda c: c <> '...')) AS cited_key
  FROM publications
),
known_keys AS (SELECT DISTINCT {_RECORD_KEY} AS k FROM pub_records)
SELECT cited_key, count(DISTINCT rec_key) AS citing, cited_key IN (SELECT k FROM known_keys WHERE k IS NOT NULL) AS known
FROM cites GROUP BY cited_key"""
)

COAUTHOR_PAIR_WEIGHTS = (
    _KEYED_ALL
    + """
SELECT a.canonical AS author_a, b.canonical AS author_b, count(DISTINCT a.rec_key) AS papers
FROM resolved_k a JOIN resolved_k b ON a.record_id = b.record_id AND a.canonical < b.canonical
GROUP BY a.canonical, b.canonical"""
)

AUTHOR_RANKS_WITH_COUNTS = (
    "WITH RECURSIVE "
    + _GRAPH
    + ","
    + _ranks_after(100)
    + ","
    + _KEYED
    + """
, counts AS (SELECT canonical AS node, count(DISTINCT rec_key) AS records FROM resolved_k GROUP BY canonical),
co AS (SELECT src AS node, count(*) AS coauthors FROM coauthor GROUP BY src),
ranked_authors AS (SELECT node, rank FROM ranks WHERE node IN (SELECT alias FROM aliases))
SELECT a.node, a.rank, coalesce(c.records, 0) AS records, coalesce(co.coauthors, 0) AS coauthors,
       row_number() OVER (ORDER BY round(a.rank, 9) DESC, a.node) AS position
FROM ranked_authors a LEFT JOIN counts c USING (node) LEFT JOIN co USING (node)"""
)


# Current records and streams ---------------------------------------------------------

LATEST_RECORDS = f"""
WITH k AS (
  SELECT record_id, {_RECORD_KEY} AS rec_key,
         try_strptime(regexp_extract(split_part(xml, '>', 1), '\\smdate="([^"]*)"', 1), '%Y-%m-%d')::DATE AS mdate,
         loaded_at, record_type, xml
  FROM pub_records
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY rec_key ORDER BY mdate DESC NULLS LAST, loaded_at DESC NULLS LAST, record_id DESC) AS rn
  FROM k WHERE rec_key IS NOT NULL
)
SELECT record_id, rec_key, mdate, record_type, xml FROM ranked WHERE rn = 1"""

VENUE_RECORD_COUNTS = (
    _with(_PUBLICATIONS, _VENUES) + "\nSELECT venue, count(*) AS records FROM venues WHERE venue IS NOT NULL GROUP BY venue"
)

DAILY_LOAD_COUNTS = """
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date, record_type, count(*) AS rows
FROM pub_records WHERE loaded_at IS NOT NULL GROUP BY 1, 2"""


# Clusters -------------------------------------------------------------------------------

COAUTHOR_COMPONENTS = (
    "WITH RECURSIVE "
    + _GRAPH
    + """
, vertices AS (SELECT DISTINCT src AS node FROM edges),
reach(a, b) AS (
  SELECT node, node FROM vertices
  UNION
  SELECT r.a, c.dst FROM reach r JOIN coauthor c ON r.b = c.src
)
SELECT a AS author, min(b) AS component FROM reach GROUP BY a"""
)


_MEMBERS = """
members AS (SELECT DISTINCT record_id, unnest(authors) AS name FROM authors)"""

COLLABORATION_DISTANCES = (
    "WITH RECURSIVE "
    + ",".join([_PUBLICATIONS, _AUTHORS, _MEMBERS, _ALIASES])
    + """,
steps(name, distance) USING KEY (name) AS (
  SELECT DISTINCT name, 0 FROM members WHERE name IN (SELECT alias FROM aliases)
  UNION
  SELECT b.name, min(s.distance + 1)
  FROM steps s JOIN members a ON a.name = s.name JOIN members b ON b.record_id = a.record_id
  WHERE b.name NOT IN (SELECT name FROM recurring.steps)
  GROUP BY b.name
)
SELECT m.name, s.distance FROM (SELECT DISTINCT name FROM members) m LEFT JOIN steps s ON s.name = m.name"""
)

SIMILAR_VENUES = (
    "WITH "
    + ",".join([_PUBLICATIONS, _AUTHORS, _VENUES, _MEMBERS])
    + """,
named AS (SELECT DISTINCT venue, name FROM venues JOIN members USING (record_id) WHERE venue IS NOT NULL),
sizes AS (SELECT venue, count(*) AS size FROM named GROUP BY venue),
pairs AS (
  SELECT a.venue, b.venue AS similar_venue, count(*) AS shared
  FROM named a JOIN named b ON a.name = b.name AND a.venue <> b.venue GROUP BY ALL
),
scored AS (
  SELECT p.*, p.shared / (s.size + t.size - p.shared) AS similarity
  FROM pairs p JOIN sizes s ON s.venue = p.venue JOIN sizes t ON t.venue = p.similar_venue
)
SELECT venue, row_number() OVER (PARTITION BY venue ORDER BY similarity DESC, shared DESC, similar_venue) AS position,
       similar_venue, shared, similarity
FROM scored QUALIFY position <= 10"""
)

COAUTHOR_TRIANGLES = (
    "WITH "
    + ",".join([_PUBLICATIONS, _AUTHORS, _MEMBERS])
    + """,
beside AS (SELECT DISTINCT a.name, b.name AS other FROM members a JOIN members b USING (record_id) WHERE a.name <> b.name),
degrees AS (SELECT m.name, count(b.other) AS coauthors FROM (SELECT DISTINCT name FROM members) m LEFT JOIN beside b USING (name) GROUP BY ALL),
closed AS (
  SELECT a.name, count(*) AS triangles
  FROM beside a JOIN beside b ON b.name = a.name AND a.other < b.other JOIN beside c ON c.name = a.other AND c.other = b.other
  GROUP BY a.name
)
SELECT name, coauthors, coalesce(triangles, 0) AS triangles,
       CASE WHEN coauthors >= 2 THEN coalesce(triangles, 0) / (coauthors * (coauthors - 1) / 2) END AS clustering
FROM degrees LEFT JOIN closed USING (name)"""
)


_KEY = "nullif(regexp_extract(split_part(xml, '>', 1), '\\skey=\"([^\"]*)\"', 1), '')"

_CITATION_GRAPH = (
    _PUBLICATIONS
    + f""",
keyed AS (SELECT {_KEY} AS rec_key, regexp_extract_all(xml, '<cite>(.*?)</cite>', 1) AS cites FROM publications),
nodes AS (SELECT DISTINCT rec_key FROM keyed WHERE rec_key IS NOT NULL),
links AS (
  SELECT DISTINCT rec_key AS src, dst FROM (SELECT rec_key, unnest(cites) AS dst FROM keyed)
  WHERE rec_key <> dst AND dst IN (SELECT rec_key FROM nodes)
)"""
)

PUBLICATION_RANKS = (
    "WITH RECURSIVE "
    + _CITATION_GRAPH
    + """,
shares AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS degree FROM links),
ranks(round, rec_key, rank) AS (
  SELECT 0, rec_key, 1.0::DOUBLE FROM nodes
  UNION ALL
  SELECT r.round + 1, r.rec_key, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(given.total, 0)
  FROM ranks r LEFT JOIN (
    SELECT s.dst, sum(q.rank / s.degree) AS total FROM ranks q JOIN shares s ON s.src = q.rec_key GROUP BY s.dst
  ) given ON given.dst = r.rec_key
  WHERE r.round < 100
)
SELECT rec_key, rank FROM ranks WHERE round = 100"""
)

CITATION_CYCLES = (
    "WITH RECURSIVE "
    + _CITATION_GRAPH
    + """,
reach(a, b) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.a, l.dst FROM reach r JOIN links l ON l.src = r.b
),
grouped AS (
  SELECT n.rec_key, least(n.rec_key, min(r.b)) AS cycle_group
  FROM nodes n LEFT JOIN (SELECT x.a, x.b FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a) r ON r.a = n.rec_key
  GROUP BY n.rec_key
)
SELECT rec_key, cycle_group, count(*) OVER (PARTITION BY cycle_group) AS size FROM grouped"""
)

CITED_VERSIONS = (
    "WITH "
    + _PUBLICATIONS
    + f""",
versions AS (
  SELECT record_id, {_KEY} AS rec_key, loaded_at,
         try_cast(nullif(regexp_extract(split_part(xml, '>', 1), '\\smdate="([^"]*)"', 1), '') AS DATE) AS mdate
  FROM pub_records
),
cites AS (
  SELECT DISTINCT p.record_id, r.loaded_at, unnest(regexp_extract_all(p.xml, '<cite>(.*?)</cite>', 1)) AS cited_key
  FROM publications p JOIN (SELECT DISTINCT record_id, loaded_at FROM pub_records) r USING (record_id)
  WHERE r.loaded_at IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY rec_key ORDER BY mdate DESC NULLS LAST, loaded_at DESC NULLS LAST, record_id DESC) AS place
  FROM versions WHERE rec_key IS NOT NULL
),
found AS (
  SELECT c.record_id, c.cited_key, min(o.place) AS place
  FROM cites c LEFT JOIN ordered o ON o.rec_key = c.cited_key AND (o.loaded_at IS NULL OR o.loaded_at <= c.loaded_at)
  WHERE c.cited_key <> '...' GROUP BY ALL
)
SELECT DISTINCT f.record_id, f.cited_key, o.record_id AS cited_record_id, o.mdate AS cited_mdate, w.record_id <> o.record_id AS replaced
FROM found f LEFT JOIN ordered o ON o.rec_key = f.cited_key AND o.place = f.place
LEFT JOIN ordered w ON w.rec_key = f.cited_key AND w.place = 1"""
)


# Which statement states which catalog job.
BY_QUERY = {
    "select_record_types": PUBLICATION_RECORD_TYPES,
    "extract_authors": RECORD_AUTHORS,
    "extract_venue": RECORD_VENUES,
    "extract_citations": RECORD_CITATIONS,
    "load_alias_table": ALIAS_TABLE,
    "roster_conflicts": ROSTER_CONFLICTS,
    "roster_canonicals_not_keys": CANONICALS_NOT_ALIASES,
    "resolve_aliases": RESOLVED_NAMES,
    "filter_rostered_records": ROSTERED_RECORDS,
    "filter_missing_venue": CONTRIBUTING_RECORDS,
    "coauthor_edges": COAUTHOR_EDGES,
    "venue_edges": VENUE_EDGES,
    "record_adjacency": RECORD_ADJACENCY,
    "build_graph": GRAPH_EDGES,
    "merge_adjacency": ADJACENCY_SETS,
    "out_degree": OUT_DEGREES,
    "graph_degree_summary": DEGREE_DISTRIBUTION,
    "init_ranks": INITIAL_RANKS,
    "join_ranks": SAVED_RANK_LINKS,
    "rank_contributions": SAVED_RANK_SHARES,
    "damped_rank_sum": ONE_ROUND_FROM_SAVED,
    "pagerank": FINAL_RANKS,
    "resume_pagerank": RESUMED_RANKS,
    "node_survival_by_round": SURVIVAL_BY_ROUND,
    "vanished_nodes": VANISHED_NODES,
    "author_ranks": AUTHOR_RANKS,
    "venue_ranks": VENUE_RANKS,
    "sort_ranks": RANK_POSITIONS,
    "top_ranks": TOP_VENUES,
    "rank_records": RANKING_REPORT,
    "write_rank_report": RANKING_REPORT_LINES,
    "format_rank_lines": SAVED_RANK_LINES,
    "write_ranked_tsv": SAVED_RANKING_FILE,
    "author_publication_counts": AUTHOR_PUBLICATION_COUNTS,
    "venue_author_counts": VENUE_AUTHOR_COUNTS,
    "author_top_venues": AUTHOR_TOP_VENUES,
    "alias_usage": ALIAS_USAGE,
    "unresolved_name_counts": UNRESOLVED_NAME_COUNTS,
    "roster_near_misses": ROSTER_NEAR_MISSES,
    "record_type_counts": RECORD_TYPE_COUNTS,
    "duplicate_record_keys": DUPLICATE_RECORD_KEYS,
    "late_loaded_records": LATE_LOADED_RECORDS,
    "citation_counts": CITATION_COUNTS,
    "coauthor_pair_weights": COAUTHOR_PAIR_WEIGHTS,
    "author_ranks_with_counts": AUTHOR_RANKS_WITH_COUNTS,
    "latest_records_by_key": LATEST_RECORDS,
    "stream_venue_record_counts": VENUE_RECORD_COUNTS,
    "stream_daily_load_counts": DAILY_LOAD_COUNTS,
    "stream_latest_records_by_key": LATEST_RECORDS,
    "stream_graph_edges": GRAPH_EDGES,
    "stream_rank_refresh": RANKING_REPORT,
    "coauthor_components": COAUTHOR_COMPONENTS,
    "collaboration_distance": COLLABORATION_DISTANCES,
    "similar_venues": SIMILAR_VENUES,
    "coauthor_triangles": COAUTHOR_TRIANGLES,
    "rank_publications_by_citation": PUBLICATION_RANKS,
    "citation_cycles": CITATION_CYCLES,
    "cited_version_as_of": CITED_VERSIONS,
}
