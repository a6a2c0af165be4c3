"""Reference SQL (DuckDB dialect) for the graph analyses that recursion can state."""

from __future__ import annotations

ZONE_HOP_DISTANCE_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT PULocationID AS src, DOLocationID AS dst FROM ridehail_trips WHERE PULocationID <> DOLocationID),
bfs(node, hops) AS (
  SELECT CAST(137 AS BIGINT), 0
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN edges e ON e.src = b.node
  WHERE b.hops < (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)))
SELECT node AS location_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node"""

STRONG_ROUTE_COMPONENTS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT least(PULocationID, DOLocationID) AS a, greatest(PULocationID, DOLocationID) AS b, count(*) AS w
  FROM ridehail_trips WHERE PULocationID <> DOLocationID GROUP BY ALL),
strong AS (SELECT a, b FROM pairs WHERE w >= 0.01 * (SELECT max(w) FROM pairs)),
links AS (SELECT a, b FROM strong UNION SELECT b, a FROM strong),
reach(node, other) AS (
  SELECT a, a FROM links
  UNION
  SELECT r.node, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT node AS location_id, min(other) AS component_id FROM reach GROUP BY node"""
