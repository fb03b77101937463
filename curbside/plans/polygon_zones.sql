-- Containing boundary zone of every distinct cleaned point, per layer:
-- even-odd crossing count over every ring, holes excluded, smallest zone_id.
zone_rings AS (
  SELECT boundary_id, layer, zone_id, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring
  FROM boundary_zones
),
zone_edges AS (
  SELECT boundary_id, layer, zone_id, ring_no, ring[i] AS a, ring[(i % len(ring)) + 1] AS b
  FROM (SELECT *, generate_subscripts(ring, 1) AS i FROM zone_rings)
),
zone_boxes AS (
  SELECT boundary_id, min(a.x) AS minx, max(a.x) AS maxx, min(a.y) AS miny, max(a.y) AS maxy
  FROM zone_edges WHERE ring_no = 1 GROUP BY boundary_id
),
cleaned_points AS (
  SELECT DISTINCT longitude AS px, latitude AS py
  FROM clean_unfilled WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
ring_crossings AS (
  SELECT p.px, p.py, e.boundary_id, e.layer, e.zone_id, e.ring_no,
    sum(CASE WHEN (e.a.y > p.py) != (e.b.y > p.py)
              AND p.px < (e.b.x - e.a.x) * (p.py - e.a.y) / (e.b.y - e.a.y) + e.a.x
         THEN 1 ELSE 0 END) % 2 = 1 AS inside
  FROM cleaned_points p
  JOIN zone_boxes bx ON p.px BETWEEN bx.minx AND bx.maxx AND p.py BETWEEN bx.miny AND bx.maxy
  JOIN zone_edges e ON e.boundary_id = bx.boundary_id
  GROUP BY p.px, p.py, e.boundary_id, e.layer, e.zone_id, e.ring_no
),
point_zones AS (
  SELECT px, py, layer, min(zone_id) AS zone_id
  FROM (
    SELECT px, py, boundary_id, layer, zone_id
    FROM ring_crossings
    GROUP BY px, py, boundary_id, layer, zone_id
    HAVING bool_or(inside AND ring_no = 1) AND NOT bool_or(inside AND ring_no > 1)
  )
  GROUP BY px, py, layer
),
-- Cleaned requests with the polygon-imputed ZIP (existing ZIPs stay).
enriched_requests AS (
  SELECT k.*, k.zip_code AS zip_before,
    coalesce(k.zip_code, pz.zone_id) AS zip,
    CASE WHEN k.zip_code IS NOT NULL THEN 'given'
         WHEN pz.zone_id IS NOT NULL THEN 'imputed' ELSE 'missing' END AS zip_source
  FROM keyed_requests k
  LEFT JOIN point_zones pz
    ON k.zip_code IS NULL AND pz.layer = 'zip' AND pz.px = k.longitude AND pz.py = k.latitude
)
