"""Plain SQL statements of what the jobs compute, for checking them on small data.

Each constant is one DuckDB statement over the raw tables registered as views
under their own names. They are written directly from the definitions of the
results, with brute-force steps (every facility tested against every edge of
its state, full-row DISTINCT for repeats), so they share no code path with the
Spark jobs. The test suite runs both on small tables and compares the rows.
"""

from __future__ import annotations

# Year of month/day/year text naming a real day in 1678-2261, else NULL.
MDY_YEAR = ("(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            "AND year(try_strptime({c}, '%m/%d/%Y')) BETWEEN 1678 AND 2261 "
            "THEN year(try_strptime({c}, '%m/%d/%Y')) END)")

QUARTERS = "(length({h}) - length(replace(replace({h}, 'S', ''), 'V', '')))"

PLACEMENT = """
WITH fac AS (
  SELECT * FROM facility_registry WHERE fac_active_flag = 'Y' AND wkb_geometry IS NOT NULL
), at_large AS (
  SELECT state FROM district_shapes GROUP BY state HAVING bool_and(cd118fp = '00')
), shape_rings AS (
  SELECT state, cd118fp, unnest(poly) AS ring
  FROM (SELECT state, cd118fp, unnest(coordinates) AS poly FROM district_shapes
        WHERE regexp_full_match(cd118fp, '[0-9]+') AND state NOT IN (SELECT state FROM at_large))
), shape_edges AS (
  SELECT state, cd118fp, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
  FROM shape_rings, range(1, len(ring)) AS t(i)
), hits AS (
  SELECT f.registry_id, e.state, e.cd118fp,
         max(CASE WHEN f.fac_long BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND f.fac_lat BETWEEN least(y1, y2) AND greatest(y1, y2)
                   AND (x2 - x1) * (f.fac_lat - y1) - (y2 - y1) * (f.fac_long - x1) = 0
                  THEN 1 ELSE 0 END) AS on_edge,
         sum(CASE WHEN (y1 > f.fac_lat) <> (y2 > f.fac_lat)
                   AND f.fac_long < x1 + (f.fac_lat - y1) * (x2 - x1) / (y2 - y1)
                  THEN 1 ELSE 0 END) AS crossings
  FROM fac f JOIN shape_edges e ON e.state = f.fac_state
  GROUP BY f.registry_id, e.state, e.cd118fp
), placed AS (
  SELECT registry_id, fac_state AS state, '00' AS district FROM fac
  WHERE fac_state IN (SELECT state FROM at_large)
  UNION ALL
  SELECT registry_id, state, printf('%02d', CAST(cd118fp AS INTEGER)) FROM hits
  WHERE on_edge = 1 OR crossings % 2 = 1
), programs AS (
  SELECT registry_id, 'CAA' AS program, coalesce(air_flag = 'Y', false) AS enrolled,
         caa_3yr_compl_qtrs_history AS history, caa_formal_action_count AS actions,
         fac_name, dfr_url, fac_lat, fac_long FROM fac
  UNION ALL
  SELECT registry_id, 'CWA', coalesce(npdes_flag = 'Y', false), cwa_13qtrs_compl_history,
         cwa_formal_action_count, fac_name, dfr_url, fac_lat, fac_long FROM fac
  UNION ALL
  SELECT registry_id, 'RCRA', coalesce(rcra_flag = 'Y', false), rcra_3yr_compl_qtrs_history,
         rcra_formal_action_count, fac_name, dfr_url, fac_lat, fac_long FROM fac
  UNION ALL
  SELECT registry_id, 'GHG', coalesce(ghg_flag = 'Y', false), NULL, NULL,
         fac_name, dfr_url, fac_lat, fac_long FROM fac
), members AS (
  SELECT p.state, p.district, g.*, """ + QUARTERS.format(h="g.history") + """ AS quarters
  FROM placed p JOIN programs g ON p.registry_id = g.registry_id
), districts AS (
  SELECT DISTINCT state, printf('%02d', CAST(cd118fp AS INTEGER)) AS district
  FROM district_shapes WHERE regexp_full_match(cd118fp, '[0-9]+')
), fac_counts AS (
  SELECT d.state, d.district, pr.program, count(m.registry_id) AS facilities
  FROM districts d CROSS JOIN (VALUES ('CAA'), ('CWA'), ('RCRA'), ('GHG')) pr(program)
  LEFT JOIN members m ON m.state = d.state AND m.district = d.district
       AND m.program = pr.program AND m.enrolled
  GROUP BY d.state, d.district, pr.program
), insp AS (
  SELECT registry_id, program, """ + MDY_YEAR.format(c="activity_date") + """ AS year
  FROM (SELECT DISTINCT * FROM inspection_records)
), viol AS (
  SELECT registry_id, program, """ + MDY_YEAR.format(c="violation_date") + """ AS year
  FROM (SELECT DISTINCT * FROM violation_records)
), effl AS (
  SELECT registry_id, 'CWA' AS program, CAST(substr(CAST(yearqtr AS VARCHAR), 1, 4) AS INTEGER) AS year,
         coalesce(nume90q, 0) + coalesce(numcvdt, 0) + coalesce(numsvcd, 0) + coalesce(numpsch, 0) AS n
  FROM (SELECT DISTINCT * FROM effluent_reports)
), pen AS (
  SELECT registry_id, program, """ + MDY_YEAR.format(c="settlement_date") + """ AS year,
         coalesce(fed_penalty_amt, 0)
         + CASE WHEN program = 'CWA' THEN coalesce(state_local_penalty_amt, 0) ELSE 0 END AS amount
  FROM (SELECT DISTINCT * FROM penalty_records)
), ghg AS (
  SELECT registry_id, reporting_year AS year, co2e_tonnes FROM (SELECT DISTINCT * FROM ghg_reports)
), d_insp AS (
  SELECT m.state, m.district, e.program, e.year, count(*) AS events
  FROM insp e JOIN members m ON m.registry_id = e.registry_id AND m.program = e.program AND m.enrolled
  WHERE e.year IS NOT NULL GROUP BY ALL
), d_viol AS (
  SELECT m.state, m.district, e.program, e.year, count(*) AS events
  FROM viol e JOIN members m ON m.registry_id = e.registry_id AND m.program = e.program AND m.enrolled
  WHERE e.year IS NOT NULL GROUP BY ALL
), d_effl AS (
  SELECT m.state, m.district, e.year, sum(e.n) AS events
  FROM effl e JOIN members m ON m.registry_id = e.registry_id AND m.program = 'CWA' AND m.enrolled
  GROUP BY ALL
), d_pen AS (
  SELECT m.state, m.district, e.program, e.year, count(*) AS cases,
         sum(CAST(e.amount AS DECIMAL(38, 3))) AS amount
  FROM pen e JOIN members m ON m.registry_id = e.registry_id AND m.program = e.program AND m.enrolled
  WHERE e.year IS NOT NULL GROUP BY ALL
), d_ghg AS (
  SELECT m.state, m.district, e.year, sum(CAST(coalesce(e.co2e_tonnes, 0) AS DECIMAL(38, 3))) AS amount
  FROM ghg e JOIN members m ON m.registry_id = e.registry_id AND m.program = 'GHG' AND m.enrolled
  GROUP BY ALL
)
"""

ACTIVE_FACILITIES_SQL = """
SELECT registry_id, fac_state AS state,
       list_sort(list_filter([CASE WHEN air_flag = 'Y' THEN 'CAA' END, CASE WHEN npdes_flag = 'Y' THEN 'CWA' END,
                              CASE WHEN ghg_flag = 'Y' THEN 'GHG' END, CASE WHEN rcra_flag = 'Y' THEN 'RCRA' END],
                             lambda x: x IS NOT NULL)) AS programs
FROM facility_registry WHERE fac_active_flag = 'Y' AND wkb_geometry IS NOT NULL
"""

FACILITY_PROGRAMS_SQL = """
SELECT registry_id, 'CAA' AS program, coalesce(air_flag = 'Y', false) AS enrolled,
       caa_3yr_compl_qtrs_history AS history, caa_formal_action_count AS formal_actions FROM facility_registry
UNION ALL SELECT registry_id, 'CWA', coalesce(npdes_flag = 'Y', false), cwa_13qtrs_compl_history,
       cwa_formal_action_count FROM facility_registry
UNION ALL SELECT registry_id, 'RCRA', coalesce(rcra_flag = 'Y', false), rcra_3yr_compl_qtrs_history,
       rcra_formal_action_count FROM facility_registry
UNION ALL SELECT registry_id, 'GHG', coalesce(ghg_flag = 'Y', false), NULL, CAST(NULL AS INTEGER)
       FROM facility_registry
"""

NONCOMPLIANT_QUARTERS_SQL = """
SELECT registry_id, program, CAST(""" + QUARTERS.format(h="history") + """ AS INTEGER) AS quarters,
       CAST(length(history) AS INTEGER) AS history_length
FROM (""" + FACILITY_PROGRAMS_SQL + """) WHERE enrolled AND program <> 'GHG'
"""

ASSIGN_DISTRICTS_SQL = PLACEMENT + """
SELECT registry_id, state, district FROM placed
UNION ALL
SELECT registry_id, fac_state, NULL FROM fac WHERE registry_id NOT IN (SELECT registry_id FROM placed)
"""

FACILITY_COUNTS_SQL = PLACEMENT + "SELECT state, district, program, facilities FROM fac_counts"

FACILITY_ROLLUP_SQL = PLACEMENT + """
SELECT 'district' AS level, state, district, program, facilities FROM fac_counts
UNION ALL SELECT 'state', state, NULL, program, sum(facilities) FROM fac_counts GROUP BY state, program
UNION ALL SELECT 'nation', NULL, NULL, program, sum(facilities) FROM fac_counts GROUP BY program
"""

RECURRING_VIOLATORS_SQL = PLACEMENT + """
, rv AS (
  SELECT d.state, d.district, pr.program,
         count(*) FILTER (WHERE m.quarters >= 3) AS violators,
         count(*) FILTER (WHERE m.enrolled) AS facilities
  FROM districts d CROSS JOIN (VALUES ('CAA'), ('CWA'), ('RCRA')) pr(program)
  LEFT JOIN members m ON m.state = d.state AND m.district = d.district AND m.program = pr.program
  GROUP BY ALL
)
SELECT state, district, program, CASE WHEN facilities = 0 THEN 0 ELSE violators END AS violators, facilities
FROM rv
"""

NONCOMPLIANCE_HISTOGRAM_SQL = PLACEMENT + """
SELECT state, district, program, CAST(coalesce(quarters, 0) AS INTEGER) AS quarters, count(*) AS facilities
FROM members WHERE enrolled AND program <> 'GHG' GROUP BY ALL
"""

TOP_VIOLATORS_SQL = PLACEMENT + """
SELECT state, district, program, CAST(rank AS INTEGER) AS rank, registry_id, fac_name AS name,
       CAST(coalesce(quarters, 0) AS INTEGER) AS quarters, CAST(coalesce(actions, 0) AS INTEGER) AS actions,
       dfr_url AS url, fac_lat AS lat, fac_long AS lon
FROM (SELECT *, row_number() OVER (PARTITION BY state, district, program
              ORDER BY quarters DESC NULLS LAST, actions DESC NULLS LAST, registry_id) AS rank
      FROM members WHERE enrolled AND program <> 'GHG')
WHERE rank <= 20
"""

YEARLY_INSPECTIONS_SQL = PLACEMENT + """
, bounds AS (SELECT state, district, program, min(year) lo, max(year) hi FROM d_insp GROUP BY ALL)
SELECT b.state, b.district, b.program, CAST(y.year AS INTEGER) AS year, coalesce(d.events, 0) AS events
FROM bounds b, LATERAL (SELECT unnest(range(b.lo, b.hi + 1)) AS year) y
LEFT JOIN d_insp d ON d.state = b.state AND d.district = b.district AND d.program = b.program AND d.year = y.year
WHERE y.year >= 2001
"""

YEARLY_VIOLATIONS_SQL = PLACEMENT + """
, bounds AS (SELECT state, district, program, min(year) lo, max(year) hi FROM d_viol
             WHERE program IN ('CAA', 'RCRA') GROUP BY ALL)
SELECT b.state, b.district, b.program, CAST(y.year AS INTEGER) AS year, coalesce(d.events, 0) AS events
FROM bounds b, LATERAL (SELECT unnest(range(b.lo, b.hi + 1)) AS year) y
LEFT JOIN d_viol d ON d.state = b.state AND d.district = b.district AND d.program = b.program AND d.year = y.year
WHERE y.year >= 2001
"""

YEARLY_EFFLUENT_VIOLATIONS_SQL = PLACEMENT + """
SELECT state, district, year, CAST(events AS BIGINT) AS violations FROM d_effl WHERE year BETWEEN 2001 AND 2024
"""

YEARLY_ENFORCEMENTS_SQL = PLACEMENT + """
, bounds AS (SELECT state, district, program, min(year) lo, max(year) hi FROM d_pen GROUP BY ALL)
SELECT b.state, b.district, b.program, CAST(y.year AS INTEGER) AS year, coalesce(d.cases, 0) AS cases,
       CAST(coalesce(d.amount, 0) AS DOUBLE) AS amount
FROM bounds b, LATERAL (SELECT unnest(range(b.lo, b.hi + 1)) AS year) y
LEFT JOIN d_pen d ON d.state = b.state AND d.district = b.district AND d.program = b.program AND d.year = y.year
WHERE y.year >= 2001
"""

YEARLY_EMISSIONS_SQL = PLACEMENT + """
, bounds AS (SELECT state, district, min(year) lo, max(year) hi FROM d_ghg GROUP BY ALL)
SELECT b.state, b.district, CAST(y.year AS INTEGER) AS year, CAST(coalesce(d.amount, 0) AS DOUBLE) AS amount
FROM bounds b, LATERAL (SELECT unnest(range(b.lo, b.hi + 1)) AS year) y
LEFT JOIN d_ghg d ON d.state = b.state AND d.district = b.district AND d.year = y.year
"""

RATE_PER_1000_SQL = PLACEMENT + """
, cells AS (
  SELECT f.state, f.district, f.program, t.event_type, f.facilities,
         CASE WHEN t.event_type = 'inspection' THEN i.events ELSE v.events END AS events
  FROM fac_counts f
  JOIN (VALUES ('inspection', 'CAA'), ('inspection', 'CWA'), ('inspection', 'RCRA'),
               ('violation', 'CAA'), ('violation', 'RCRA')) t(event_type, program) ON t.program = f.program
  LEFT JOIN d_insp i ON t.event_type = 'inspection' AND i.state = f.state AND i.district = f.district
       AND i.program = f.program AND i.year = 2024
  LEFT JOIN d_viol v ON t.event_type = 'violation' AND v.state = f.state AND v.district = f.district
       AND v.program = f.program AND v.year = 2024
)
SELECT 'district' AS level, state, district, program, event_type,
       CASE WHEN facilities > 0 THEN 1000.0 * coalesce(events, 0) / facilities END AS rate FROM cells
UNION ALL
SELECT 'state', state, NULL, program, event_type,
       CASE WHEN sum(facilities) > 0 THEN 1000.0 * sum(events) / sum(facilities) END FROM cells GROUP BY ALL
UNION ALL
SELECT 'nation', NULL, NULL, program, event_type,
       CASE WHEN sum(facilities) > 0 THEN 1000.0 * sum(events) / sum(facilities) END FROM cells GROUP BY ALL
"""

ENFORCEMENT_PER_FACILITY_SQL = PLACEMENT + """
, bounds AS (SELECT state, district, program, greatest(min(year), 2001) lo, max(year) hi FROM d_pen GROUP BY ALL)
, win AS (
  SELECT b.state, b.district, b.program, sum(coalesce(p.cases, 0)) AS cases,
         sum(coalesce(p.amount, 0)) AS amount
  FROM bounds b LEFT JOIN d_pen p ON p.state = b.state AND p.district = b.district AND p.program = b.program
       AND p.year BETWEEN 2022 AND 2024
  WHERE b.lo <= 2024 AND b.hi >= 2022 GROUP BY ALL
)
SELECT w.state, w.district, w.program, 2024 AS year,
       CASE WHEN f.facilities > 0 THEN w.cases / f.facilities ELSE 0 END AS cases_per_facility,
       CASE WHEN f.facilities > 0 THEN CAST(w.amount AS DOUBLE) / f.facilities ELSE 0 END AS amount_per_facility,
       coalesce(f.facilities, 0) AS facilities
FROM win w LEFT JOIN fac_counts f USING (state, district, program)
"""

WINDOW_TOTALS = PLACEMENT + """
, wt AS (
  SELECT f.state, f.district, f.program, f.facilities,
         coalesce((SELECT sum(events) FROM d_viol v WHERE v.state = f.state AND v.district = f.district
                   AND v.program = f.program AND v.year BETWEEN 2020 AND 2024), 0)
         + coalesce((SELECT sum(events) FROM d_effl e WHERE f.program = 'CWA' AND e.state = f.state
                   AND e.district = f.district AND e.year BETWEEN 2020 AND 2024), 0) AS violations,
         coalesce((SELECT sum(events) FROM d_insp i WHERE i.state = f.state AND i.district = f.district
                   AND i.program = f.program AND i.year BETWEEN 2020 AND 2024), 0) AS inspections,
         coalesce((SELECT sum(cases) FROM d_pen p WHERE p.state = f.state AND p.district = f.district
                   AND p.program = f.program AND p.year BETWEEN 2020 AND 2024), 0) AS cases
  FROM fac_counts f WHERE f.program IN ('CAA', 'CWA', 'RCRA')
)
"""

RANK_VALUE = ("CASE WHEN {d} > 0 THEN CAST({n} AS DOUBLE) / ({d}) "
              "WHEN {n} > 0 THEN CAST('inf' AS DOUBLE) END")

REGION_PERCENTILES_SQL = WINDOW_TOTALS + """
, metrics AS (
  SELECT state, district, program, 'viol_rate' AS metric,
         """ + RANK_VALUE.format(n="1000 * violations", d="facilities * 5") + """ AS value FROM wt
  UNION ALL SELECT state, district, program, 'viol_per_insp',
         """ + RANK_VALUE.format(n="violations", d="inspections") + """ FROM wt
  UNION ALL SELECT state, district, program, 'viol_per_enf',
         """ + RANK_VALUE.format(n="violations", d="cases") + """ FROM wt
), ranked AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN
            (rank() OVER (PARTITION BY program, metric ORDER BY value)
             + (count(*) OVER (PARTITION BY program, metric, value) - 1) / 2.0) END AS r,
         count(value) OVER (PARTITION BY program, metric) AS n
  FROM metrics
)
SELECT state, district, program, metric, value, r / n AS percentile FROM ranked
"""

STATE_RANKS_SQL = WINDOW_TOTALS + """
, st AS (
  SELECT state, program, sum(facilities) facilities, sum(violations) violations,
         sum(inspections) inspections, sum(cases) cases
  FROM wt WHERE state NOT IN ('AS', 'MX', 'GM', 'MB') GROUP BY ALL
), metrics AS (
  SELECT state, program, 'viol_rate' AS metric,
         """ + RANK_VALUE.format(n="1000 * violations", d="facilities * 5") + """ AS value FROM st
  UNION ALL SELECT state, program, 'viol_per_insp',
         """ + RANK_VALUE.format(n="violations", d="inspections") + """ FROM st
  UNION ALL SELECT state, program, 'viol_per_enf',
         """ + RANK_VALUE.format(n="violations", d="cases") + """ FROM st
)
SELECT state, program, metric, value,
       CASE WHEN value IS NOT NULL THEN
            rank() OVER (PARTITION BY program, metric ORDER BY value)
            + (count(*) OVER (PARTITION BY program, metric, value) - 1) / 2.0 END AS rank
FROM metrics
"""

FIVE_YEAR_RATES_SQL = WINDOW_TOTALS + """
, long AS (
  SELECT state, district, program, facilities, 'inspection' AS event_type, inspections AS events FROM wt
  UNION ALL SELECT state, district, program, facilities, 'violation', violations FROM wt
  UNION ALL SELECT state, district, program, facilities, 'enforcement', cases FROM wt
)
SELECT 'district' AS level, state, district, program, event_type,
       CASE WHEN facilities > 0 THEN 1000.0 * events / (facilities * 5) ELSE 0 END AS rate FROM long
UNION ALL
SELECT 'state', state, NULL, program, event_type,
       CASE WHEN sum(facilities) > 0 THEN 1000.0 * sum(events) / (sum(facilities) * 5) ELSE 0 END
FROM long WHERE state NOT IN ('AS', 'MX', 'GM', 'MB') GROUP BY ALL
"""

ASSIGN_COUNTIES_SQL = """
SELECT registry_id, fac_state AS state, fac_county AS county FROM facility_registry f
WHERE fac_active_flag = 'Y' AND wkb_geometry IS NOT NULL
  AND EXISTS (SELECT 1 FROM county_names c WHERE c.fac_state = f.fac_state AND c.county = f.fac_county)
"""

INFLATION_FACTORS_SQL = """
SELECT a.year, coalesce((SELECT product(1 + b.rate / 100) FROM inflation_rates b
                         WHERE b.year > a.year AND b.year <= 2024), 1.0) AS factor
FROM inflation_rates a WHERE a.year <= 2024
"""

FACILITIES_WITH_EVENTS_SQL = """
WITH ev AS (
  SELECT registry_id, program, source_id, 'inspection' AS event_type,
         """ + MDY_YEAR.format(c="activity_date") + """ AS year FROM inspection_records
  UNION ALL SELECT registry_id, program, source_id, 'violation',
         """ + MDY_YEAR.format(c="violation_date") + """ FROM violation_records
  UNION ALL SELECT registry_id, program, source_id, 'enforcement',
         """ + MDY_YEAR.format(c="settlement_date") + """ FROM penalty_records
)
SELECT f.fac_state AS state, e.program, e.event_type, e.year, count(DISTINCT e.source_id) AS facilities
FROM ev e JOIN facility_registry f ON f.registry_id = e.registry_id
WHERE e.year IS NOT NULL GROUP BY ALL
"""

VALID_DISTRICTS_SQL = """
SELECT DISTINCT t.state, t.district AS cd
FROM (SELECT terms[len(terms)] AS t FROM legislator_docs) WHERE t.type = 'rep'
"""

LOAD_SUBCOMMITTEES_SQL = """
SELECT thomas_id AS committee_id, s.thomas_id AS subcommittee_id, s.name
FROM (SELECT thomas_id, unnest(subcommittees) AS s FROM committee_docs)
"""

DISTRICT_BOUNDARIES_SQL = """
SELECT state, cd118fp AS district, CAST(p - 1 AS INTEGER) AS polygon, CAST(r - 1 AS INTEGER) AS ring,
       CAST(i - 1 AS INTEGER) AS edge, r > 1 AS is_hole,
       coordinates[p][r][i].x AS x1, coordinates[p][r][i].y AS y1,
       coordinates[p][r][i + 1].x AS x2, coordinates[p][r][i + 1].y AS y2
FROM district_shapes,
     range(1, len(coordinates) + 1) AS tp(p),
     range(1, len(coordinates[p]) + 1) AS tr(r),
     range(1, len(coordinates[p][r])) AS ti(i)
"""

FACILITY_QUALITY_REPORT_SQL = """
SELECT fac_state AS state, count(*) AS rows,
  count(*) FILTER (WHERE wkb_geometry IS NULL) AS no_point,
  count(*) FILTER (WHERE fac_lat IS NULL OR fac_long IS NULL) AS no_coords,
  count(*) FILTER (WHERE (fac_active_flag NOT IN ('Y', 'N')) OR (air_flag NOT IN ('Y', 'N'))
                   OR (npdes_flag NOT IN ('Y', 'N')) OR (rcra_flag NOT IN ('Y', 'N'))
                   OR (ghg_flag NOT IN ('Y', 'N'))) AS odd_flag,
  count(*) FILTER (WHERE fac_active_flag IS NULL OR air_flag IS NULL OR npdes_flag IS NULL
                   OR rcra_flag IS NULL OR ghg_flag IS NULL) AS null_flag,
  count(*) FILTER (WHERE (length(caa_3yr_compl_qtrs_history) <> 12
                          OR regexp_matches(caa_3yr_compl_qtrs_history, '[^_SVUW]'))
                      OR (length(rcra_3yr_compl_qtrs_history) <> 12
                          OR regexp_matches(rcra_3yr_compl_qtrs_history, '[^_SVUW]'))
                      OR (length(cwa_13qtrs_compl_history) <> 13
                          OR regexp_matches(cwa_13qtrs_compl_history, '[^_SVUW]'))) AS odd_history,
  count(*) FILTER (WHERE fac_county IS NULL) AS no_county
FROM facility_registry GROUP BY fac_state
"""


EVENTS_PER_FACILITY_SQL = PLACEMENT + """
, series AS (
  SELECT state, district, program, 'inspection' AS event_type, year, events FROM d_insp
  UNION ALL SELECT state, district, program, 'violation', year, events FROM d_viol
  WHERE program IN ('CAA', 'RCRA')
), bounds AS (
  SELECT state, district, program, event_type, min(year) lo, max(year) hi FROM series GROUP BY ALL
), filled AS (
  SELECT b.state, b.district, b.program, b.event_type, y.year, coalesce(s.events, 0) AS events
  FROM bounds b, LATERAL (SELECT unnest(range(b.lo, b.hi + 1)) AS year) y
  LEFT JOIN series s ON s.state = b.state AND s.district = b.district AND s.program = b.program
       AND s.event_type = b.event_type AND s.year = y.year
  WHERE y.year >= 2001
), per AS (
  SELECT state, district, program, event_type, sum(CASE WHEN year = 2024 THEN events ELSE 0 END) AS focus
  FROM filled GROUP BY ALL
  UNION ALL
  SELECT state, district, 'CWA', 'violation', events FROM d_effl WHERE year = 2024
)
SELECT p.state, p.district, p.program, p.event_type, 2024 AS year,
       CAST(p.focus AS DOUBLE) / f.facilities AS per_facility
FROM per p JOIN fac_counts f ON f.state = p.state AND f.district = p.district AND f.program = p.program
WHERE f.facilities > 0
"""

EVENT_SERIES_SQL = PLACEMENT + """
, ev AS (
  SELECT state, district, program, 'inspection' AS event_type, year, events, NULL AS amount FROM d_insp
  UNION ALL SELECT state, district, program, 'violation', year, events, NULL FROM d_viol
  UNION ALL SELECT state, district, program, 'enforcement', year, cases, amount FROM d_pen
), w AS (SELECT * FROM ev WHERE year BETWEEN 2001 AND 2024)
SELECT 'district' AS level, state, district, program, event_type, year, sum(events) AS events,
       CASE WHEN event_type = 'enforcement' THEN CAST(sum(amount) AS DOUBLE) END AS amount
FROM w GROUP BY state, district, program, event_type, year
UNION ALL SELECT 'district', state, district, 'All', event_type, year, sum(events),
       CASE WHEN event_type = 'enforcement' THEN CAST(sum(amount) AS DOUBLE) END
FROM w GROUP BY state, district, event_type, year
UNION ALL SELECT 'state', state, NULL, program, event_type, year, sum(events),
       CASE WHEN event_type = 'enforcement' THEN CAST(sum(amount) AS DOUBLE) END
FROM w GROUP BY state, program, event_type, year
UNION ALL SELECT 'state', state, NULL, 'All', event_type, year, sum(events),
       CASE WHEN event_type = 'enforcement' THEN CAST(sum(amount) AS DOUBLE) END
FROM w GROUP BY state, event_type, year
UNION ALL SELECT 'nation', NULL, NULL, program, event_type, year, sum(events),
       CASE WHEN event_type = 'enforcement' THEN CAST(sum(amount) AS DOUBLE) END
FROM w GROUP BY program, event_type, year
UNION ALL SELECT 'nation', NULL, NULL, 'All', event_type, year, sum(events),
       CASE WHEN event_type = 'enforcement' THEN CAST(sum(amount) AS DOUBLE) END
FROM w GROUP BY event_type, year
"""

LEVEL_COMPARISON_SQL = PLACEMENT + """
, cells AS (
  SELECT f.state, f.district, f.program, f.facilities, v.events
  FROM fac_counts f LEFT JOIN d_viol v ON v.state = f.state AND v.district = f.district
       AND v.program = f.program AND v.year = 2024
  WHERE f.program IN ('CAA', 'RCRA')
)
SELECT 'district' AS level, state, district, program,
       CAST(round_even(CASE WHEN facilities > 0 THEN 1000.0 * coalesce(events, 0) / facilities END, 0) AS BIGINT)
       AS rate FROM cells
UNION ALL SELECT 'state', state, NULL, program,
       CAST(round_even(CASE WHEN sum(facilities) > 0 THEN 1000.0 * sum(events) / sum(facilities) END, 0) AS BIGINT)
FROM cells GROUP BY state, program
UNION ALL SELECT 'nation', NULL, NULL, program,
       CAST(round_even(CASE WHEN sum(facilities) > 0 THEN 1000.0 * sum(events) / sum(facilities) END, 0) AS BIGINT)
FROM cells GROUP BY program
"""

RECURRING_SHARE_SQL = PLACEMENT + """
, rv AS (
  SELECT d.state, d.district, pr.program,
         count(*) FILTER (WHERE m.quarters >= 3) AS violators,
         count(*) FILTER (WHERE m.enrolled) AS facilities
  FROM districts d CROSS JOIN (VALUES ('CAA'), ('CWA'), ('RCRA')) pr(program)
  LEFT JOIN members m ON m.state = d.state AND m.district = d.district AND m.program = pr.program
  GROUP BY ALL
), lv AS (
  SELECT 'district' AS level, state, district, program, violators, facilities FROM rv
  UNION ALL SELECT 'state', state, NULL, program, sum(violators), sum(facilities) FROM rv GROUP BY state, program
  UNION ALL SELECT 'nation', NULL, NULL, program, sum(violators), sum(facilities) FROM rv GROUP BY program
)
SELECT level, state, district, program, CAST(violators AS BIGINT) AS violators,
       CAST(facilities AS BIGINT) AS facilities,
       CASE WHEN facilities > 0 THEN 100.0 * violators / facilities ELSE -1 END AS percent
FROM lv
"""

SHARE_OF_STATE_SQL = PLACEMENT + """
, rv AS (
  SELECT d.state, d.district, pr.program, count(*) FILTER (WHERE m.quarters >= 3) AS in_district
  FROM districts d CROSS JOIN (VALUES ('CAA'), ('CWA'), ('RCRA')) pr(program)
  LEFT JOIN members m ON m.state = d.state AND m.district = d.district AND m.program = pr.program
  GROUP BY ALL
), t AS (SELECT *, sum(in_district) OVER (PARTITION BY state, program) AS total FROM rv)
SELECT state, district, program, in_district, CAST(total - in_district AS BIGINT) AS elsewhere,
       CASE WHEN total > 0 THEN 100.0 * in_district / total END AS in_percent,
       CASE WHEN total > 0 THEN 100 - 100.0 * in_district / total END AS elsewhere_percent
FROM t
"""

WORST_FACILITIES_SQL = PLACEMENT + """
, top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state, district, program
                 ORDER BY quarters DESC NULLS LAST, actions DESC NULLS LAST, registry_id) AS rn
                 FROM members WHERE enrolled AND program <> 'GHG')
  WHERE rn <= 20 AND quarters > 0
), lv AS (
  SELECT 'district' AS level, state, district, program, registry_id, fac_name, quarters, actions FROM top
  UNION ALL SELECT 'state', state, NULL, program, registry_id, fac_name, quarters, actions FROM top
  UNION ALL SELECT 'nation', NULL, NULL, program, registry_id, fac_name, quarters, actions FROM top
)
SELECT level, state, district, program,
       row_number() OVER (PARTITION BY level, state, district, program
                          ORDER BY quarters DESC, actions DESC NULLS LAST, registry_id) AS position,
       registry_id, fac_name AS name, CAST(quarters AS INTEGER) AS quarters,
       CAST(coalesce(actions, 0) AS INTEGER) AS actions
FROM lv
"""

TOP_WITH_OVERFLOW_SQL = PLACEMENT + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state, district, program
            ORDER BY quarters DESC, actions DESC NULLS LAST, registry_id) AS position
  FROM members WHERE enrolled AND program <> 'GHG' AND quarters > 0
), tenth AS (SELECT state, district, program, quarters AS q10 FROM ranked WHERE position = 10)
SELECT r.state, r.district, r.program, CAST(r.position AS INTEGER) AS position, r.registry_id,
       substr(r.fac_name, 1, 30) AS short_name, CAST(r.quarters AS INTEGER) AS quarters,
       coalesce((SELECT count(*) FROM ranked x JOIN tenth t USING (state, district, program)
                 WHERE x.state = r.state AND x.district = r.district AND x.program = r.program
                   AND x.position > 10 AND x.quarters = t.q10), 0) AS more_ties
FROM ranked r WHERE r.position <= 10
"""

DISTRICT_GRADES_SQL = REGION_PERCENTILES_SQL.replace(
    "SELECT state, district, program, metric, value, r / n AS percentile FROM ranked",
    """, pct AS (SELECT state, district, program, metric, r / n AS percentile FROM ranked)
SELECT state, district, program, metric,
       coalesce(CAST(round_even(100 * percentile, 0) AS BIGINT), 0) AS score,
       percentile IS NOT NULL AS has_data,
       CASE WHEN coalesce(round_even(100 * percentile, 0), 0) >= 80 THEN 'F'
            WHEN coalesce(round_even(100 * percentile, 0), 0) >= 60 THEN 'D'
            WHEN coalesce(round_even(100 * percentile, 0), 0) >= 40 THEN 'C'
            WHEN coalesce(round_even(100 * percentile, 0), 0) >= 20 THEN 'B' ELSE 'A' END AS grade
FROM pct""")

COUNTY_FACILITY_COUNTS_SQL = """
WITH fac AS (
  SELECT * FROM facility_registry WHERE fac_active_flag = 'Y' AND wkb_geometry IS NOT NULL
), flags AS (
  SELECT fac_state, fac_county, 'CAA' AS program, air_flag = 'Y' AS e FROM fac
  UNION ALL SELECT fac_state, fac_county, 'CWA', npdes_flag = 'Y' FROM fac
  UNION ALL SELECT fac_state, fac_county, 'RCRA', rcra_flag = 'Y' FROM fac
  UNION ALL SELECT fac_state, fac_county, 'GHG', ghg_flag = 'Y' FROM fac
)
SELECT c.fac_state AS state, c.county, p.program,
       (SELECT count(*) FROM flags f WHERE f.fac_state = c.fac_state AND f.fac_county = c.county
          AND f.program = p.program AND f.e) AS facilities
FROM (SELECT DISTINCT fac_state, county FROM county_names) c
CROSS JOIN (VALUES ('CAA'), ('CWA'), ('RCRA'), ('GHG')) p(program)
"""

COUNTY_MISMATCHES_SQL = """
WITH bad AS (
  SELECT fac_state AS state, fac_county AS raw_county, count(*) AS facilities
  FROM facility_registry f
  WHERE fac_active_flag = 'Y' AND wkb_geometry IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM county_names c WHERE c.fac_state = f.fac_state AND c.county = f.fac_county)
  GROUP BY ALL
)
SELECT b.state, b.raw_county, b.facilities, c.county AS near_match
FROM bad b LEFT JOIN (SELECT DISTINCT fac_state, county FROM county_names) c
  ON c.fac_state = b.state AND c.county = CASE WHEN upper(trim(b.raw_county)) LIKE '% COUNTY'
       THEN left(upper(trim(b.raw_county)), length(upper(trim(b.raw_county))) - 7)
       ELSE upper(trim(b.raw_county)) END
"""

REGION_LIST_SQL = """
WITH at_large AS (SELECT state FROM district_shapes GROUP BY state HAVING bool_and(cd118fp = '00')),
rows AS (
  SELECT DISTINCT 'state' AS scheme, 'State' AS region_type, state, '' AS region
  FROM (SELECT state FROM district_shapes UNION ALL SELECT fac_state FROM county_names)
  UNION ALL
  SELECT DISTINCT 'district', 'Congressional District', state, printf('%02d', CAST(cd118fp AS INTEGER))
  FROM district_shapes WHERE regexp_full_match(cd118fp, '[0-9]+')
  UNION ALL
  SELECT DISTINCT 'county', 'County', fac_state, county FROM county_names
)
SELECT scheme, region_type, state, region, state IN (SELECT state FROM at_large) AS at_large FROM rows
"""

OBSERVED_DISTRICTS_SQL = """
SELECT fac_state AS state, fac_derived_cd113 AS recorded_cd, count(*) AS facilities
FROM facility_registry
WHERE fac_derived_cd113 IS NOT NULL
  AND fac_state IN (SELECT state FROM district_shapes GROUP BY state HAVING bool_and(cd118fp = '00'))
GROUP BY ALL
"""

ATTACH_REGISTRY_ID_SQL = """
WITH ids AS (SELECT DISTINCT source_id, program FROM penalty_records),
m AS (SELECT pgm_id, program, count(DISTINCT registry_id) AS n, min(registry_id) AS only_id
      FROM permit_links GROUP BY ALL)
SELECT i.source_id, i.program, coalesce(m.n, 0) AS matches,
       CASE WHEN m.n = 1 THEN m.only_id END AS mapped_registry_id,
       CASE WHEN m.n = 1 THEN 'ok' WHEN m.n IS NULL THEN 'missing' ELSE 'ambiguous' END AS status
FROM ids i LEFT JOIN m ON m.pgm_id = i.source_id AND m.program = i.program
"""

LATE_RECORDS_SQL = """
WITH ev AS (
  SELECT 'inspection_records' AS feed, activity_date AS d, loaded_at FROM (SELECT DISTINCT * FROM inspection_records)
  UNION ALL SELECT 'violation_records', violation_date, loaded_at FROM (SELECT DISTINCT * FROM violation_records)
  UNION ALL SELECT 'penalty_records', settlement_date, loaded_at FROM (SELECT DISTINCT * FROM penalty_records)
), dated AS (
  SELECT feed, """ + MDY_YEAR.format(c="d") + """ AS year,
         date_diff('day', CAST(try_strptime(d, '%m/%d/%Y') AS DATE), CAST(loaded_at AS DATE)) AS lag
  FROM ev
)
SELECT feed, year, count(*) AS rows, count(*) FILTER (WHERE lag > 365) AS late_rows,
       count(*) FILTER (WHERE lag > 365) / count(*) AS late_share, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM dated WHERE year IS NOT NULL GROUP BY ALL
"""

DUPLICATE_EVENT_ROWS_SQL = """
WITH sets AS (
  SELECT 'inspection_records' AS feed, CAST(loaded_at AS DATE) AS d, count(*) AS c FROM inspection_records
  GROUP BY activity_id, registry_id, program, source_id, activity_date, activity_type, lead_agency, loaded_at HAVING count(*) > 1
  UNION ALL
  SELECT 'violation_records' AS feed, CAST(loaded_at AS DATE) AS d, count(*) AS c FROM violation_records
  GROUP BY violation_id, registry_id, program, source_id, violation_date, violation_type, loaded_at HAVING count(*) > 1
  UNION ALL
  SELECT 'penalty_records' AS feed, CAST(loaded_at AS DATE) AS d, count(*) AS c FROM penalty_records
  GROUP BY case_number, registry_id, program, source_id, settlement_date, fed_penalty_amt, state_local_penalty_amt, loaded_at HAVING count(*) > 1
  UNION ALL
  SELECT 'effluent_reports' AS feed, CAST(loaded_at AS DATE) AS d, count(*) AS c FROM effluent_reports
  GROUP BY npdes_id, registry_id, yearqtr, nume90q, numcvdt, numsvcd, numpsch, loaded_at HAVING count(*) > 1
  UNION ALL
  SELECT 'ghg_reports' AS feed, CAST(loaded_at AS DATE) AS d, count(*) AS c FROM ghg_reports
  GROUP BY registry_id, reporting_year, co2e_tonnes, loaded_at HAVING count(*) > 1
)
SELECT feed, d AS load_date, CAST(sum(c - 1) AS BIGINT) AS extra_rows, count(*) AS distinct_sets
FROM sets GROUP BY feed, d
"""

EVENT_DATE_QUARANTINE_SQL = """
WITH reason_of AS (
  SELECT 'inspection_records' AS feed, CAST(activity_id AS VARCHAR) AS id, activity_date AS raw FROM
         (SELECT DISTINCT * FROM inspection_records)
  UNION ALL SELECT 'violation_records', CAST(violation_id AS VARCHAR), violation_date FROM
         (SELECT DISTINCT * FROM violation_records)
  UNION ALL SELECT 'penalty_records', case_number, settlement_date FROM (SELECT DISTINCT * FROM penalty_records)
), r AS (
  SELECT feed, id, raw AS raw_value,
         CASE WHEN raw IS NULL THEN 'missing'
              WHEN NOT regexp_full_match(raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'format'
              WHEN try_strptime(raw, '%m/%d/%Y') IS NULL THEN 'impossible'
              WHEN year(try_strptime(raw, '%m/%d/%Y')) NOT BETWEEN 1678 AND 2261 THEN 'range' END AS reason
  FROM reason_of
)
SELECT * FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT 'effluent_reports', npdes_id, CAST(yearqtr AS VARCHAR), 'quarter'
FROM (SELECT DISTINCT * FROM effluent_reports)
WHERE length(CAST(yearqtr AS VARCHAR)) = 5 AND right(CAST(yearqtr AS VARCHAR), 1) NOT IN ('1', '2', '3', '4')
"""

YEARLY_BY_ADMINISTRATION_SQL = """
WITH ev AS (
  SELECT 'inspection' AS event_type, """ + MDY_YEAR.format(c="activity_date") + """ AS year, registry_id
  FROM (SELECT DISTINCT * FROM inspection_records)
  UNION ALL SELECT 'violation', """ + MDY_YEAR.format(c="violation_date") + """, registry_id
  FROM (SELECT DISTINCT * FROM violation_records)
), p AS (
  SELECT event_type, year, CASE WHEN year <= 2008 THEN 'to 2008' WHEN year <= 2016 THEN '2009-2016'
         WHEN year <= 2020 THEN '2017-2020' ELSE 'from 2021' END AS period
  FROM ev WHERE year IS NOT NULL AND registry_id IN (SELECT registry_id FROM facility_registry)
)
SELECT event_type, period, count(*) AS events, count(DISTINCT year) AS years,
       count(*) / count(DISTINCT year) AS per_year
FROM p GROUP BY ALL
"""

REAL_PENALTIES_SQL = PLACEMENT + """
, f AS (
  SELECT a.year, coalesce((SELECT product(1 + b.rate / 100) FROM inflation_rates b
                           WHERE b.year > a.year AND b.year <= 2024), 1.0) AS factor
  FROM inflation_rates a WHERE a.year <= 2024
)
SELECT p.state, p.district, p.program, p.year, CAST(p.amount AS DOUBLE) AS nominal,
       CAST(p.amount AS DOUBLE) * f.factor AS real,
       round_even(CAST(p.amount AS DOUBLE) * f.factor / 1000, 2) AS real_thousands
FROM d_pen p LEFT JOIN f ON f.year = p.year WHERE p.year BETWEEN 2001 AND 2024
"""

LOAD_COMMITTEES_SQL = """
SELECT thomas_id AS committee_id, type AS committee_type, name, coalesce(url, '') AS url,
       coalesce(jurisdiction, '') AS jurisdiction, false AS include
FROM committee_docs
"""

LOAD_COMMITTEE_MEMBERS_SQL = """
WITH m AS (
  SELECT thomas_id AS committee_id, '' AS subcommittee_id, unnest(members) AS m FROM committee_docs
  UNION ALL
  SELECT committee_id, s.thomas_id, unnest(s.members)
  FROM (SELECT thomas_id AS committee_id, unnest(subcommittees) AS s FROM committee_docs)
)
SELECT committee_id, subcommittee_id, m.bioguide AS bioguide_id, m.name, m.rank,
       coalesce(strftime(CAST(m.start_date AS DATE), '%b ') || CAST(day(CAST(m.start_date AS DATE)) AS VARCHAR)
                || strftime(CAST(m.start_date AS DATE), ', %Y'), '') AS start
FROM m
"""

DISTRICT_EXTENT_SQL = """
WITH pts AS (
  SELECT state, cd118fp, unnest(flatten(flatten(coordinates))) AS p FROM district_shapes
), box AS (
  SELECT state, cd118fp, min(p.x) min_x, max(p.x) max_x, min(p.y) min_y, max(p.y) max_y FROM pts GROUP BY ALL
), rings AS (
  SELECT state, cd118fp, unnest(poly) AS ring FROM (SELECT state, cd118fp, unnest(coordinates) AS poly
                                                    FROM district_shapes)
), edges AS (
  SELECT state, cd118fp, ring[i].x x1, ring[i].y y1, ring[i + 1].x x2, ring[i + 1].y y2
  FROM rings, range(1, len(ring)) t(i)
), fac AS (
  SELECT * FROM facility_registry WHERE fac_active_flag = 'Y' AND wkb_geometry IS NOT NULL
       AND fac_lat IS NOT NULL AND fac_long IS NOT NULL
), hits AS (
  SELECT f.registry_id, f.fac_long, f.fac_lat, e.state, e.cd118fp,
         max(CASE WHEN f.fac_long BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND f.fac_lat BETWEEN least(y1, y2) AND greatest(y1, y2)
                   AND (x2 - x1) * (f.fac_lat - y1) - (y2 - y1) * (f.fac_long - x1) = 0 THEN 1 ELSE 0 END) on_edge,
         sum(CASE WHEN (y1 > f.fac_lat) <> (y2 > f.fac_lat)
                   AND f.fac_long < x1 + (f.fac_lat - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END) crossings
  FROM fac f JOIN edges e ON e.state = f.fac_state GROUP BY ALL
), inside AS (
  SELECT state, cd118fp, count(*) n, CAST(avg(CAST(fac_long AS DECIMAL(38, 9))) AS DOUBLE) lon,
         CAST(avg(CAST(fac_lat AS DECIMAL(38, 9))) AS DOUBLE) lat FROM hits
  WHERE on_edge = 1 OR crossings % 2 = 1 GROUP BY ALL
)
SELECT b.state, b.cd118fp AS district, min_x, max_x, min_y, max_y, coalesce(i.n, 0) AS facilities,
       i.lon AS mean_lon, i.lat AS mean_lat
FROM box b LEFT JOIN inside i USING (state, cd118fp)
"""

# Day of month/day/year text naming a real day in 1678-2261, else NULL.
MDY_DAY = ("(CASE WHEN " + MDY_YEAR + " IS NOT NULL THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END)")

VIOLATION_DAYS = """
WITH vd AS (
  SELECT registry_id, program, """ + MDY_DAY.format(c="violation_date") + """ AS day
  FROM (SELECT DISTINCT * FROM violation_records)
  UNION ALL
  SELECT registry_id, 'CWA', last_day(make_date(CAST(yearqtr // 10 AS BIGINT), CAST(3 * (yearqtr % 10) AS BIGINT), 1))
  FROM (SELECT DISTINCT * FROM effluent_reports
        WHERE yearqtr BETWEEN 10000 AND 99999 AND yearqtr % 10 BETWEEN 1 AND 4
          AND coalesce(nume90q, 0) + coalesce(numcvdt, 0) + coalesce(numsvcd, 0) + coalesce(numpsch, 0) > 0)
), case_days AS (
  SELECT registry_id, program, """ + MDY_DAY.format(c="settlement_date") + """ AS day,
         coalesce(fed_penalty_amt, 0) + CASE WHEN program = 'CWA' THEN coalesce(state_local_penalty_amt, 0)
                                             ELSE 0 END > 0 AS fined
  FROM (SELECT DISTINCT * FROM penalty_records)
)
"""

ENFORCEMENT_RESPONSE_SQL = VIOLATION_DAYS + """
, waits AS (
  SELECT f.fac_state AS state, v.program, year(v.day) AS year,
         (SELECT min(c.day) FROM case_days c WHERE c.registry_id = v.registry_id AND c.program = v.program
          AND c.day >= v.day) - v.day AS wait
  FROM vd v JOIN facility_registry f USING (registry_id) WHERE v.day IS NOT NULL
)
SELECT state, program, year, count(*) AS violations, count(wait) AS answered,
       count(*) FILTER (WHERE wait <= 365) AS within_year, quantile_cont(CAST(wait AS DOUBLE), 0.5) AS median_days
FROM waits GROUP BY ALL
"""

PENALTY_EFFECT_SQL = VIOLATION_DAYS + """
, around AS (
  SELECT c.program, year(c.day) AS year, c.fined,
         (SELECT count(*) FROM vd v WHERE v.registry_id = c.registry_id AND v.program = c.program
          AND c.day - v.day BETWEEN 1 AND 1095) AS before,
         (SELECT count(*) FROM vd v WHERE v.registry_id = c.registry_id AND v.program = c.program
          AND v.day - c.day BETWEEN 1 AND 1095) AS after
  FROM case_days c WHERE year(c.day) BETWEEN 2001 AND 2021
)
SELECT program, year, fined, count(*) AS cases, sum(before) AS violations_before, sum(after) AS violations_after,
       count(*) FILTER (WHERE after > 0) AS repeaters
FROM around GROUP BY ALL
"""

_SHARED_COLUMNS = ("air_flag", "fac_active_flag", "fac_county", "fac_lat", "fac_long", "fac_name", "fac_state",
                   "ghg_flag", "npdes_flag", "rcra_flag", "wkb_geometry")
REGISTRY_CHANGES_SQL = """
WITH c AS (
  SELECT registry_id, coalesce(t.fac_state, p.fac_state) AS state,
         CASE WHEN p.registry_id IS NULL THEN 'added' WHEN t.registry_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
         CASE WHEN p.registry_id IS NULL OR t.registry_id IS NULL THEN [] ELSE list_filter([
           """ + ", ".join(f"CASE WHEN t.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in _SHARED_COLUMNS) + """
         ], lambda x: x IS NOT NULL) END AS changed_columns
  FROM facility_registry t FULL JOIN facility_registry_previous p USING (registry_id)
)
SELECT * FROM c WHERE change <> 'changed' OR len(changed_columns) > 0
"""

FACILITY_HISTORY_SQL = """
WITH e AS (
  SELECT registry_id, 'CAA' AS program FROM facility_registry WHERE air_flag = 'Y'
  UNION ALL SELECT registry_id, 'CWA' FROM facility_registry WHERE npdes_flag = 'Y'
  UNION ALL SELECT registry_id, 'RCRA' FROM facility_registry WHERE rcra_flag = 'Y'
), i AS (
  SELECT registry_id, program, count(*) AS n, max(""" + MDY_DAY.format(c="activity_date") + """) AS last
  FROM (SELECT DISTINCT * FROM inspection_records) GROUP BY ALL
), v AS (
  SELECT registry_id, program, count(*) AS n FROM (SELECT DISTINCT * FROM violation_records)
  WHERE program <> 'CWA' GROUP BY ALL
  UNION ALL
  SELECT registry_id, 'CWA', sum(coalesce(nume90q, 0) + coalesce(numcvdt, 0) + coalesce(numsvcd, 0) + coalesce(numpsch, 0))
  FROM (SELECT DISTINCT * FROM effluent_reports) GROUP BY ALL
), c AS (
  SELECT registry_id, program, count(*) AS n, max(""" + MDY_DAY.format(c="settlement_date") + """) AS last,
         sum(CAST(coalesce(fed_penalty_amt, 0) + CASE WHEN program = 'CWA'
             THEN coalesce(state_local_penalty_amt, 0) ELSE 0 END AS DECIMAL(38, 2))) AS fines
  FROM (SELECT DISTINCT * FROM penalty_records) GROUP BY ALL
)
SELECT e.registry_id, e.program, coalesce(i.n, 0) AS inspections, i.last AS last_inspection,
       coalesce(v.n, 0) AS violations, coalesce(c.n, 0) AS cases, CAST(coalesce(c.fines, 0) AS DOUBLE) AS fines,
       c.last AS last_case
FROM e LEFT JOIN i USING (registry_id, program) LEFT JOIN v USING (registry_id, program)
LEFT JOIN c USING (registry_id, program)
"""

LINKED_FACILITIES_SQL = """
WITH RECURSIVE reach(registry_id, other) AS (
  SELECT DISTINCT registry_id, registry_id FROM permit_links
  UNION
  SELECT r.registry_id, b.registry_id FROM reach r
  JOIN permit_links a ON a.registry_id = r.other JOIN permit_links b ON b.pgm_id = a.pgm_id AND b.program = a.program
)
SELECT registry_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY registry_id
"""

BURDEN_MAP_SQL = PLACEMENT + """
, sites AS (
  SELECT *, CAST(floor(4 * fac_long) AS INTEGER) AS cell_x, CAST(floor(4 * fac_lat) AS INTEGER) AS cell_y,
         greatest(""" + ", ".join(f"coalesce({QUARTERS.format(h=h)}, 0)" for h in (
             "caa_3yr_compl_qtrs_history", "cwa_13qtrs_compl_history", "rcra_3yr_compl_qtrs_history")) + """) >= 3 AS repeats
  FROM fac WHERE fac_long IS NOT NULL AND fac_lat IS NOT NULL
), ev AS (
  SELECT registry_id, program, year, 1 AS violations, 0 AS fines, 0 AS emissions FROM viol
  UNION ALL SELECT registry_id, program, year, n, 0, 0 FROM effl
  UNION ALL SELECT registry_id, program, year, 0, CAST(amount AS DECIMAL(38, 3)), 0 FROM pen
  UNION ALL SELECT registry_id, 'GHG', year, 0, 0, CAST(coalesce(co2e_tonnes, 0) AS DECIMAL(38, 3)) FROM ghg
), sums AS (
  SELECT s.cell_x, s.cell_y, sum(violations) AS violations, sum(fines) AS fines, sum(emissions) AS emissions
  FROM ev e JOIN programs p ON p.registry_id = e.registry_id AND p.program = e.program AND p.enrolled
  JOIN sites s ON s.registry_id = e.registry_id WHERE e.year BETWEEN 2020 AND 2024 GROUP BY ALL
)
SELECT cell_x, cell_y, count(*) AS facilities, count(*) FILTER (WHERE repeats) AS violators,
       coalesce(any_value(u.violations), 0) AS violations, CAST(coalesce(any_value(u.fines), 0) AS DOUBLE) AS fines,
       CAST(coalesce(any_value(u.emissions), 0) AS DOUBLE) AS emissions
FROM sites LEFT JOIN sums u USING (cell_x, cell_y) GROUP BY ALL
"""

DISTRICT_RECORD = PLACEMENT + """
, record AS (
  SELECT state, district, program, year, events AS inspections, 0 AS violations, 0 AS cases FROM d_insp
  UNION ALL SELECT state, district, program, year, 0, events, 0 FROM d_viol
  UNION ALL SELECT state, district, 'CWA', year, 0, events, 0 FROM d_effl
  UNION ALL SELECT state, district, program, year, 0, 0, cases FROM d_pen
), last_terms AS (
  SELECT bioguide_id, terms[len(terms)] AS t FROM legislator_docs
), seats AS (
  SELECT bioguide_id, t.state AS state, CASE WHEN t.type = 'rep' THEN printf('%02d', t.district) END AS district
  FROM last_terms
)
"""

TENURE_RECORD_SQL = DISTRICT_RECORD + """
, terms AS (
  SELECT bioguide_id, i, terms[i] AS t, CASE WHEN i > 1 THEN terms[i - 1] END AS prev
  FROM legislator_docs, range(1, len(terms) + 1) r(i)
), runs AS (
  SELECT *, sum(CASE WHEN i = 1 OR t.type <> prev.type
                       OR (t.type = 'rep' AND t.district IS DISTINCT FROM prev.district) THEN 1 ELSE 0 END)
            OVER (PARTITION BY bioguide_id ORDER BY i) AS run FROM terms
), starts AS (
  SELECT bioguide_id, year(min(CAST(t.start AS DATE))) AS since_year FROM runs r
  WHERE run = (SELECT max(run) FROM runs q WHERE q.bioguide_id = r.bioguide_id) GROUP BY ALL
)
SELECT s.bioguide_id, p.program, s.state || coalesce(s.district, '') AS seat, CAST(b.since_year AS INTEGER) AS since_year,
       coalesce(sum(r.inspections), 0) AS inspections, coalesce(sum(r.violations), 0) AS violations,
       coalesce(sum(r.cases), 0) AS cases
FROM seats s JOIN starts b USING (bioguide_id) CROSS JOIN (VALUES ('CAA'), ('CWA'), ('RCRA')) p(program)
LEFT JOIN record r ON r.state = s.state AND (s.district IS NULL OR r.district = s.district)
     AND r.program = p.program AND r.year BETWEEN b.since_year AND 2024
WHERE b.since_year IS NOT NULL GROUP BY ALL
"""

COMMITTEE_SCORECARD_SQL = DISTRICT_RECORD + """
, covered AS (
  SELECT DISTINCT m.thomas_id, d.state, d.district
  FROM (SELECT thomas_id, unnest(members).bioguide AS bioguide_id FROM committee_docs) m JOIN seats s USING (bioguide_id)
  JOIN districts d ON d.state = s.state AND (s.district IS NULL OR d.district = s.district)
), recent AS (
  SELECT state, district, program, sum(inspections) AS inspections, sum(violations) AS violations, sum(cases) AS cases
  FROM record WHERE year BETWEEN 2020 AND 2024 GROUP BY ALL
)
SELECT k.thomas_id AS committee_id, p.program, count(c.state) AS districts,
       coalesce(sum(f.facilities), 0) AS facilities, coalesce(sum(r.inspections), 0) AS inspections,
       coalesce(sum(r.violations), 0) AS violations, coalesce(sum(r.cases), 0) AS cases
FROM committee_docs k CROSS JOIN (VALUES ('CAA'), ('CWA'), ('RCRA')) p(program)
LEFT JOIN covered c ON c.thomas_id = k.thomas_id
LEFT JOIN fac_counts f ON f.state = c.state AND f.district = c.district AND f.program = p.program
LEFT JOIN recent r ON r.state = c.state AND r.district = c.district AND r.program = p.program
GROUP BY ALL
"""

REDISTRICTED_RECORD_SQL = PLACEMENT + """
, ev AS (
  SELECT registry_id, program, year, 1 AS inspections, 0 AS violations, 0 AS cases FROM insp
  UNION ALL SELECT registry_id, program, year, 0, 1, 0 FROM viol
  UNION ALL SELECT registry_id, program, year, 0, n, 0 FROM effl
  UNION ALL SELECT registry_id, program, year, 0, 0, 1 FROM pen
), recent AS (
  SELECT registry_id, program, sum(inspections) AS inspections, sum(violations) AS violations, sum(cases) AS cases
  FROM ev WHERE year BETWEEN 2020 AND 2024 GROUP BY ALL
), parts AS (
  SELECT m.state, f.fac_derived_cd113 AS old_district, m.district AS new_district, m.program, count(*) AS facilities,
         coalesce(sum(r.inspections), 0) AS inspections, coalesce(sum(r.violations), 0) AS violations,
         coalesce(sum(r.cases), 0) AS cases
  FROM members m JOIN fac f ON f.registry_id = m.registry_id
  LEFT JOIN recent r ON r.registry_id = m.registry_id AND r.program = m.program
  WHERE m.enrolled AND m.program <> 'GHG' AND f.fac_derived_cd113 IS NOT NULL GROUP BY ALL
)
SELECT state, old_district, new_district, program, facilities,
       facilities / sum(facilities) OVER (PARTITION BY state, old_district, program) AS share,
       inspections, violations, cases FROM parts
"""

def _grades(prefix: str, loaded: str) -> str:
    """District scores and grades from the event rows that meet the condition ``loaded``."""
    feeds = {f: f"{f}_records" for f in ("inspection", "violation", "penalty")} | {"effluent": "effluent_reports"}
    within = {k: f"(SELECT DISTINCT * FROM {t} WHERE {loaded})" for k, t in feeds.items()}
    counters = "coalesce(nume90q, 0) + coalesce(numcvdt, 0) + coalesce(numsvcd, 0) + coalesce(numpsch, 0)"
    return f"""
, {prefix}_ev AS (
  SELECT registry_id, program, {MDY_YEAR.format(c="activity_date")} AS year, 1 AS i, 0 AS v, 0 AS c FROM {within["inspection"]}
  UNION ALL SELECT registry_id, program, {MDY_YEAR.format(c="violation_date")}, 0, 1, 0 FROM {within["violation"]}
  UNION ALL SELECT registry_id, 'CWA', CAST(substr(CAST(yearqtr AS VARCHAR), 1, 4) AS INTEGER), 0, {counters}, 0
            FROM {within["effluent"]}
  UNION ALL SELECT registry_id, program, {MDY_YEAR.format(c="settlement_date")}, 0, 0, 1 FROM {within["penalty"]}
), {prefix}_sums AS (
  SELECT m.state, m.district, m.program, sum(i) AS i, sum(v) AS v, sum(c) AS c
  FROM {prefix}_ev e JOIN members m ON m.registry_id = e.registry_id AND m.program = e.program AND m.enrolled
  WHERE e.year BETWEEN 2020 AND 2024 GROUP BY ALL
), {prefix}_all AS (
  SELECT f.state, f.district, f.program, f.facilities AS n, coalesce(i, 0) AS i, coalesce(v, 0) AS v, coalesce(c, 0) AS c
  FROM fac_counts f LEFT JOIN {prefix}_sums s USING (state, district, program) WHERE f.program <> 'GHG'
), {prefix}_metrics AS (
  SELECT state, district, program, 'viol_rate' AS metric, {RANK_VALUE.format(n="v", d="n")} AS value FROM {prefix}_all
  UNION ALL SELECT state, district, program, 'viol_per_insp', {RANK_VALUE.format(n="v", d="i")} FROM {prefix}_all
  UNION ALL SELECT state, district, program, 'viol_per_enf', {RANK_VALUE.format(n="v", d="c")} FROM {prefix}_all
), {prefix}_scores AS (
  SELECT state, district, program, metric, CAST(coalesce(CASE WHEN value IS NOT NULL THEN round_even(100.0 *
           (rank() OVER (PARTITION BY program, metric ORDER BY value)
            + (count(*) OVER (PARTITION BY program, metric, value) - 1) / 2.0)
           / count(value) OVER (PARTITION BY program, metric), 0) END, 0) AS BIGINT) AS score
  FROM {prefix}_metrics
), {prefix} AS (
  SELECT *, CASE WHEN score >= 80 THEN 'F' WHEN score >= 60 THEN 'D' WHEN score >= 40 THEN 'C' WHEN score >= 20 THEN 'B'
                 ELSE 'A' END AS grade FROM {prefix}_scores
)
"""


GRADE_CORRECTIONS_SQL = PLACEMENT + _grades("old", "loaded_at < TIMESTAMP '2025-03-20'") + _grades("new", "true") + """
SELECT state, district, program, metric, t.score AS published_score, n.score AS current_score,
       t.grade AS published_grade, n.grade AS current_grade
FROM old t JOIN new n USING (state, district, program, metric) WHERE t.grade <> n.grade
"""

VIOLATION_ALERTS_SQL = """
WITH d AS (
  SELECT registry_id, program, """ + MDY_DAY.format(c="violation_date") + """ AS day, loaded_at FROM violation_records
  UNION ALL
  SELECT registry_id, 'CWA',
         last_day(make_date(CAST(yearqtr // 10 AS BIGINT), CAST(3 * least(greatest(yearqtr % 10, 1), 4) AS BIGINT), 1)), loaded_at
  FROM effluent_reports WHERE yearqtr BETWEEN 10000 AND 99999 AND yearqtr % 10 BETWEEN 1 AND 4
       AND coalesce(nume90q, 0) + coalesce(numcvdt, 0) + coalesce(numsvcd, 0) + coalesce(numpsch, 0) > 0
), days AS (
  SELECT registry_id, program, day, min(loaded_at) AS loaded_at FROM d WHERE day IS NOT NULL GROUP BY ALL
)
SELECT a.registry_id, a.program, any_value(f.fac_state) AS state,
       min(greatest(a.loaded_at, b.loaded_at, c.loaded_at)) AS alerted_at
FROM days a JOIN days b ON b.registry_id = a.registry_id AND b.program = a.program AND b.day > a.day
JOIN days c ON c.registry_id = a.registry_id AND c.program = a.program AND c.day > b.day AND c.day - a.day <= 365
JOIN facility_registry f ON f.registry_id = a.registry_id GROUP BY a.registry_id, a.program
"""

# Statements by the name of the job they check.
CHECKS = {
    "active_facilities": ACTIVE_FACILITIES_SQL,
    "facility_programs": FACILITY_PROGRAMS_SQL,
    "noncompliant_quarters": NONCOMPLIANT_QUARTERS_SQL,
    "assign_districts": ASSIGN_DISTRICTS_SQL,
    "facility_counts": FACILITY_COUNTS_SQL,
    "facility_rollup": FACILITY_ROLLUP_SQL,
    "recurring_violators": RECURRING_VIOLATORS_SQL,
    "noncompliance_histogram": NONCOMPLIANCE_HISTOGRAM_SQL,
    "top_violators": TOP_VIOLATORS_SQL,
    "yearly_inspections": YEARLY_INSPECTIONS_SQL,
    "yearly_violations": YEARLY_VIOLATIONS_SQL,
    "yearly_effluent_violations": YEARLY_EFFLUENT_VIOLATIONS_SQL,
    "yearly_enforcements": YEARLY_ENFORCEMENTS_SQL,
    "yearly_emissions": YEARLY_EMISSIONS_SQL,
    "rate_per_1000": RATE_PER_1000_SQL,
    "enforcement_per_facility": ENFORCEMENT_PER_FACILITY_SQL,
    "region_percentiles": REGION_PERCENTILES_SQL,
    "state_ranks": STATE_RANKS_SQL,
    "five_year_rates": FIVE_YEAR_RATES_SQL,
    "assign_counties": ASSIGN_COUNTIES_SQL,
    "inflation_factors": INFLATION_FACTORS_SQL,
    "facilities_with_events": FACILITIES_WITH_EVENTS_SQL,
    "valid_districts": VALID_DISTRICTS_SQL,
    "load_subcommittees": LOAD_SUBCOMMITTEES_SQL,
    "district_boundaries": DISTRICT_BOUNDARIES_SQL,
    "facility_quality_report": FACILITY_QUALITY_REPORT_SQL,
    "events_per_facility": EVENTS_PER_FACILITY_SQL,
    "event_series": EVENT_SERIES_SQL,
    "level_comparison": LEVEL_COMPARISON_SQL,
    "recurring_share": RECURRING_SHARE_SQL,
    "share_of_state": SHARE_OF_STATE_SQL,
    "worst_facilities": WORST_FACILITIES_SQL,
    "top_with_overflow": TOP_WITH_OVERFLOW_SQL,
    "district_grades": DISTRICT_GRADES_SQL,
    "county_facility_counts": COUNTY_FACILITY_COUNTS_SQL,
    "county_mismatches": COUNTY_MISMATCHES_SQL,
    "region_list": REGION_LIST_SQL,
    "observed_districts": OBSERVED_DISTRICTS_SQL,
    "attach_registry_id": ATTACH_REGISTRY_ID_SQL,
    "late_records": LATE_RECORDS_SQL,
    "duplicate_event_rows": DUPLICATE_EVENT_ROWS_SQL,
    "event_date_quarantine": EVENT_DATE_QUARANTINE_SQL,
    "yearly_by_administration": YEARLY_BY_ADMINISTRATION_SQL,
    "real_penalties": REAL_PENALTIES_SQL,
    "load_committees": LOAD_COMMITTEES_SQL,
    "load_committee_members": LOAD_COMMITTEE_MEMBERS_SQL,
    "district_extent": DISTRICT_EXTENT_SQL,
    "enforcement_response": ENFORCEMENT_RESPONSE_SQL,
    "penalty_effect": PENALTY_EFFECT_SQL,
    "registry_changes": REGISTRY_CHANGES_SQL,
    "facility_history": FACILITY_HISTORY_SQL,
    "linked_facilities": LINKED_FACILITIES_SQL,
    "burden_map": BURDEN_MAP_SQL,
    "tenure_record": TENURE_RECORD_SQL,
    "committee_scorecard": COMMITTEE_SCORECARD_SQL,
    "redistricted_record": REDISTRICTED_RECORD_SQL,
    "grade_corrections": GRADE_CORRECTIONS_SQL,
}
