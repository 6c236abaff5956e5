"""Reference SQL (DuckDB dialect) stating what the linkage jobs return.

These are independent statements of the same rules over the raw tables,
registered as views under their table names.  Tests compare the Spark jobs
with them on small data.
"""

# Aligned records of both sources, as a chain of CTEs ending in ``aligned``.
ALIGNED_CTES = r"""
raw_l AS (
  SELECT DISTINCT ON (listing_id) listing_id, "VIN" AS vin, manufacturer AS make, model,
         CAST(year AS VARCHAR) AS year, CAST(price AS VARCHAR) AS price,
         CAST(odometer AS VARCHAR) AS mileage, fuel AS fuel_type, transmission,
         type AS body_type, 0 AS numeric_src
  FROM dealer_listings),
raw_r AS (
  SELECT listing_id, vin, make_name AS make, model_name AS model,
         CAST(year AS VARCHAR) AS year, CAST(price AS VARCHAR) AS price,
         CAST(mileage AS VARCHAR) AS mileage, fuel_type, transmission, body_type,
         1 AS numeric_src, year AS year_num, price AS price_num, mileage AS mileage_num
  FROM market_listings),
std_l AS (
  SELECT 'left' AS source, listing_id, numeric_src,
    CASE WHEN s_vin IN ('nan','none','null','<na>','') THEN NULL ELSE s_vin END AS vin,
    CASE WHEN s_make IN ('nan','none','null','<na>','') THEN NULL ELSE s_make END AS make,
    CASE WHEN s_model IN ('nan','none','null','<na>','') THEN NULL ELSE s_model END AS model,
    CASE WHEN s_year IN ('nan','none','null','<na>','') THEN NULL ELSE s_year END AS year,
    CASE WHEN s_price IN ('nan','none','null','<na>','') THEN NULL ELSE s_price END AS price,
    CASE WHEN s_mileage IN ('nan','none','null','<na>','') THEN NULL ELSE s_mileage END AS mileage,
    CASE WHEN s_fuel IN ('nan','none','null','<na>','') THEN NULL ELSE s_fuel END AS fuel_type,
    CASE WHEN s_trans IN ('nan','none','null','<na>','') THEN NULL ELSE s_trans END AS transmission,
    CASE WHEN s_body IN ('nan','none','null','<na>','') THEN NULL ELSE s_body END AS body_type,
    CAST(NULL AS DOUBLE) AS year_num, CAST(NULL AS DOUBLE) AS price_num, CAST(NULL AS DOUBLE) AS mileage_num
  FROM (SELECT *,
    regexp_replace(lower(vin), '^\s+|\s+$', '', 'g') AS s_vin,
    regexp_replace(lower(make), '^\s+|\s+$', '', 'g') AS s_make,
    regexp_replace(lower(model), '^\s+|\s+$', '', 'g') AS s_model,
    regexp_replace(lower(year), '^\s+|\s+$', '', 'g') AS s_year,
    regexp_replace(lower(price), '^\s+|\s+$', '', 'g') AS s_price,
    regexp_replace(lower(mileage), '^\s+|\s+$', '', 'g') AS s_mileage,
    regexp_replace(lower(fuel_type), '^\s+|\s+$', '', 'g') AS s_fuel,
    regexp_replace(lower(transmission), '^\s+|\s+$', '', 'g') AS s_trans,
    regexp_replace(lower(body_type), '^\s+|\s+$', '', 'g') AS s_body FROM raw_l)),
std_r AS (
  SELECT 'right' AS source, listing_id, numeric_src,
    CASE WHEN s_vin IN ('nan','none','null','<na>','') THEN NULL ELSE s_vin END AS vin,
    CASE WHEN s_make IN ('nan','none','null','<na>','') THEN NULL ELSE s_make END AS make,
    CASE WHEN s_model IN ('nan','none','null','<na>','') THEN NULL ELSE s_model END AS model,
    NULL AS year, NULL AS price, NULL AS mileage,
    CASE WHEN s_fuel IN ('nan','none','null','<na>','') THEN NULL ELSE s_fuel END AS fuel_type,
    CASE WHEN s_trans IN ('nan','none','null','<na>','') THEN NULL ELSE s_trans END AS transmission,
    CASE WHEN s_body IN ('nan','none','null','<na>','') THEN NULL ELSE s_body END AS body_type,
    CAST(year_num AS DOUBLE) AS year_num, CAST(price_num AS DOUBLE) AS price_num,
    CAST(mileage_num AS DOUBLE) AS mileage_num
  FROM (SELECT *,
    regexp_replace(lower(vin), '^\s+|\s+$', '', 'g') AS s_vin,
    regexp_replace(lower(make), '^\s+|\s+$', '', 'g') AS s_make,
    regexp_replace(lower(model), '^\s+|\s+$', '', 'g') AS s_model,
    regexp_replace(lower(fuel_type), '^\s+|\s+$', '', 'g') AS s_fuel,
    regexp_replace(lower(transmission), '^\s+|\s+$', '', 'g') AS s_trans,
    regexp_replace(lower(body_type), '^\s+|\s+$', '', 'g') AS s_body FROM raw_r)),
std AS (SELECT * FROM std_l UNION ALL SELECT * FROM std_r),
parsed AS (
  SELECT *,
    regexp_replace(price, '[^0-9.]', '', 'g') AS p_digits,
    regexp_replace(mileage, '[^0-9.]', '', 'g') AS m_digits,
    CASE WHEN regexp_full_match(year, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(year AS DOUBLE) END AS y_num
  FROM std),
aligned AS (
  SELECT source, listing_id, vin,
    CASE make WHEN 'vw' THEN 'volkswagen' WHEN 'chevy' THEN 'chevrolet'
              WHEN 'mercedes-benz' THEN 'mercedes' WHEN 'mercedes benz' THEN 'mercedes' ELSE make END AS make,
    nullif(regexp_replace(model, '[^a-z0-9]', '', 'g'), '') AS model,
    CAST(CASE WHEN numeric_src = 1 THEN
           CASE WHEN year_num = floor(year_num) AND year_num BETWEEN 1900 AND 2026 THEN year_num END
         ELSE CASE WHEN y_num = floor(y_num) AND y_num BETWEEN 1900 AND 2026 THEN y_num END END AS INTEGER) AS year,
    CASE WHEN numeric_src = 1 THEN CASE WHEN abs(price_num) > 0 THEN abs(price_num) END
         ELSE CASE WHEN regexp_full_match(p_digits, '[0-9]*\.?[0-9]*') AND regexp_matches(p_digits, '[0-9]')
                        AND CAST(p_digits AS DOUBLE) > 0 THEN CAST(p_digits AS DOUBLE) END END AS price,
    CASE WHEN numeric_src = 1 THEN CASE WHEN abs(mileage_num) > 0 THEN abs(mileage_num) END
         ELSE CASE WHEN regexp_full_match(m_digits, '[0-9]*\.?[0-9]*') AND regexp_matches(m_digits, '[0-9]')
                        AND CAST(m_digits AS DOUBLE) > 0 THEN CAST(m_digits AS DOUBLE) END END AS mileage,
    CASE WHEN (CASE WHEN fuel_type = 'gasoline' THEN 'gas' ELSE fuel_type END) IN ('gas','diesel','electric','hybrid')
         THEN (CASE WHEN fuel_type = 'gasoline' THEN 'gas' ELSE fuel_type END) END AS fuel_type,
    CASE WHEN transmission IN ('auto', 'automatic') THEN 'automatic'
         WHEN transmission IN ('man', 'mnd', 'manual') THEN 'manual' END AS transmission,
    body_type,
    CASE WHEN length(regexp_replace(upper(vin), '[^A-HJ-NPR-Z0-9]', '', 'g')) = 17
          AND regexp_replace(upper(vin), '[^A-HJ-NPR-Z0-9]', '', 'g')
              <> repeat(substr(regexp_replace(upper(vin), '[^A-HJ-NPR-Z0-9]', '', 'g'), 1, 1), 17)
         THEN regexp_replace(upper(vin), '[^A-HJ-NPR-Z0-9]', '', 'g') END AS vin_clean
  FROM parsed)
"""

ALIGN_SOURCES_SQL = "WITH " + ALIGNED_CTES + """
SELECT source, listing_id, vin, make, model, year, price, mileage, fuel_type, transmission,
       body_type, vin_clean FROM aligned
"""

_PLAIN_ID = "regexp_replace(upper(vin), '[^A-Z0-9]', '', 'g')"

TRUTH_CTES = ALIGNED_CTES + f""",
keyed AS (
  SELECT source, listing_id, make, year,
    CASE WHEN length({_PLAIN_ID}) = 17 AND {_PLAIN_ID} <> repeat(substr({_PLAIN_ID}, 1, 1), 17)
         THEN {_PLAIN_ID} END AS vin_plain
  FROM aligned),
firsts AS (
  SELECT source, vin_plain, listing_id, make, year,
         count(*) OVER (PARTITION BY source, vin_plain) AS reposts
  FROM keyed WHERE vin_plain IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, vin_plain ORDER BY listing_id) = 1),
key_join AS (
  SELECT l.vin_plain, l.listing_id AS id_left, r.listing_id AS id_right,
         l.make AS make_left, r.make AS make_right, l.year AS year_left, r.year AS year_right
  FROM firsts l JOIN firsts r ON l.vin_plain = r.vin_plain AND l.source = 'left' AND r.source = 'right'),
truth AS (
  SELECT id_left, id_right, 1 AS label FROM key_join
  WHERE make_left IS NOT DISTINCT FROM make_right AND year_left IS NOT NULL AND year_right IS NOT NULL
    AND abs(year_left - year_right) <= 1)
"""

GROUND_TRUTH_SQL = "WITH " + TRUTH_CTES + "SELECT id_left, id_right, label FROM truth"


def _rule_ctes(keys: tuple[str, ...], threshold: float, w_model: float, cutoff: float) -> str:
    """CTEs ``cands``, ``scored``, ``pass1`` and ``pass2`` of a rule preset (after ``aligned``)."""
    on = " AND ".join(f"l.{k} = r.{k}" for k in keys)
    return f"""
cands AS (
  SELECT l.listing_id AS id_left, r.listing_id AS id_right,
    CASE WHEN l.model IS NULL OR r.model IS NULL THEN 0
         WHEN jaro_winkler_similarity(l.model, r.model) >= {threshold} THEN 1 ELSE 0 END AS model_sim,
    CASE WHEN l.fuel_type = r.fuel_type THEN 1 ELSE 0 END AS fuel_eq,
    CASE WHEN l.transmission = r.transmission THEN 1 ELSE 0 END AS trans_eq
  FROM aligned l JOIN aligned r ON l.source = 'left' AND r.source = 'right' AND {on}),
scored AS (
  SELECT id_left, id_right, {w_model} * model_sim + 0.5 * fuel_eq + 0.5 * trans_eq AS total_score
  FROM cands WHERE {w_model} * model_sim + 0.5 * fuel_eq + 0.5 * trans_eq >= {cutoff}),
pass1 AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY id_left ORDER BY total_score DESC, id_right) = 1),
pass2 AS (
  SELECT * FROM pass1
  QUALIFY row_number() OVER (PARTITION BY id_right ORDER BY total_score DESC, id_left) = 1)"""


def rule_links_sql(keys: tuple[str, ...], threshold: float, w_model: float, cutoff: float,
                   resolve: bool) -> str:
    """Block, score and (optionally) resolve rule links, in DuckDB SQL."""
    final = "pass2" if resolve else "scored"
    return "WITH " + ALIGNED_CTES + "," + _rule_ctes(keys, threshold, w_model, cutoff) + f"""
SELECT id_left, id_right, CAST(total_score AS DOUBLE) AS total_score FROM {final}
"""


RULE_LINKS_B1_SQL = rule_links_sql(("make", "year"), 0.92, 4.0, 4.5, True)
RULE_LINKS_B2_SQL = rule_links_sql(("make", "year", "body_type"), 0.92, 4.0, 4.5, True)
RULE_LINKS_RELAXED_SQL = rule_links_sql(("make", "model", "year"), 0.85, 3.0, 3.0, False)


CLEAN_VIN_SQL = "WITH " + ALIGNED_CTES + r"""
SELECT source, listing_id,
  CASE WHEN length(regexp_replace(upper(vin), '[^A-HJ-NPR-Z0-9]', '', 'g')) = 17
        AND regexp_replace(upper(vin), '[^A-HJ-NPR-Z0-9]', '', 'g')
            <> repeat(substr(regexp_replace(upper(vin), '[^A-HJ-NPR-Z0-9]', '', 'g'), 1, 1), 17)
       THEN regexp_replace(upper(vin), '[^A-HJ-NPR-Z0-9]', '', 'g') END AS vin_strict,
  CASE WHEN length(regexp_replace(upper(vin), '[^A-Z0-9]', '', 'g')) = 17
        AND regexp_replace(upper(vin), '[^A-Z0-9]', '', 'g')
            <> repeat(substr(regexp_replace(upper(vin), '[^A-Z0-9]', '', 'g'), 1, 1), 17)
       THEN regexp_replace(upper(vin), '[^A-Z0-9]', '', 'g') END AS vin_plain
FROM aligned
"""

FIRST_PER_VIN_SQL = "WITH " + TRUTH_CTES + """
SELECT source, vin_plain, listing_id, reposts FROM firsts
"""

VIN_KEY_JOIN_SQL = "WITH " + TRUTH_CTES + """
SELECT vin_plain, id_left, id_right, make_left, make_right, year_left, year_right FROM key_join
"""

BLIND_RECORDS_SQL = "WITH " + ALIGNED_CTES + """
SELECT source, listing_id, make, model, year, price, mileage, fuel_type, transmission, body_type
FROM aligned
"""

BRAND_MODEL_SQL = "WITH " + ALIGNED_CTES + """
SELECT source, listing_id,
  nullif(trim(concat_ws(' ', coalesce(make, ''), coalesce(model, ''))), '') AS brand_model
FROM aligned
"""


def _block_sizes(preset: str, keys: tuple[str, ...]) -> str:
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    cols = ", ".join(keys)
    label = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"""
SELECT '{preset}' AS preset, {label} AS block, n_left, n_right, n_left * n_right AS pairs
FROM (SELECT {cols}, count(*) AS n_left FROM aligned WHERE source = 'left' AND {nonnull} GROUP BY {cols}) l
JOIN (SELECT {cols}, count(*) AS n_right FROM aligned WHERE source = 'right' AND {nonnull} GROUP BY {cols}) r
USING ({cols})"""


BLOCK_SIZES_SQL = "WITH " + ALIGNED_CTES + " " + " UNION ALL ".join([
    _block_sizes("B1", ("make", "year")),
    _block_sizes("B2", ("make", "year", "body_type")),
    _block_sizes("notebook", ("make", "model", "year"))])

COMPARE_EXACT_SQL = "WITH " + ALIGNED_CTES + """
SELECT l.listing_id AS id_left, r.listing_id AS id_right,
  CASE WHEN l.fuel_type = r.fuel_type THEN 1 ELSE 0 END AS fuel_eq,
  CASE WHEN l.transmission = r.transmission THEN 1 ELSE 0 END AS trans_eq
FROM aligned l JOIN aligned r
  ON l.source = 'left' AND r.source = 'right' AND l.make = r.make AND l.year = r.year
"""

COMPARE_FUZZY_SQL = "WITH " + ALIGNED_CTES + """
SELECT l.listing_id AS id_left, r.listing_id AS id_right,
  CASE WHEN l.model IS NULL OR r.model IS NULL THEN NULL
       ELSE jaro_winkler_similarity(l.model, r.model) END AS sim,
  CASE WHEN l.model IS NOT NULL AND r.model IS NOT NULL
        AND jaro_winkler_similarity(l.model, r.model) >= 0.92 THEN 1 ELSE 0 END AS model_sim
FROM aligned l JOIN aligned r
  ON l.source = 'left' AND r.source = 'right' AND l.make = r.make AND l.year = r.year
"""

WEIGHTED_MATCH_SQL = rule_links_sql(("make", "year"), 0.92, 4.0, 4.5, False)
ONE_TO_ONE_SQL = RULE_LINKS_B1_SQL

TOP_VALUES_SQL = "WITH " + ALIGNED_CTES + """,
long AS (
  SELECT source, 'make' AS column_name, make AS value FROM aligned
  UNION ALL SELECT source, 'model', model FROM aligned
  UNION ALL SELECT source, 'year', CAST(year AS VARCHAR) FROM aligned
  UNION ALL SELECT source, 'fuel_type', fuel_type FROM aligned
  UNION ALL SELECT source, 'transmission', transmission FROM aligned
  UNION ALL SELECT source, 'body_type', body_type FROM aligned),
counted AS (SELECT source, column_name, value, count(*) AS count FROM long GROUP BY source, column_name, value),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, column_name
                               ORDER BY count DESC, value ASC NULLS FIRST) AS rank FROM counted),
totals AS (SELECT source, count(*) AS n FROM aligned GROUP BY source)
SELECT source, column_name, value, count, round(count / n, 4) AS share, CAST(rank AS INTEGER) AS rank
FROM ranked JOIN totals USING (source) WHERE rank <= 10
"""


def _block_pairs(keys: tuple[str, ...]) -> str:
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    cols = ", ".join(keys)
    return f"""(SELECT n_left * n_right AS pairs
  FROM (SELECT {cols}, count(*) AS n_left FROM aligned WHERE source = 'left' AND {nonnull} GROUP BY {cols}) l
  JOIN (SELECT {cols}, count(*) AS n_right FROM aligned WHERE source = 'right' AND {nonnull} GROUP BY {cols}) r
  USING ({cols}))"""


LINKAGE_FUNNEL_SQL = "WITH " + TRUTH_CTES + "," + _rule_ctes(("make", "year"), 0.92, 4.0, 4.5) + f"""
SELECT 'left_records' AS stage, (SELECT count(*) FROM aligned WHERE source = 'left') AS value
UNION ALL SELECT 'right_records', (SELECT count(*) FROM aligned WHERE source = 'right')
UNION ALL SELECT 'key_matches', (SELECT count(*) FROM key_join)
UNION ALL SELECT 'truth', (SELECT count(*) FROM truth)
UNION ALL SELECT 'candidates_b1', (SELECT coalesce(sum(pairs), 0) FROM {_block_pairs(("make", "year"))})
UNION ALL SELECT 'candidates_b2', (SELECT coalesce(sum(pairs), 0) FROM {_block_pairs(("make", "year", "body_type"))})
UNION ALL SELECT 'scored_b1', (SELECT count(*) FROM scored)
UNION ALL SELECT 'links_b1', (SELECT count(*) FROM pass2)
UNION ALL SELECT 'largest_block_b1', (SELECT coalesce(max(pairs), 0) FROM {_block_pairs(("make", "year"))})
"""
