"""DuckDB reference queries that define the expected results of the queries in ``payers``."""

from chargeloom.queries.common_sql import (
    MATCHES,
    WHITE_SPACE,
    normalize_name_sql,
    scored_pairs,
)

NORMALIZED_NAMES = f"""
    SELECT payer_name, {normalize_name_sql("payer_name")} AS payer_norm, count(*) AS charge_rows
    FROM staged_charges WHERE payer_name IS NOT NULL GROUP BY payer_name"""

DICTIONARY_ENTRIES = f"WITH {MATCHES} SELECT * FROM dictionary"

CANDIDATE_SCORES = f"""
    WITH {MATCHES}
    SELECT * FROM candidates
    WHERE payer_norm IN (SELECT payer_norm FROM spellings WHERE charge_rows > 0)"""

PAYER_NAME_MATCHES = f"""
    WITH {MATCHES}
    SELECT payer_name, payer_norm, payer_canonical, match_score, matched_by
    FROM matches WHERE charge_rows > 0"""

STANDARDIZED_EXPORT = f"""
    WITH {MATCHES}
    SELECT description, code, code_type, coalesce(payer_canonical, payer_name) AS payer_name,
           coalesce(payer_norm, '') AS payer_norm, payer_canonical,
           coalesce(match_score, 0) AS match_score
    FROM staged_charges LEFT JOIN matches USING (payer_name)"""

STANDARDIZED_CHARGES = (
    f"SELECT * EXCLUDE (description, code_type) FROM ({STANDARDIZED_EXPORT})"
)

DERIVED_PAYER_LIST = rf"""
    SELECT payer_norm,
           CAST(row_number() OVER (ORDER BY charge_rows DESC, payer_norm) AS INT) AS list_no,
           array_to_string(list_transform(
               regexp_extract_all(payer_norm, '\p{{Ll}}+|\P{{Ll}}+'),
               lambda run: upper(run[1]) || run[2:]), '') AS display_name,
           charge_rows
    FROM (
        SELECT {normalize_name_sql("payer_name")} AS payer_norm, count(*) AS charge_rows
        FROM staged_charges GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 200
    )
    WHERE payer_norm != ''"""

CHARGES_MATCHED_TO_DERIVED_PAYERS = f"""
    WITH derived AS (SELECT *, list_no AS entry_no FROM ({DERIVED_PAYER_LIST})),
    charges AS (SELECT code, payer_name, {normalize_name_sql("payer_name")} AS payer_norm FROM staged_charges),
    forms AS (SELECT DISTINCT payer_norm FROM charges),
    candidates AS ({scored_pairs("forms", "derived")})
    SELECT code, payer_name, payer_norm AS payer_clean, display_name AS payer_match,
           CAST(coalesce(floor(score), 0) AS INT) AS match_score
    FROM charges
    LEFT JOIN (SELECT * FROM candidates WHERE candidate_rank = 1 AND score >= 90)
        USING (payer_norm)"""

UNRESOLVED_PAYER_NAMES = f"""
    WITH {MATCHES},
    files AS (
        SELECT payer_norm, count(DISTINCT source_file) AS file_count
        FROM staged_charges JOIN spellings USING (payer_name) GROUP BY payer_norm
    ),
    runners_up AS (
        SELECT payer_norm, score AS second_score FROM candidates WHERE candidate_rank = 2
    )
    SELECT payer_norm, CASE matched_by WHEN 'none' THEN 'unmatched' ELSE 'tied' END AS reason,
           CAST(sum(charge_rows) AS BIGINT) AS charge_rows, file_count, count(*) AS spellings,
           first(payer_name ORDER BY charge_rows DESC, payer_name) AS example,
           nearest_payer, CAST(floor(score) AS INT) AS nearest_score
    FROM matches JOIN files USING (payer_norm) LEFT JOIN runners_up USING (payer_norm)
    WHERE charge_rows > 0 AND payer_norm != ''
      AND (matched_by = 'none' OR matched_by = 'fuzzy' AND score = second_score)
    GROUP BY payer_norm, matched_by, file_count, nearest_payer, score"""

THRESHOLD_SWEEP = f"""
    WITH {MATCHES},
    outcomes AS (
        SELECT threshold, payer_name, charge_rows,
               coalesce(ruled, CASE WHEN score >= threshold THEN nearest_payer END) AS payer
        FROM (SELECT *, unnest(range(50, 101, 5)) AS threshold FROM matches)
    ),
    covered AS (
        SELECT threshold, sum(charge_rows) AS found FROM outcomes WHERE payer IS NOT NULL GROUP BY 1
    ),
    checked AS (
        SELECT threshold, count(payer) AS tried, count(*) FILTER (payer = reviewed_payer) AS hits
        FROM outcomes JOIN payer_reviews USING (payer_name)
        WHERE reviewed_payer IS NOT NULL GROUP BY 1
    )
    SELECT CAST(threshold AS INT) AS threshold, CAST(coalesce(found, 0) AS BIGINT) AS matched_rows,
           coalesce(tried, 0) AS matched_reviews, coalesce(hits, 0) AS correct_reviews,
           hits / nullif(tried, 0) AS match_precision,
           coalesce(hits, 0) / (
               SELECT nullif(count(*), 0) FROM payer_reviews WHERE reviewed_payer != 'other'
           ) AS match_recall
    FROM range(50, 101, 5) AS steps(threshold)
    LEFT JOIN covered USING (threshold) LEFT JOIN checked USING (threshold)"""

PAYER_LIST_ISSUES = f"""
    WITH {MATCHES},
    names AS (
        SELECT 'canon' AS kind, {normalize_name_sql("display_name")} AS form, display_name FROM payer_canon
        UNION SELECT 'rule', {normalize_name_sql("spelling")}, display_name FROM payer_rules
    ),
    used AS (
        SELECT kind, payer_norm, display_name, (
            SELECT CAST(coalesce(sum(charge_rows), 0) AS BIGINT) FROM matches AS m
            WHERE CASE kind WHEN 'rule' THEN m.payer_norm = d.payer_norm
                  ELSE matched_by = 'fuzzy' AND payer_canonical = d.display_name END
        ) AS charge_rows
        FROM dictionary AS d
    )
    SELECT *, CASE
        WHEN (SELECT count(*) FROM names AS n WHERE n.kind = u.kind AND form = payer_norm) > 1
            THEN 'conflicting'
        WHEN display_name NOT IN (SELECT display_name FROM canon) THEN 'unlisted_payer'
        WHEN charge_rows = 0 THEN 'unused' END AS finding
    FROM used AS u"""

PLAN_BUCKETS = f"""
    WITH terms AS (
        SELECT regexp_replace(lower(payer_prefix), '{WHITE_SPACE}', '', 'g') AS term
        FROM payer_prefixes
    ),
    plans AS (
        SELECT coalesce(payer_name, '') AS payer_name, coalesce(plan_name, '') AS plan_name,
               count(*) AS charge_rows
        FROM staged_charges GROUP BY 1, 2
    )
    SELECT payer_name, plan_name, first(term ORDER BY length(term) DESC, term) AS bucket,
           charge_rows
    FROM plans LEFT JOIN terms ON term != ''
        AND contains(regexp_replace(lower(payer_name || plan_name), '{WHITE_SPACE}', '', 'g'), term)
    GROUP BY payer_name, plan_name, charge_rows"""

FREQUENT_PAYER_NAMES = f"""
    SELECT payer_norm, count(*) AS estimated_rows,
           CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
    FROM (SELECT {normalize_name_sql("payer_name")} AS payer_norm FROM staged_charges)
    WHERE payer_norm != '' GROUP BY payer_norm QUALIFY 200 * estimated_rows >= total_rows"""
