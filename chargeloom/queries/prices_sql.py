"""DuckDB reference SQL for the queries in ``prices``."""

from chargeloom.columns import AMOUNT_COLUMNS, CHARGE_COLUMNS
from chargeloom.plans.exports import FOCUS_CODES
from chargeloom.queries.common_sql import (
    AMOUNTS,
    AMOUNTS_BY_PAYER,
    WHITE_SPACE,
    trimmed,
    utc_day,
)

_KEY_COLUMNS = "source_file, code, payer_name, plan_name"

TYPED_AMOUNTS = f"""
    WITH {AMOUNTS}
    SELECT {_KEY_COLUMNS}, {", ".join(AMOUNT_COLUMNS)},
           CASE WHEN dollar > 0 AND dollar < 999999999 THEN dollar END AS price,
           CAST(list_count([{", ".join(AMOUNT_COLUMNS.values())}])
                - list_count([{", ".join(AMOUNT_COLUMNS)}]) AS INT) AS bad_amounts
    FROM typed"""

EFFECTIVE_PRICES = f"""
    WITH {AMOUNTS}
    SELECT {_KEY_COLUMNS},
           CASE WHEN price IS NOT NULL THEN 'dollar'
                WHEN gross IS NOT NULL AND percentage <= 100 THEN 'percentage'
                WHEN estimate IS NOT NULL THEN 'estimate' ELSE 'none' END AS basis,
           CAST(CASE basis WHEN 'percentage' THEN CAST(gross AS DECIMAL(24, 4)) * percentage * 0.01
                           ELSE coalesce(price, estimate) END AS DECIMAL(18, 4)) AS effective_price
    FROM usable"""

MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(value) AS missing_rows,
           missing_rows / nullif(count(*), 0) AS missing_share,
           count(DISTINCT source_file) - count(DISTINCT source_file) FILTER (value IS NOT NULL)
               AS files_all_missing,
           count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INT) AS max_length
    FROM (
        SELECT source_file,
               CASE WHEN lower({trimmed(name)}) NOT IN ('', 'nan', 'none') THEN {name} END AS value
        FROM staged_charges
    )""" for name in CHARGE_COLUMNS)

AMOUNT_STATISTICS = f"WITH {AMOUNTS}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS amount_name, count({name}) AS value_count, avg({name}) AS mean_value,
           stddev_samp({name}) AS std_dev, min({name}) AS min_value,
           quantile_cont(CAST({name} AS DOUBLE), 0.25) AS p25,
           quantile_cont(CAST({name} AS DOUBLE), 0.5) AS p50,
           quantile_cont(CAST({name} AS DOUBLE), 0.75) AS p75, max({name}) AS max_value
    FROM usable""" for name in AMOUNT_COLUMNS)

RANGE_VIOLATIONS = f"""
    WITH {AMOUNTS}
    SELECT source_file, count(*) AS charge_rows, count(price) AS priced_rows,
           count(*) FILTER (price < stated_min) AS below_min,
           count(*) FILTER (price > stated_max) AS above_max,
           count(*) FILTER (price > gross) AS above_gross,
           count(*) FILTER (stated_min > stated_max) AS inverted_range,
           count(*) FILTER (price < stated_min OR price > stated_max OR price > gross
                            OR stated_min > stated_max) AS flagged_rows
    FROM usable GROUP BY source_file"""

PRICE_OUTLIERS = f"""
    WITH {AMOUNTS}
    SELECT {_KEY_COLUMNS}, price, middle / 10000 AS code_median,
           CASE WHEN units > middle THEN 'high' ELSE 'low' END AS direction
    FROM usable JOIN (
        SELECT code, median(units) AS middle FROM usable GROUP BY code HAVING count(units) >= 5
    ) USING (code)
    WHERE units > 10 * middle OR 10 * units < middle"""

_NORMALIZED_DESCRIPTION = (
    f"trim(regexp_replace(lower(description), '{WHITE_SPACE}+', ' ', 'g'), ' ')"
)

CONSENSUS_DESCRIPTIONS = f"""
    WITH worded AS (
        SELECT code, source_file, {_NORMALIZED_DESCRIPTION} AS wording FROM staged_charges WHERE wording != ''
    )
    SELECT code, wording, wording_files, code_files, wordings
    FROM (
        SELECT code, wording, count(DISTINCT source_file) AS wording_files FROM worded GROUP BY ALL
    )
    JOIN (
        SELECT code, count(DISTINCT source_file) AS code_files, count(DISTINCT wording) AS wordings
        FROM worded GROUP BY code
    ) USING (code)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY wording_files DESC, wording) = 1"""

PRICES_BY_CODE_AND_PAYER = f"""
    WITH {AMOUNTS_BY_PAYER}
    SELECT code, payer, count(*) AS price_count, count(DISTINCT source_file) AS file_count,
           min(price) AS min_price, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price,
           median(units) / 10000 AS median_price, max(price) AS max_price
    FROM paid WHERE code IS NOT NULL AND price IS NOT NULL GROUP BY code, payer"""

_CODE_MEDIANS = (
    f"median(units) FILTER (code = '{c}') / 10000 AS code_{c}" for c in FOCUS_CODES
)

MEDIAN_PRICE_MATRIX = f"""
    WITH {AMOUNTS_BY_PAYER}
    SELECT payer_canonical, {", ".join(_CODE_MEDIANS)}
    FROM paid WHERE code IN {FOCUS_CODES} AND price IS NOT NULL AND payer_canonical IS NOT NULL
    GROUP BY payer_canonical"""

CASH_COMPARISON = f"""
    WITH {AMOUNTS_BY_PAYER}
    SELECT payer, count(*) AS compared_rows, count(*) FILTER (cash < price) AS cash_cheaper_rows,
           cash_cheaper_rows / compared_rows AS cash_cheaper_share,
           count(DISTINCT source_file) FILTER (cash < price) AS cash_cheaper_files,
           median(units / CAST(cash * 10000 AS BIGINT)) AS median_ratio
    FROM paid WHERE price IS NOT NULL AND cash IS NOT NULL GROUP BY payer"""

PAYER_PAIRS = f"""
    WITH {AMOUNTS_BY_PAYER},
    rates AS (
        SELECT source_file, code, payer, min(units) AS rate
        FROM paid WHERE price IS NOT NULL AND payer_canonical IS NOT NULL GROUP BY ALL
    )
    SELECT a.payer AS payer_a, b.payer AS payer_b, count(*) AS shared_services,
           count(*) FILTER (a.rate < b.rate) AS a_lower,
           count(*) FILTER (a.rate > b.rate) AS b_lower,
           count(*) FILTER (a.rate = b.rate) AS equal_rates, geomean(a.rate / b.rate) AS rate_ratio
    FROM rates AS a JOIN rates AS b USING (source_file, code)
    WHERE a.payer < b.payer GROUP BY a.payer, b.payer"""

METHODOLOGY_SUBTOTALS = f"""
    WITH {AMOUNTS_BY_PAYER}
    SELECT CAST(3 - bit_count(grouping(who, how, place)) AS INT) AS depth,
           coalesce(who, '(all)') AS payer, coalesce(how, '(all)') AS methodology,
           coalesce(place, '(all)') AS setting, count(*) AS charge_rows,
           count(DISTINCT source_file) AS file_count, count(price) AS priced_rows,
           CAST(sum(price) AS DOUBLE) / count(price) AS mean_price
    FROM (
        SELECT payer AS who, source_file, price,
               coalesce(nullif(lower({trimmed("standard_charge_methodology")}), ''), '(none)')
                   AS how,
               coalesce(nullif(lower({trimmed("setting")}), ''), '(none)') AS place
        FROM paid
    )
    GROUP BY ROLLUP (who, how, place)"""

PRICE_INDEX = f"""
    WITH {AMOUNTS},
    own AS (
        SELECT source_file, code, median(units) AS level FROM usable WHERE price IS NOT NULL
        GROUP BY source_file, code
    )
    SELECT source_file, count(*) AS code_count, geomean(level / market) AS price_index,
           count(*) FILTER (level > market) AS codes_above
    FROM own JOIN (
        SELECT code, median(level) AS market FROM own GROUP BY code HAVING count(*) >= 3
    ) USING (code)
    GROUP BY source_file"""

CHEAPEST_FILES = f"""
    WITH {AMOUNTS},
    names AS (
        SELECT source_file, first(hospital_name ORDER BY logged_at DESC, hospital_name DESC) AS name
        FROM hospital_metadata WHERE hospital_name IS NOT NULL GROUP BY source_file
    )
    SELECT code,
           CAST(row_number() OVER (PARTITION BY code ORDER BY min(cash), source_file) AS INT)
               AS price_rank,
           source_file, name AS hospital_name, min(cash) AS cash_price
    FROM (SELECT * FROM usable QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file))
    LEFT JOIN names USING (source_file)
    WHERE code IS NOT NULL AND cash IS NOT NULL
    GROUP BY code, source_file, name QUALIFY price_rank <= 5"""

PRICE_CHANGES = f"""
    WITH {AMOUNTS},
    loads AS (
        SELECT source_file, loaded_at,
               lag(loaded_at) OVER (PARTITION BY source_file ORDER BY loaded_at)
                   AS previous_loaded_at
        FROM staged_charges GROUP BY source_file, loaded_at QUALIFY previous_loaded_at IS NOT NULL
    ),
    rates AS (
        SELECT source_file, loaded_at AS moment, coalesce(code, '') AS code,
               coalesce(payer_name, '') AS payer_name, coalesce(plan_name, '') AS plan_name,
               min(price) AS rate
        FROM usable WHERE price IS NOT NULL GROUP BY 1, 2, 3, 4, 5
    ),
    sides AS (SELECT * FROM loads JOIN rates USING (source_file))
    SELECT source_file, loaded_at, code, payer_name, plan_name, previous_loaded_at,
           CASE WHEN a.rate IS NULL THEN 'added' WHEN b.rate IS NULL THEN 'removed'
                WHEN b.rate > a.rate THEN 'raised' ELSE 'lowered' END AS change_kind,
           a.rate AS old_price, b.rate AS new_price
    FROM (SELECT * FROM sides WHERE moment = previous_loaded_at) AS a
    FULL JOIN (SELECT * FROM sides WHERE moment = loaded_at) AS b
        USING (source_file, loaded_at, previous_loaded_at, code, payer_name, plan_name)
    WHERE a.rate IS DISTINCT FROM b.rate"""

FILE_FRESHNESS = rf"""
    WITH stated AS (
        SELECT source_file, logged_at, {trimmed("last_updated_on")} AS wording,
               CASE WHEN regexp_matches(wording, '^\d{{4}}-\d\d-\d\d($|[ T])') THEN wording[:10]
                    WHEN regexp_full_match(wording, '\d\d?/\d\d?/\d{{4}}')
                    THEN regexp_replace(wording, '(.*)/(.*)/(.*)', '\3-\1-\2') END AS day_text
        FROM hospital_metadata WHERE source_file IS NOT NULL
    )
    SELECT source_file, last_seen, updated_on,
           CAST({utc_day("last_seen")} - updated_on AS INT) AS age_days, age_days > 365 AS stale,
           (SELECT count(*) FROM staged_charges AS c WHERE c.source_file = f.source_file)
               AS charge_rows
    FROM (
        SELECT source_file, max(logged_at) AS last_seen,
               max(try_cast(day_text AS DATE)) FILTER (day_text NOT LIKE '0000%') AS updated_on
        FROM stated GROUP BY source_file
    ) AS f"""
