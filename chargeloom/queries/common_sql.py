"""Common table expressions for the DuckDB statements in the ``*_sql`` modules.

Those statements say, without regard for scale, what the queries beside them must return. The
library never runs them; the tests do.
"""

from chargeloom.columns import AMOUNT_COLUMNS
from chargeloom.functions.payer_names import STOP_WORDS

WHITE_SPACE = r"[\t-\r\x{85}\pZ]"


def trimmed(text: str) -> str:
    """``text`` without Unicode white space at either end."""
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def utc_day(timestamp: str) -> str:
    """The date of ``timestamp`` in UTC."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def normalize_name_sql(name: str) -> str:
    """The normal form of a payer name."""
    words = rf"regexp_extract_all(lower(coalesce({name}, '')), '[\pL\pN]+')"
    kept = f"list_filter({words}, lambda word: word NOT IN {STOP_WORDS})"
    return _join_words(f"list_sort(list_distinct({kept}))")


def scored_pairs(forms: str, entries: str) -> str:
    """Each ``payer_norm`` of ``forms`` scored and ranked against each of the ``entries``."""
    rest = "list_filter({}, lambda word: NOT list_contains(shared, word))"
    return f"""
        SELECT payer_norm, entry_no, display_name, score, CAST(row_number() OVER (
                   PARTITION BY payer_norm ORDER BY score DESC, entry_no) AS INT) AS candidate_rank
        FROM (
            SELECT *, CASE WHEN y = '' THEN 0 ELSE greatest(
                200 * ({_common_subsequence_length("x", "y")}) / (length(x) + length(y)),
                200 * length(s) / (length(s) + length(x)),
                200 * length(s) / (length(s) + length(y))) END AS score
            FROM (
                SELECT *, {_join_words("shared")} AS s,
                       {_join_words(f"shared || {rest.format('own')}")} AS x,
                       {_join_words(f"shared || {rest.format('other')}")} AS y
                FROM (
                    SELECT f.payer_norm, entry_no, display_name,
                           string_split(f.payer_norm, ' ') AS own,
                           string_split(e.payer_norm, ' ') AS other,
                           list_sort(list_intersect(own, other)) AS shared
                    FROM {forms} AS f JOIN {entries} AS e ON f.payer_norm != ''
                )
            )
        )"""


def _join_words(words: str) -> str:
    return f"coalesce(array_to_string({words}, ' '), '')"


def _common_subsequence_length(left: str, right: str) -> str:
    """The bit-vector algorithm of Crochemore et al. (2001); ``right`` has under 126 characters."""
    full = f"((CAST(1 AS HUGEINT) << length({right})) - 1)"
    places = f"""list_transform(string_split({left}, ''), lambda letter: list_sum(list_transform(
        string_split({right}, ''), lambda other_letter, place:
            CAST(letter = other_letter AS HUGEINT) << (place - 1))))"""
    step = f"((state + (state & hits)) | (state - (state & hits))) & {full}"
    return f"length({right}) - bit_count(list_reduce({places}, lambda state, hits: {step}, {full}))"


def _parse_amount(text: str) -> str:
    pattern = r"'^\$?(-?[0-9]{1,13}(\.[0-9]{1,5}|$))[0-9]*$'"
    return f"CAST(nullif(regexp_extract({trimmed(text)}, {pattern}, 1), '') AS DECIMAL(18, 4))"


def _valid_amount_or_null(amount: str) -> str:
    return f"CASE WHEN {amount} > 0 AND {amount} < 999999999 THEN {amount} END"


# typed: the charges with their amounts. usable: the same, with unusable amounts as null.
AMOUNTS = f"""
    typed AS (
        SELECT *, {", ".join(f"{_parse_amount(text)} AS {name}" for name, text in AMOUNT_COLUMNS.items())}
        FROM staged_charges
    ),
    usable AS (
        SELECT * REPLACE ({", ".join(f"{_valid_amount_or_null(name)} AS {name}" for name in AMOUNT_COLUMNS)}),
               {_valid_amount_or_null("dollar")} AS price, CAST({_valid_amount_or_null("dollar")} * 10000 AS BIGINT) AS units
        FROM typed
    )"""

# dictionary: the settled lists. spellings and candidates cover both charges and hand reviews.
MATCHES = f"""
    dictionary AS (
        SELECT kind, {normalize_name_sql("spelling")} AS payer_norm, arg_max(name, number) AS display_name,
               min(number) AS entry_no, count(*) AS entries
        FROM (
            SELECT 'canon' AS kind, list_no AS number, display_name AS spelling,
                   display_name AS name
            FROM payer_canon
            UNION ALL SELECT 'rule', rule_no, spelling, display_name FROM payer_rules
        )
        GROUP BY 1, 2
    ),
    spellings AS (
        SELECT payer_name, {normalize_name_sql("payer_name")} AS payer_norm, count(source_file) AS charge_rows
        FROM (
            SELECT payer_name, source_file FROM staged_charges
            UNION ALL SELECT payer_name, NULL FROM payer_reviews
        )
        WHERE payer_name IS NOT NULL GROUP BY payer_name
    ),
    forms AS (SELECT DISTINCT payer_norm FROM spellings),
    canon AS (SELECT * FROM dictionary WHERE kind = 'canon'),
    candidates AS ({scored_pairs("forms", "canon")}),
    matches AS (
        SELECT s.*, c.display_name AS nearest_payer, c.score, r.display_name AS ruled,
               CASE WHEN ruled IS NOT NULL THEN 'rule' WHEN c.score >= 90 THEN 'fuzzy'
                    ELSE 'none' END AS matched_by,
               CASE matched_by WHEN 'rule' THEN ruled WHEN 'fuzzy' THEN nearest_payer END
                   AS payer_canonical,
               CAST(CASE matched_by WHEN 'rule' THEN 100 WHEN 'fuzzy' THEN floor(c.score) ELSE 0 END
                    AS INT) AS match_score
        FROM spellings AS s
        LEFT JOIN dictionary AS r ON r.kind = 'rule' AND r.payer_norm = s.payer_norm
        LEFT JOIN candidates AS c ON c.candidate_rank = 1 AND c.payer_norm = s.payer_norm
    )"""

# paid: the usable amounts with their standard payer.
AMOUNTS_BY_PAYER = f"""
    {AMOUNTS}, {MATCHES},
    paid AS (
        SELECT u.*, payer_canonical, coalesce(payer_canonical, '(unmatched)') AS payer
        FROM usable AS u LEFT JOIN matches USING (payer_name)
    )"""
