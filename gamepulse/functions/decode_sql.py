"""The decoding rules restated as DuckDB SQL, used to test the Spark plans.

Each constant asks the same question of views named after the tables
(``responses``, ``game_information``, ...). The CTE pieces build on each
other the way the Spark functions do.
"""

# Count answers, one per landed call, with their first reason code (NULL when valid).
CLASSIFIED_COUNTS_SQL = """
SELECT run_id, appid, fetched_at, player_count,
  CASE WHEN status IS NULL THEN 'transport_error'
       WHEN status >= 400 THEN 'http_error'
       WHEN NOT valid_json THEN 'bad_json'
       WHEN player_count IS NULL THEN 'no_count'
  END AS reason
FROM (
  SELECT run_id, appid, fetched_at, status,
    coalesce(json_valid(body), false) AS valid_json,
    CASE WHEN json_valid(body)
          AND json_type(body, '$.response.player_count') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(body, '$.response.player_count') AS HUGEINT)
              BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract_string(body, '$.response.player_count') AS INTEGER)
    END AS player_count
  FROM (SELECT DISTINCT run_id, appid, fetched_at, status, body FROM responses WHERE endpoint = 'count')
)
"""

DECODE_PLAYER_COUNT_SQL = f"""
SELECT run_id, appid, fetched_at, player_count FROM ({CLASSIFIED_COUNTS_SQL}) WHERE reason IS NULL
"""

# Details answers, one per landed call, with their first reason code and the raw data object.
_DETAILS_ENTRIES_SQL = """
SELECT run_id, appid, fetched_at, status, valid_json,
  coalesce(json_type(entry, '$.success') = 'BOOLEAN'
           AND json_extract_string(entry, '$.success') = 'true', false) AS success,
  json_extract(entry, '$.data') AS data
FROM (
  SELECT run_id, appid, fetched_at, status,
    coalesce(json_valid(body), false) AS valid_json,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
         THEN json_extract(body, '$."' || CAST(appid AS VARCHAR) || '"') END AS entry
  FROM (SELECT DISTINCT run_id, appid, fetched_at, status, body FROM responses WHERE endpoint = 'details')
)
"""

CLASSIFIED_DETAILS_SQL = f"""
SELECT run_id, appid, fetched_at, data,
  CASE WHEN status IS NULL THEN 'transport_error'
       WHEN status >= 400 THEN 'http_error'
       WHEN NOT valid_json THEN 'bad_json'
       WHEN NOT success THEN 'not_found'
       WHEN json_type(data) IS DISTINCT FROM 'OBJECT' THEN 'empty_details'
       WHEN len(json_keys(data)) = 0 THEN 'empty_details'
  END AS reason
FROM ({_DETAILS_ENTRIES_SQL})
"""

DECODE_GAME_DETAILS_SQL = f"""
SELECT run_id, appid, fetched_at,
  json_extract_string(data, '$.name') AS name,
  CASE WHEN json_type(data, '$.developers') = 'ARRAY'
       THEN CAST(json_extract(data, '$.developers') AS VARCHAR[]) END AS developers,
  CASE WHEN json_type(data, '$.publishers') = 'ARRAY'
       THEN CAST(json_extract(data, '$.publishers') AS VARCHAR[]) END AS publishers,
  CASE WHEN json_type(data, '$.release_date') = 'OBJECT'
       THEN json_extract_string(data, '$.release_date.date') END AS release_date_text,
  CASE WHEN json_type(data, '$.price_overview.final') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(data, '$.price_overview.final') AS BIGINT) END AS price_final,
  CASE WHEN json_type(data, '$.genres') = 'ARRAY'
       THEN list_transform(CAST(json_extract(data, '$.genres') AS JSON[]),
                           lambda g: json_extract_string(g, '$.description')) END AS genres
FROM ({CLASSIFIED_DETAILS_SQL}) WHERE reason IS NULL
"""


def _credits(col: str) -> str:
    return f"coalesce(array_to_string(list_filter({col}, lambda x: x IS NOT NULL), ', '), '')"


_CLEAN_DATE = r"regexp_replace(regexp_replace(release_date_text, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')"
_DATE_SHAPE = "'^([0-9]{1,2}) ([A-Za-z]{3}), ([0-9]{4})$'"

RELEASE_DATE_EXPR_SQL = f"""
CASE WHEN regexp_matches({_CLEAN_DATE}, {_DATE_SHAPE})
     THEN CAST(try_strptime(
            regexp_extract({_CLEAN_DATE}, {_DATE_SHAPE}, 1) || ' '
            || upper(left(regexp_extract({_CLEAN_DATE}, {_DATE_SHAPE}, 2), 1))
            || lower(right(regexp_extract({_CLEAN_DATE}, {_DATE_SHAPE}, 2), 2)) || ', '
            || regexp_extract({_CLEAN_DATE}, {_DATE_SHAPE}, 3), '%d %b, %Y') AS DATE)
END
"""

PRICE_EXPR_SQL = """
CASE WHEN price_final IS NULL THEN CAST(0 AS DECIMAL(6,2))
     WHEN price_final <= 999999 THEN TRY_CAST(CAST(price_final AS DECIMAL(20,0)) * 0.01 AS DECIMAL(6,2))
END
"""

JOIN_CREDITS_SQL = f"""
SELECT run_id, appid, {_credits('developers')} AS developer, {_credits('publishers')} AS publisher
FROM ({DECODE_GAME_DETAILS_SQL})
"""

PARSE_RELEASE_DATE_SQL = f"""
SELECT run_id, appid, release_date_text, {RELEASE_DATE_EXPR_SQL} AS release_date
FROM ({DECODE_GAME_DETAILS_SQL})
"""

CENTS_TO_PRICE_SQL = f"""
SELECT run_id, appid, {PRICE_EXPR_SQL} AS price, coalesce(price_final > 999999, false) AS overflow
FROM ({DECODE_GAME_DETAILS_SQL})
"""

# Normalised catalogue rows with the answer's genres (for the insert queries).
GAME_CANDIDATES_SQL = f"""
SELECT run_id, appid AS game_id, fetched_at, name,
  {_credits('developers')} AS developer, {_credits('publishers')} AS publisher,
  {RELEASE_DATE_EXPR_SQL} AS release_date, {PRICE_EXPR_SQL} AS price, genres
FROM ({DECODE_GAME_DETAILS_SQL})
WHERE price_final IS NULL OR price_final <= 999999
"""

NORMALIZE_GAMES_SQL = f"""
SELECT run_id, game_id, fetched_at, name, developer, publisher, release_date, price
FROM ({GAME_CANDIDATES_SQL})
"""

EXPLODE_GENRES_SQL = f"""
SELECT run_id, game_id, CAST(position AS INTEGER) AS position, genre FROM (
  SELECT run_id, appid AS game_id, unnest(genres) AS genre,
         unnest(generate_series(1, len(genres))) AS position
  FROM ({DECODE_GAME_DETAILS_SQL}) WHERE len(genres) > 0
)
"""

DISTINCT_GAME_GENRES_SQL = f"""
SELECT DISTINCT game_id, genre FROM ({EXPLODE_GENRES_SQL}) WHERE genre IS NOT NULL
"""


def genre_id_sql(game_col: str, genre_col: str) -> str:
    """SHA-256 of "{game}:{genre}" as a 256-bit integer, modulo 10^9, folded in 32-bit chunks."""
    digest = f"sha256(CAST({game_col} AS VARCHAR) || ':' || {genre_col})"
    return (
        f"list_reduce([CAST(('0x' || substr({digest}, i * 8 + 1, 8)) AS BIGINT) FOR i IN range(8)],"
        " lambda a, b: (a * 4294967296 + b) % 1000000000, 0)"
    )


GENRE_ID_SQL = f"""
SELECT game_id, genre, {genre_id_sql('game_id', 'genre')} AS genre_id FROM ({DISTINCT_GAME_GENRES_SQL})
"""

DROP_EMPTY_PAYLOADS_SQL = f"""
SELECT run_id, appid, 'count' AS endpoint FROM ({DECODE_PLAYER_COUNT_SQL})
UNION
SELECT run_id, appid, 'details' AS endpoint FROM ({DECODE_GAME_DETAILS_SQL})
"""

DEDUPE_RESPONSES_SQL = """
SELECT DISTINCT run_id, appid, endpoint, fetched_at, status, body, error FROM responses
"""

HOUR_BUCKET_SQL = f"""
SELECT run_id, appid, CAST(timezone('UTC', fetched_at) AS DATE) AS date,
       CAST(hour(timezone('UTC', fetched_at)) AS INTEGER) AS hour
FROM ({DECODE_PLAYER_COUNT_SQL})
"""

FIRST_SAMPLE_PER_HOUR_SQL = f"""
SELECT game_id, date, hour, playercount, run_id, fetched_at FROM (
  SELECT appid AS game_id, CAST(timezone('UTC', fetched_at) AS DATE) AS date,
         CAST(hour(timezone('UTC', fetched_at)) AS INTEGER) AS hour,
         player_count AS playercount, run_id, fetched_at
  FROM ({DECODE_PLAYER_COUNT_SQL})
) QUALIFY row_number() OVER (PARTITION BY game_id, date, hour ORDER BY fetched_at, run_id) = 1
"""

WATCHLIST_SCAN_SQL = r"""
SELECT DISTINCT TRY_CAST(regexp_replace(appid, '^\s+|\s+$', '', 'g') AS BIGINT) AS appid
FROM watchlist
WHERE regexp_matches(regexp_replace(appid, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
  AND TRY_CAST(regexp_replace(appid, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL
"""

WEEKDAY_NUMBER_SQL = """
SELECT DISTINCT date, CAST(dayofweek(date) AS INTEGER) AS weekday FROM playercount
"""

WEEKDAY_NAME_SQL = """
SELECT DISTINCT date, strftime(date, '%A') AS weekday_name FROM playercount
"""

TABLE_SCAN_SQL = "SELECT game_id, hour, date, playercount FROM playercount"

NEW_GAMES_SQL = """
SELECT DISTINCT appid AS game_id FROM responses r
WHERE appid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM game_information g WHERE g.game_id = r.appid)
"""

# First valid catalogue row of each app id not yet stored.
WINNERS_SQL = f"""
SELECT * FROM ({GAME_CANDIDATES_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM game_information g WHERE g.game_id = c.game_id)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at, run_id) = 1
"""

INSERT_GAMES_SQL = f"""
SELECT game_id, name, developer, publisher, release_date, price FROM ({WINNERS_SQL})
"""

INSERT_GENRES_SQL = f"""
SELECT {genre_id_sql('game_id', 'genre')} AS genre_id, game_id, genre FROM (
  SELECT DISTINCT game_id, unnest(genres) AS genre FROM ({WINNERS_SQL}) WHERE len(genres) > 0
) p
WHERE genre IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM game_genres s WHERE s.game_id = p.game_id AND s.genre = p.genre)
"""

# Valid counts with kept = the game is stored, or added at or before the count's run.
MARKED_COUNTS_SQL = f"""
SELECT c.run_id, c.appid, c.fetched_at, c.player_count,
  (g.game_id IS NOT NULL OR (w.game_id IS NOT NULL AND w.run_id <= c.run_id)) AS kept
FROM ({DECODE_PLAYER_COUNT_SQL}) c
LEFT JOIN game_information g ON g.game_id = c.appid
LEFT JOIN ({WINNERS_SQL}) w ON w.game_id = c.appid
"""

ENFORCE_GAME_REFERENCE_SQL = f"SELECT run_id, appid, kept FROM ({MARKED_COUNTS_SQL})"

# The first accepted count of each game and hour, stored or not.
ACCEPTED_SAMPLES_SQL = f"""
SELECT appid AS game_id, CAST(timezone('UTC', fetched_at) AS DATE) AS date,
       CAST(hour(timezone('UTC', fetched_at)) AS INTEGER) AS hour, player_count AS playercount
FROM ({MARKED_COUNTS_SQL}) WHERE kept
QUALIFY row_number() OVER (PARTITION BY game_id, date, hour ORDER BY fetched_at, run_id) = 1
"""

INSERT_SAMPLES_SQL = f"""
SELECT game_id, hour, date, playercount FROM ({ACCEPTED_SAMPLES_SQL}) s
WHERE NOT EXISTS (
  SELECT 1 FROM playercount p WHERE p.game_id = s.game_id AND p.date = s.date AND p.hour = s.hour
)
"""

ROW_REJECTS_SQL = f"""
SELECT run_id, appid, 'count' AS endpoint, reason FROM ({CLASSIFIED_COUNTS_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT run_id, appid, 'details', reason FROM ({CLASSIFIED_DETAILS_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT run_id, appid, 'details', 'price_overflow' FROM ({DECODE_GAME_DETAILS_SQL}) WHERE price_final > 999999
UNION ALL
SELECT run_id, appid, 'details', 'bad_genre' FROM ({DECODE_GAME_DETAILS_SQL})
WHERE len(list_filter(genres, lambda g: g IS NULL)) > 0
"""

INGEST_REJECTS_SQL = f"""
SELECT DISTINCT run_id, appid, endpoint, reason FROM (
  {ROW_REJECTS_SQL}
  UNION ALL
  SELECT run_id, appid, 'count', 'unknown_game' FROM ({MARKED_COUNTS_SQL}) WHERE NOT kept
)
"""

REJECT_SUMMARY_SQL = f"""
SELECT endpoint, reason, count(DISTINCT (run_id, appid)) AS rejects, count(DISTINCT appid) AS games
FROM ({INGEST_REJECTS_SQL}) GROUP BY endpoint, reason
"""

STREAM_REJECT_COUNTS_SQL = f"""
SELECT endpoint, reason, count(DISTINCT (run_id, appid)) AS rejects
FROM ({ROW_REJECTS_SQL}) GROUP BY endpoint, reason
"""

RUN_HEALTH_SQL = f"""
WITH calls AS (SELECT DISTINCT run_id, appid, endpoint, fetched_at FROM responses),
vc AS (SELECT run_id, count(*) AS n FROM ({DECODE_PLAYER_COUNT_SQL}) GROUP BY run_id),
vd AS (SELECT run_id, count(*) AS n FROM ({DECODE_GAME_DETAILS_SQL}) GROUP BY run_id)
SELECT c.run_id, min(c.fetched_at) AS started_at, max(c.fetched_at) AS finished_at,
  count(*) FILTER (WHERE c.endpoint = 'count') AS counts,
  coalesce(any_value(vc.n), 0) AS valid_counts,
  count(*) FILTER (WHERE c.endpoint = 'details') AS details,
  coalesce(any_value(vd.n), 0) AS valid_details,
  count(DISTINCT c.appid) AS games
FROM calls c LEFT JOIN vc ON vc.run_id = c.run_id LEFT JOIN vd ON vd.run_id = c.run_id
GROUP BY c.run_id
"""

WATCHLIST_STATUS_SQL = f"""
WITH ids AS ({WATCHLIST_SCAN_SQL}),
polls AS (SELECT appid, count(DISTINCT run_id) AS n FROM responses WHERE endpoint = 'count' GROUP BY appid),
samples AS (SELECT game_id, count(*) AS n FROM playercount GROUP BY game_id)
SELECT ids.appid,
  EXISTS (SELECT 1 FROM game_information g WHERE g.game_id = ids.appid) AS stored,
  coalesce(polls.n, 0) AS polls, coalesce(samples.n, 0) AS samples
FROM ids LEFT JOIN polls ON polls.appid = ids.appid LEFT JOIN samples ON samples.game_id = ids.appid
"""

CATALOGUE_PRICE_DRIFT_SQL = f"""
WITH latest AS (
  SELECT c.game_id, c.price, c.fetched_at FROM ({GAME_CANDIDATES_SQL}) c
  WHERE EXISTS (SELECT 1 FROM game_information g WHERE g.game_id = c.game_id)
  QUALIFY row_number() OVER (PARTITION BY c.game_id ORDER BY c.fetched_at DESC, c.run_id DESC) = 1
)
SELECT l.game_id, g.price AS stored_price, l.price AS current_price, l.fetched_at
FROM latest l JOIN game_information g ON g.game_id = l.game_id
WHERE l.price IS DISTINCT FROM g.price
"""
