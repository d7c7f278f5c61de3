"""CTEs and SQL fragments shared by the DuckDB queries. They assume a UTC session time zone."""

FIRST_SIGHTINGS_CTE = """
firsts AS (
    SELECT * FROM repo_sightings WHERE full_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY seen_at, sighting_id) = 1
)"""

NAMED_SIGHTINGS_CTE = """
named AS (
    SELECT DISTINCT *, date_trunc('minute', seen_at) AS tick
    FROM repo_sightings WHERE full_name IS NOT NULL
)"""

# Requires FIRST_SIGHTINGS_CTE.
TOKENS_CTE = """
tokens AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM (
        SELECT * EXCLUDE (description),
               regexp_extract_all(regexp_replace(description, '[^a-zA-Z ]', '', 'g'), '[^ ]+')
                   AS words
        FROM firsts
    )
)"""

# Requires TOKENS_CTE.
TOP_WORDS_CTE = """
leaders AS (
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word) AS word_rank,
           word, count(*) AS n
    FROM tokens GROUP BY lang, word QUALIFY word_rank <= 10
)"""

# Requires NAMED_SIGHTINGS_CTE.
PUSHED_CTE = """
pushed AS (
    SELECT tick, lang, count(DISTINCT full_name) AS pushed
    FROM named WHERE pushed_at BETWEEN tick AND tick + INTERVAL 60 SECOND GROUP BY ALL
)"""

# Requires PUSHED_CTE and build_ticks_sql().
LINE_CHART_SQL = """
SELECT tick, strftime(tick, '%H:%M:%S') AS time_label,
       coalesce(max(pushed) FILTER (lang = 'Python'), 0) AS python_pushed,
       coalesce(max(pushed) FILTER (lang = 'Java'), 0) AS java_pushed,
       coalesce(max(pushed) FILTER (lang = 'Go'), 0) AS go_pushed
FROM ticks LEFT JOIN pushed USING (tick) GROUP BY tick"""


def build_ticks_sql(table: str = "repo_sightings", time_col: str = "seen_at") -> str:
    """Build a CTE with one row per minute in a table's time range."""
    return f"""
ticks AS (
    SELECT unnest(generate_series(
        date_trunc('minute', min({time_col})), date_trunc('minute', max({time_col})), INTERVAL 1 MINUTE
    )) AS tick
    FROM {table}
)"""


def build_dashboard_sql(
    table: str = "repo_sightings", time_col: str = "seen_at"
) -> str:
    """Build the CTEs for the `repo_sightings` dashboard after the last tick of `table`."""
    return f"""{FIRST_SIGHTINGS_CTE}, {NAMED_SIGHTINGS_CTE}, {TOKENS_CTE}, {TOP_WORDS_CTE}, {PUSHED_CTE}, {build_ticks_sql(table, time_col)},
board AS (
    SELECT lang, coalesce(repos, 0) AS repos, coalesce(pushed, 0) AS pushed,
           coalesce(avg_stars, 0) AS avg_stars, top_words
    FROM (SELECT lang, count(*) AS repos, avg(stargazers_count) AS avg_stars FROM firsts GROUP BY 1)
    FULL JOIN (FROM pushed WHERE tick = (SELECT max(tick) FROM ticks)) USING (lang)
    LEFT JOIN (
        SELECT lang, string_agg('(' || word || ',' || n || ')', ',' ORDER BY word_rank) AS top_words
        FROM leaders GROUP BY 1
    ) USING (lang)
)"""


_TYPED_FIELDS_SQL = r"""
    record ->> 'full_name' AS full_name,
    CASE WHEN regexp_full_match(
        record ->> 'pushed_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ'
    ) THEN try_cast(record ->> 'pushed_at' AS TIMESTAMPTZ) END AS pushed_at,
    CASE WHEN regexp_full_match(record ->> 'stargazers_count', '-?\d+')
         THEN try_cast(record ->> 'stargazers_count' AS BIGINT) END AS stargazers_count,
    record ->> 'description' AS description,
    CASE WHEN full_name IS NULL THEN 'no_name'
         WHEN pushed_at IS NULL AND (record ->> 'pushed_at') IS NOT NULL THEN 'bad_time'
         WHEN stargazers_count IS NULL AND (record ->> 'stargazers_count') IS NOT NULL
         THEN 'bad_stars' END AS fault"""

FEED_RECORDS_CTE = f"""
parsed_lines AS (
    SELECT DISTINCT line_id, received_at, try_cast(line AS JSON) AS doc FROM feed_lines
),
members AS (
    SELECT line_id, received_at, unnest(json_keys(doc)) AS lang,
           generate_subscripts(json_keys(doc), 1) AS array_no, unnest(doc -> '$.*') AS member
    FROM parsed_lines
),
checked_lines AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AND line_id NOT IN (
        SELECT line_id FROM members
        WHERE json_type(member) <> 'ARRAY'
           OR len(list_filter(json_type(member, '$[*]'), lambda t: t <> 'OBJECT')) > 0
    ) AND list_unique(json_keys(doc)) = len(json_keys(doc)) AS good
    FROM parsed_lines
),
arrays AS (FROM members SEMI JOIN (FROM checked_lines WHERE good) USING (line_id)),
records AS (
    SELECT * EXCLUDE (member, record), {_TYPED_FIELDS_SQL}
    FROM (
        SELECT *, unnest(member -> '$[*]') AS record,
               generate_subscripts(member -> '$[*]', 1) AS record_no
        FROM arrays
    )
)"""

PAGE_ITEMS_CTE = f"""
requests AS (
    SELECT DISTINCT * EXCLUDE (body), try_cast(body AS JSON) AS doc,
           coalesce(json_type(doc, '$.items') = 'ARRAY', false) AS good
    FROM search_pages
),
items AS (
    SELECT *, {_TYPED_FIELDS_SQL}
    FROM (
        SELECT * EXCLUDE (doc), unnest(doc -> '$.items[*]') AS record,
               generate_subscripts(doc -> '$.items[*]', 1) AS item_no
        FROM requests WHERE good
    )
),
first_items AS (
    FROM items WHERE full_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY fetched_at, page_id, item_no) = 1
)"""

VALID_POSTS_CTE = """
usable AS (
    SELECT *, doc ->> '$.LanguageName[*]' AS langs
    FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS doc FROM dashboard_posts)
    WHERE json_type(doc, '$.LanguageName') = 'ARRAY'
),
latest AS (
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY board_id ORDER BY posted_at DESC, post_id DESC) = 1
)"""

# Requires VALID_POSTS_CTE.
RUNS_CTE = """
runs AS (
    SELECT *, 1 + count(*) FILTER (fell) OVER (PARTITION BY board_id ORDER BY place) AS run_no
    FROM (
        SELECT *, row_number() OVER posts AS place, total < lag(total) OVER posts AS fell
        FROM (
            SELECT *, coalesce(list_sum(try_cast(doc ->> '$.countrepository[*]' AS BIGINT[])), 0)
                AS total
            FROM usable
        )
        WINDOW posts AS (PARTITION BY board_id ORDER BY posted_at, total, post_id)
    )
)"""


def build_posted_metric_sql(
    metric_key: str, lang: str, sql_type: str = "BIGINT"
) -> str:
    """Build SQL that reads a valid post's metric array at a language's first index, 0 if missing."""
    element_sql = f"(doc ->> '$.{metric_key}[*]')[list_position(langs, {lang})]"
    return f"coalesce(try_cast({element_sql} AS {sql_type}), 0)"
