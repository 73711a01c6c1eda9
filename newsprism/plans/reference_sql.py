"""Reference SQL for DuckDB, stating what the jobs return over the same tables.

Each constant is a complete query over views named after the input tables
(articles_raw, feed_pages, topic_lexicon, gazetteer, word_classes,
prior_dimensions).  They are written independently of the Spark code, by
brute force where that is simplest (every token against every keyword, every
span against every other span), and the tests compare the jobs with them.
Instants are returned as UTC TIMESTAMP values.
"""

# Letters-and-digits token pattern, the same rule as the Spark code.
_TOKEN = r"'[\p{L}\p{N}]+'"

# A valid publication time: date, optional time with optional fraction, optional zone.
_TIME_TEXT = (
    r"'^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$'"
)


def with_published_ts(relation: str) -> str:
    """A subquery adding ``published_ts``: the UTC instant of published_at, NULL when invalid."""
    return f"""(
    SELECT * EXCLUDE (_p),
           CASE WHEN _p.d <> '' AND CAST(coalesce(nullif(_p.h, ''), '00') AS INTEGER) < 24
                     AND CAST(coalesce(nullif(substr(_p.z, 2, 2), ''), '00') AS INTEGER) <= 18
                THEN try_cast(_p.d || ' ' || coalesce(nullif(_p.h, ''), '00') || ':' || coalesce(nullif(_p.mi, ''), '00')
                              || ':' || coalesce(nullif(_p.s, ''), '00') || '.' || rpad(_p.f, 6, '0') AS TIMESTAMP)
                     - to_minutes(CASE WHEN _p.z IN ('', 'Z') THEN 0
                                       ELSE (CASE WHEN substr(_p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                                            * (CAST(substr(_p.z, 2, 2) AS BIGINT) * 60 + CAST(substr(_p.z, 5, 2) AS BIGINT)) END)
           END AS published_ts
    FROM (SELECT *, regexp_extract(regexp_replace(published_at, '^\\s+|\\s+$', '', 'g'), {_TIME_TEXT},
                                   ['d', 'h', 'mi', 's', 'f', 'z']) AS _p
          FROM {relation}))"""


_ARTICLES = f"""
articles AS (
    SELECT id, title, url, image_url, news_site, summary, published_at, updated_at, featured,
           list_transform(authors, lambda a: CASE WHEN a IS NULL THEN NULL ELSE struct_pack(name := a.name) END) AS authors,
           type, batch_id, line_no, published_ts
    FROM {with_published_ts("(SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id, line_no) AS rn FROM articles_raw)")}
    WHERE rn = 1
)"""

_LINES = f"""
lines AS (SELECT * FROM {with_published_ts("articles_raw")})"""

_TOKENS = f"""
tokens AS (
    SELECT id, unnest(tk) AS token, generate_subscripts(tk, 1) - 1 AS pos
    FROM (SELECT id, regexp_extract_all(summary, {_TOKEN}) AS tk FROM articles)
)"""

_CATEGORIES = """
categories AS (SELECT category, min(priority) AS prio FROM topic_lexicon GROUP BY category)"""

_SUBSTRING_HITS = f"""
substring_hits AS (
    SELECT t.id, l.category, count(*) AS score
    FROM tokens t JOIN topic_lexicon l
      ON regexp_full_match(l.keyword, '[\\p{{L}}\\p{{N}}]*') AND contains(lower(t.token), lower(l.keyword))
    GROUP BY t.id, l.category
)"""

_SCORES = """
scores AS (
    SELECT a.id, c.category, c.prio, coalesce(h.score, 0) AS score
    FROM articles a CROSS JOIN categories c
    LEFT JOIN substring_hits h ON h.id = a.id AND h.category = c.category
    WHERE a.summary IS NOT NULL AND a.summary <> ''
)"""

_TOPIC = """
topic AS (
    SELECT a.id,
           CASE WHEN a.summary IS NULL OR a.summary = '' THEN '' ELSE w.category END AS category,
           CASE WHEN a.summary IS NULL OR a.summary = '' THEN NULL ELSE w.score END AS best_score
    FROM articles a LEFT JOIN (
        SELECT id, category, score FROM (
            SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, prio, category) AS rn FROM scores)
        WHERE rn = 1) w ON w.id = a.id
)"""

_SPANS = f"""
gaz AS (SELECT DISTINCT phrase, label, regexp_extract_all(phrase, {_TOKEN}) AS pt FROM gazetteer),
article_tokens AS (SELECT id, regexp_extract_all(summary, {_TOKEN}) AS tk FROM articles),
spans AS (
    SELECT atk.id, r.i AS s, len(g.pt) AS m, g.phrase, g.label
    FROM article_tokens atk JOIN gaz g ON len(g.pt) > 0 AND len(g.pt) <= len(atk.tk),
         LATERAL (SELECT unnest(range(1, len(atk.tk) - len(g.pt) + 2)) AS i) r
    WHERE atk.tk[r.i : r.i + len(g.pt) - 1] = g.pt
),
kept AS (
    SELECT * FROM spans a
    WHERE NOT EXISTS (
        SELECT 1 FROM spans b WHERE b.id = a.id AND b.s <= a.s AND b.s + b.m >= a.s + a.m AND b.m > a.m)
)"""


def _entity_list(label: str, column: str) -> str:
    return f"""
{column}_list AS (
    SELECT a.id,
           CASE WHEN a.summary IS NULL OR a.summary = '' THEN ''
                ELSE coalesce(array_to_string(list_sort(list_distinct(list(k.phrase) FILTER (WHERE k.phrase IS NOT NULL))), ', '), '')
           END AS {column}
    FROM articles a LEFT JOIN kept k ON k.id = a.id AND k.label = '{label}'
    GROUP BY a.id, a.summary
)"""


_KEYWORDS = """
keyword_list AS (
    SELECT a.id,
           CASE WHEN a.summary IS NULL OR a.summary = '' THEN ''
                ELSE coalesce(array_to_string(list_sort(list_distinct(list(t.token) FILTER (WHERE t.token IS NOT NULL))), ', '), '')
           END AS key_words
    FROM articles a LEFT JOIN tokens t
      ON t.id = a.id AND lower(t.token) IN (SELECT word FROM word_classes WHERE pos IN ('NOUN', 'ADJ'))
    GROUP BY a.id, a.summary
)"""

_FILLED = """
filled AS (
    SELECT a.id,
           CASE WHEN o.entity_company = '' THEN 'None' ELSE o.entity_company END AS entity_company,
           CASE WHEN p.entity_people = '' THEN 'None' ELSE p.entity_people END AS entity_people,
           CASE WHEN l.entity_place = '' THEN 'None' ELSE l.entity_place END AS entity_place,
           CASE WHEN k.key_words = '' THEN 'None' ELSE k.key_words END AS key_words,
           tp.category
    FROM articles a
    JOIN entity_company_list o ON o.id = a.id
    JOIN entity_people_list p ON p.id = a.id
    JOIN entity_place_list l ON l.id = a.id
    JOIN keyword_list k ON k.id = a.id
    JOIN topic tp ON tp.id = a.id
)"""

_ENRICHED = """
enriched AS (
    SELECT a.id, a.summary, a.news_site, a.published_at, a.updated_at, a.title, a.type,
           u.au.name AS author_name,
           f.entity_company, f.entity_people, f.entity_place, f.key_words, f.category, a.published_ts
    FROM articles a JOIN filled f ON f.id = a.id,
         LATERAL (SELECT unnest(a.authors) AS au) u
)"""

_TEXT_CTES = ",".join(
    [
        _ARTICLES,
        _TOKENS,
        _CATEGORIES,
        _SUBSTRING_HITS,
        _SCORES,
        _TOPIC,
        _SPANS,
        _entity_list("ORG", "entity_company"),
        _entity_list("PERSON", "entity_people"),
        _entity_list("LOC", "entity_place"),
        _KEYWORDS,
        _FILLED,
        _ENRICHED,
    ]
)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_DIMS = """
dim_author AS (SELECT author_name, row_number() OVER (ORDER BY author_name NULLS FIRST) AS author_id
               FROM (SELECT DISTINCT author_name FROM enriched)),
dim_site AS (SELECT news_site, row_number() OVER (ORDER BY news_site NULLS FIRST) AS site_id
             FROM (SELECT DISTINCT news_site FROM enriched)),
dim_category AS (SELECT category, row_number() OVER (ORDER BY category NULLS FIRST) AS category_id
                 FROM (SELECT DISTINCT category FROM enriched)),
keyed AS (
    SELECT e.id, da.author_id, ds.site_id, dc.category_id
    FROM enriched e
    JOIN dim_author da ON da.author_name = e.author_name
    JOIN dim_site ds ON ds.news_site = e.news_site
    JOIN dim_category dc ON dc.category = e.category
),
fact AS (
    SELECT author_id, site_id, category_id, count(*) AS author_count,
           count(*) OVER (PARTITION BY category_id) AS category_count,
           count(*) OVER (PARTITION BY site_id) AS site_count
    FROM keyed GROUP BY author_id, site_id, category_id
)"""

DEDUP_KEEP_FIRST = _with(_ARTICLES) + " SELECT * EXCLUDE (published_ts) FROM articles"

DUPLICATE_ID_REPORT = """
SELECT id, count(*) AS lines,
       count(DISTINCT updated_at) + max(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) AS versions,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(*) - count(DISTINCT (batch_id, line_no)) AS copies
FROM articles_raw GROUP BY id HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT = _with(_LINES) + f"""
SELECT batch_id, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(landed_at AT TIME ZONE 'UTC') - epoch_us(published_ts) > CAST(30 AS BIGINT) * 86400 * 1000000) AS late,
       count(*) FILTER (WHERE published_ts IS NULL) AS bad_date,
       min(landed_at AT TIME ZONE 'UTC') AS first_landed, max(landed_at AT TIME ZONE 'UTC') AS last_landed
FROM lines GROUP BY batch_id
"""

PARSE_TIMESTAMP = _with(_ARTICLES) + f" SELECT id, published_at, published_ts FROM articles"

DATE_PARTS = _with(_ARTICLES) + f"""
SELECT id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, date_trunc('month', ts) AS month_start
FROM (SELECT id, published_ts AS ts FROM articles)
"""

DATE_VALIDATION_QUARANTINE = _with(_ARTICLES) + f"""
SELECT id, published_at,
       CASE WHEN published_at IS NULL THEN 'missing'
            WHEN regexp_replace(published_at, '^\\s+|\\s+$', '', 'g') = '' THEN 'blank'
            ELSE 'malformed' END AS reason
FROM articles WHERE published_ts IS NULL
"""

SUMMARY_VALIDATION = _with(_ARTICLES) + f"""
SELECT id,
       CASE WHEN summary IS NULL THEN 'missing' WHEN summary = '' THEN 'empty'
            WHEN NOT regexp_matches(summary, '[\\p{{L}}\\p{{N}}]') THEN 'blank' ELSE 'ok' END AS status,
       CAST(length(summary) AS INTEGER) AS n_chars,
       CAST(coalesce(len(regexp_extract_all(summary, {_TOKEN})), 0) AS INTEGER) AS n_tokens
FROM articles
"""

JOIN_DISTINCT = _with(_ARTICLES) + """
SELECT id,
       coalesce(array_to_string(list_sort(list_distinct(list_filter(list_transform(authors, lambda a: a.name), lambda n: n IS NOT NULL))), ', '), '') AS author_names,
       CAST(coalesce(len(list_distinct(list_filter(list_transform(authors, lambda a: a.name), lambda n: n IS NOT NULL))), 0) AS INTEGER) AS n_names
FROM articles
"""

AUTHOR_NAME = _with(_ARTICLES) + " SELECT id, u.au.name AS author_name FROM articles, LATERAL (SELECT unnest(authors) AS au) u"

EXPLODE_AUTHORS = """
WITH firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id, line_no) AS rn FROM articles_raw)
    WHERE rn = 1)
SELECT id, CAST(u.pos - 1 AS INTEGER) AS author_pos, u.au.name AS author_name,
       u.au.socials.x AS x, u.au.socials.linkedin AS linkedin
FROM firsts, LATERAL (SELECT unnest(authors) AS au, generate_subscripts(authors, 1) AS pos) u
"""

TOKENIZE = _with(_ARTICLES, _TOKENS) + " SELECT id, CAST(pos AS INTEGER) AS pos, token, lower(token) AS token_lower FROM tokens"

TOPIC_SCORES = _with(_ARTICLES, _TOKENS, _CATEGORIES, _SUBSTRING_HITS, _SCORES) + " SELECT id, category, score FROM scores"

CLASSIFY_TOPIC = (
    _with(_ARTICLES, _TOKENS, _CATEGORIES, _SUBSTRING_HITS, _SCORES, _TOPIC) + " SELECT id, category, best_score FROM topic"
)

CLASSIFY_TOPIC_PHRASE = _with(
    _ARTICLES,
    _CATEGORIES,
    f"""
phrases AS (SELECT category, list_transform(regexp_extract_all(keyword, {_TOKEN}), lambda x: lower(x)) AS kt FROM topic_lexicon),
lowered AS (SELECT id, list_transform(regexp_extract_all(summary, {_TOKEN}), lambda x: lower(x)) AS lt
            FROM articles WHERE summary IS NOT NULL AND summary <> ''),
phrase_hits AS (
    SELECT w.id, p.category, count(*) AS score
    FROM lowered w JOIN phrases p ON len(p.kt) > 0 AND len(p.kt) <= len(w.lt),
         LATERAL (SELECT unnest(range(1, len(w.lt) - len(p.kt) + 2)) AS i) r
    WHERE w.lt[r.i : r.i + len(p.kt) - 1] = p.kt
    GROUP BY w.id, p.category
),
scores AS (
    SELECT a.id, c.category, c.prio, coalesce(h.score, 0) AS score
    FROM articles a CROSS JOIN categories c LEFT JOIN phrase_hits h ON h.id = a.id AND h.category = c.category
    WHERE a.summary IS NOT NULL AND a.summary <> ''
)""",
    _TOPIC,
) + " SELECT id, category, best_score FROM topic"

ENTITIES_ORG = _with(_ARTICLES, _SPANS, _entity_list("ORG", "entity_company")) + " SELECT * FROM entity_company_list"
ENTITIES_PERSON = _with(_ARTICLES, _SPANS, _entity_list("PERSON", "entity_people")) + " SELECT * FROM entity_people_list"
ENTITIES_PLACE = _with(_ARTICLES, _SPANS, _entity_list("LOC", "entity_place")) + " SELECT * FROM entity_place_list"
KEYWORDS = _with(_ARTICLES, _TOKENS, _KEYWORDS) + " SELECT * FROM keyword_list"

FILL_BLANK = "WITH " + _TEXT_CTES + " SELECT * FROM filled"

ENRICHED_ARTICLES = "WITH " + _TEXT_CTES + " SELECT * EXCLUDE (published_ts) FROM enriched"

ENRICH_KEEP_AUTHORLESS = "WITH " + _TEXT_CTES + """
SELECT * EXCLUDE (published_ts) FROM enriched
UNION ALL
SELECT a.id, a.summary, a.news_site, a.published_at, a.updated_at, a.title, a.type, NULL AS author_name,
       f.entity_company, f.entity_people, f.entity_place, f.key_words, f.category
FROM articles a JOIN filled f ON f.id = a.id
WHERE a.authors IS NULL OR len(a.authors) = 0
"""

_ENRICHED_PREFIX = "WITH " + _TEXT_CTES

DIM_AUTHOR = _ENRICHED_PREFIX + "," + _DIMS + " SELECT author_name, author_id FROM dim_author"
DIM_SITE = _ENRICHED_PREFIX + "," + _DIMS + " SELECT news_site, site_id FROM dim_site"
DIM_CATEGORY = _ENRICHED_PREFIX + "," + _DIMS + " SELECT category, category_id FROM dim_category"
DISTINCT_MEMBERS = _ENRICHED_PREFIX + " SELECT DISTINCT author_name AS member FROM enriched"
STAR_JOIN = _ENRICHED_PREFIX + "," + _DIMS + " SELECT id, author_id, site_id, category_id FROM keyed"
FACT_ARTICLES = _ENRICHED_PREFIX + "," + _DIMS + " SELECT * FROM fact"
FACT_ARTICLES_ROW_TOTALS = _ENRICHED_PREFIX + "," + _DIMS + """
SELECT author_id, site_id, category_id, author_count,
       sum(author_count) OVER (PARTITION BY category_id) AS category_count,
       sum(author_count) OVER (PARTITION BY site_id) AS site_count
FROM fact
"""
FACT_CATEGORY_COUNT = _ENRICHED_PREFIX + "," + _DIMS + " SELECT author_id, site_id, category_id, category_count FROM fact"
FACT_SITE_COUNT = _ENRICHED_PREFIX + "," + _DIMS + " SELECT author_id, site_id, category_id, site_count FROM fact"
DIMENSION_JOIN = _ENRICHED_PREFIX + "," + _DIMS + """
SELECT e.id, e.author_name, s.news_site AS member, s.site_id AS member_id FROM enriched e JOIN dim_site s ON s.news_site = e.news_site
"""

TREND_MONTH_OF_YEAR = _ENRICHED_PREFIX + f"""
SELECT CAST(month(published_ts) AS INTEGER) AS month, category, count(*) AS n FROM enriched GROUP BY ALL
"""
TREND_CALENDAR_MONTH = _ENRICHED_PREFIX + f"""
SELECT date_trunc('month', published_ts) AS month, category, count(*) AS n FROM enriched GROUP BY ALL
"""
ACTIVE_SOURCES = _ENRICHED_PREFIX + " SELECT news_site, count(*) AS n FROM enriched GROUP BY news_site"
INFLUENTIAL_SOURCES = (
    _ENRICHED_PREFIX + " SELECT news_site, count(*) AS n FROM enriched WHERE news_site IS NOT NULL GROUP BY news_site"
)
TREND_ORDERED = _ENRICHED_PREFIX + f"""
SELECT row_number() OVER (ORDER BY month NULLS FIRST, n DESC, category) AS pos, month, category, n
FROM (SELECT date_trunc('month', published_ts) AS month, category, count(*) AS n FROM enriched GROUP BY ALL)
"""
SOURCES_ORDERED = _ENRICHED_PREFIX + """
SELECT row_number() OVER (ORDER BY n DESC, news_site) AS pos, news_site, n
FROM (SELECT news_site, count(*) AS n FROM enriched WHERE news_site IS NOT NULL GROUP BY news_site)
"""
TOP_SOURCES = f"SELECT * FROM ({SOURCES_ORDERED}) WHERE pos <= 20"

CATEGORY_SHARE_BY_YEAR = _ENRICHED_PREFIX + f"""
SELECT year, category, n, n / sum(n) OVER (PARTITION BY year) AS share
FROM (SELECT CAST(year(published_ts) AS INTEGER) AS year, category, count(*) AS n FROM enriched GROUP BY ALL)
"""

_ARTICLE_TOPICS = ",".join([_ARTICLES, _TOKENS, _CATEGORIES, _SUBSTRING_HITS, _SCORES, _TOPIC])

TREND_ARTICLE_GRAIN = "WITH " + _ARTICLE_TOPICS + f"""
SELECT date_trunc('month', published_ts) AS month, t.category, count(DISTINCT a.id) AS n
FROM articles a JOIN topic t ON t.id = a.id GROUP BY ALL
"""

SITE_TOPIC_MIX = "WITH " + _ARTICLE_TOPICS + """
SELECT news_site, category, articles, articles / sum(articles) OVER (PARTITION BY news_site) AS share
FROM (SELECT a.news_site, t.category, count(DISTINCT a.id) AS articles FROM articles a JOIN topic t ON t.id = a.id GROUP BY ALL)
"""

SITE_MONTHLY_ACTIVITY = _with(_ARTICLES) + f"""
SELECT news_site, date_trunc('month', published_ts) AS month, count(DISTINCT id) AS articles FROM articles GROUP BY ALL
"""

AUTHOR_ACTIVITY = _with(_ARTICLES) + f"""
SELECT u.au.name AS author_name, count(DISTINCT id) AS articles, count(DISTINCT news_site) AS sites,
       min(published_ts) AS first_published, max(published_ts) AS last_published
FROM articles, LATERAL (SELECT unnest(authors) AS au) u
WHERE u.au.name IS NOT NULL GROUP BY u.au.name
"""

_ARTICLE_KEYWORDS = """
article_keywords AS (
    SELECT DISTINCT t.id, lower(t.token) AS keyword FROM tokens t
    WHERE lower(t.token) IN (SELECT word FROM word_classes WHERE pos IN ('NOUN', 'ADJ'))
)"""

KEYWORD_FREQUENCY_TOP = _with(_ARTICLES, _TOKENS, _ARTICLE_KEYWORDS) + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY articles DESC, keyword) AS pos, keyword, articles
    FROM (SELECT keyword, count(DISTINCT id) AS articles FROM article_keywords GROUP BY keyword))
WHERE pos <= 20
"""

LEXICON_COVERAGE = _with(
    _ARTICLES,
    _TOKENS,
    """
lex AS (SELECT DISTINCT category, keyword FROM topic_lexicon),
hits AS (
    SELECT l.category, l.keyword, t.id
    FROM lex l JOIN tokens t
      ON regexp_full_match(l.keyword, '[\\p{L}\\p{N}]*') AND contains(lower(t.token), lower(l.keyword))
    JOIN articles a ON a.id = t.id AND a.summary <> ''
)""",
) + """
SELECT l.category, l.keyword, count(h.id) AS hits, count(DISTINCT h.id) AS articles
FROM lex l LEFT JOIN hits h ON h.category = l.category AND h.keyword = l.keyword
GROUP BY l.category, l.keyword
"""

_ENTITIES = """
entities AS (SELECT DISTINCT id, label, phrase FROM kept WHERE label IN ('ORG', 'PERSON', 'LOC'))"""

ENTITY_MENTIONS_BY_MONTH = _with(_ARTICLES, _SPANS, _ENTITIES) + f"""
SELECT date_trunc('month', published_ts) AS month_start, e.label, e.phrase, count(DISTINCT e.id) AS articles
FROM entities e JOIN articles a ON a.id = e.id GROUP BY ALL
"""

ENTITY_COOCCURRENCE = _with(_ARTICLES, _SPANS, _ENTITIES) + """
SELECT x.label AS label_a, x.phrase AS phrase_a, y.label AS label_b, y.phrase AS phrase_b, count(DISTINCT x.id) AS articles
FROM entities x JOIN entities y ON x.id = y.id AND (x.label, x.phrase) < (y.label, y.phrase)
GROUP BY ALL
"""

APPROX_ARTICLES_PER_SITE_MONTH = _with(_LINES) + f"""
SELECT news_site, date_trunc('month', published_ts) AS month, CAST(count(DISTINCT id) AS DOUBLE) AS articles_est
FROM lines GROUP BY ALL
"""

APPROX_TOP_KEYWORDS = _with(_ARTICLES, _TOKENS, _ARTICLE_KEYWORDS) + """
SELECT keyword, CAST(count(DISTINCT id) AS DOUBLE) AS articles_est FROM article_keywords GROUP BY keyword
HAVING count(DISTINCT id) >= 0.01 * (SELECT count(*) FROM articles WHERE summary IS NOT NULL AND summary <> '')
"""

KEYWORD_TREND_BY_MONTH = _with(_ARTICLES, _TOKENS, _ARTICLE_KEYWORDS) + """
SELECT date_trunc('month', published_ts) AS month, keyword, count(DISTINCT id) AS articles
FROM article_keywords JOIN articles USING (id) GROUP BY ALL
"""

SITE_AUTHOR_OVERLAP = _with(_ARTICLES) + """,
named AS (SELECT id, news_site, u.au.name AS author_name FROM articles, LATERAL (SELECT unnest(authors) AS au) u),
per_site AS (SELECT author_name, news_site, count(DISTINCT id) AS articles FROM named
             WHERE author_name IS NOT NULL AND news_site IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY author_name) AS sites FROM per_site
QUALIFY sites > 1
"""

UNIFY_NAMES = _with(_ARTICLES) + r""",
members AS (
    SELECT 'author' AS dimension, u.au.name AS member, id FROM articles, LATERAL (SELECT unnest(authors) AS au) u
    UNION ALL SELECT 'site', news_site, id FROM articles),
named AS (SELECT *, trim(member, E' \t\r\n') AS spelling, lower(trim(member, E' \t\r\n')) AS name FROM members WHERE member IS NOT NULL),
spellings AS (SELECT dimension, name, spelling, count(DISTINCT id) AS n FROM named GROUP BY ALL),
best AS (SELECT * FROM spellings QUALIFY row_number() OVER (PARTITION BY dimension, name ORDER BY n DESC, spelling) = 1),
totals AS (SELECT dimension, name, count(DISTINCT id) AS name_articles FROM named GROUP BY ALL)
SELECT dimension, member, best.spelling AS unified, count(DISTINCT id) AS articles, name_articles
FROM named JOIN best USING (dimension, name) JOIN totals USING (dimension, name) GROUP BY ALL
"""

MONTHLY_DIGEST = "WITH " + ",".join([_ARTICLE_TOPICS, _SPANS, _ENTITIES, _ARTICLE_KEYWORDS]) + """,
items AS (
    SELECT id, 'site' AS kind, news_site AS item FROM articles WHERE news_site IS NOT NULL
    UNION ALL SELECT id, 'category', category FROM topic WHERE category <> ''
    UNION ALL SELECT id, 'keyword', keyword FROM article_keywords
    UNION ALL SELECT id, 'entity', phrase FROM entities),
counted AS (
    SELECT date_trunc('month', published_ts) AS month, kind, item, count(DISTINCT id) AS articles
    FROM items JOIN articles USING (id) WHERE published_ts IS NOT NULL GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY month, kind ORDER BY articles DESC, item) AS pos FROM counted)
SELECT p.month, p.kind, p.pos, p.item, p.articles, p.articles - coalesce(b.articles, 0) AS change
FROM placed p LEFT JOIN counted b ON b.month = p.month - INTERVAL 1 MONTH AND b.kind = p.kind AND b.item = p.item
WHERE pos <= 10
"""

RUN_RECONCILIATION = _with(_ARTICLES) + """,
landed AS (SELECT *, row_number() OVER (PARTITION BY batch_id, line_no) AS nth FROM articles_raw),
judged AS (
    SELECT l.batch_id, CASE WHEN nth > 1 THEN 'copy' WHEN a.id IS NULL THEN 'known' ELSE 'article' END AS fate
    FROM landed l LEFT JOIN articles a ON a.id = l.id AND a.batch_id = l.batch_id AND a.line_no = l.line_no),
entries AS (SELECT batch_id, news_site, u.au.name AS author_name FROM articles, LATERAL (SELECT unnest(authors) AS au) u),
per_entry AS (
    SELECT batch_id, count(*) AS history_rows, count(*) FILTER (author_name IS NULL) AS no_author,
           count(*) FILTER (author_name IS NOT NULL AND news_site IS NULL) AS no_site,
           count(*) FILTER (author_name IS NOT NULL AND news_site IS NOT NULL) AS fact_rows
    FROM entries GROUP BY batch_id),
authorless AS (SELECT batch_id, count(*) AS authorless FROM articles WHERE coalesce(len(authors), 0) = 0 GROUP BY batch_id)
SELECT batch_id, count(*) AS lines, count(*) FILTER (fate = 'copy') AS copies, count(*) FILTER (fate = 'known') AS known,
       count(*) FILTER (fate = 'article') AS articles, coalesce(any_value(authorless), 0) AS authorless,
       coalesce(any_value(history_rows), 0) AS history_rows, coalesce(any_value(no_author), 0) AS no_author,
       coalesce(any_value(no_site), 0) AS no_site, coalesce(any_value(fact_rows), 0) AS fact_rows
FROM judged LEFT JOIN per_entry USING (batch_id) LEFT JOIN authorless USING (batch_id) GROUP BY batch_id
"""

WAREHOUSE_INCREMENTAL_LOAD = "WITH " + _ARTICLE_TOPICS + """,
run_rows AS (
    SELECT batch_id, u.au.name AS author, news_site AS site, category
    FROM articles JOIN topic USING (id), LATERAL (SELECT unnest(authors) AS au) u),
seen AS (
    SELECT dimension, member, min(batch_id) AS batch_id FROM (
        SELECT 'author' AS dimension, author AS member, batch_id FROM run_rows
        UNION ALL SELECT 'site', site, batch_id FROM run_rows UNION ALL SELECT 'category', category, batch_id FROM run_rows)
    GROUP BY ALL),
fresh AS (
    SELECT * FROM seen s WHERE NOT EXISTS (
        SELECT 1 FROM prior_dimensions p WHERE p.dimension = s.dimension AND p.member IS NOT DISTINCT FROM s.member)),
dims AS (
    SELECT dimension, member, min(member_id) AS member_id FROM prior_dimensions GROUP BY ALL
    UNION ALL
    SELECT dimension, member,
           coalesce((SELECT max(member_id) FROM prior_dimensions p WHERE p.dimension = f.dimension), 0)
           + row_number() OVER (PARTITION BY dimension ORDER BY batch_id, member NULLS FIRST)
    FROM fresh f),
loaded AS (
    SELECT batch_id, a.member_id AS author_id, s.member_id AS site_id, c.member_id AS category_id, count(*) AS author_count
    FROM run_rows r
    JOIN dims a ON a.dimension = 'author' AND a.member = r.author
    JOIN dims s ON s.dimension = 'site' AND s.member = r.site
    JOIN dims c ON c.dimension = 'category' AND c.member = r.category
    GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY batch_id, category_id) AS category_count, count(*) OVER (PARTITION BY batch_id, site_id) AS site_count
FROM loaded
"""

ARTICLE_EDIT_HISTORY = """
WITH landed AS (
    SELECT *, {'title': title, 'url': url, 'image_url': image_url, 'news_site': news_site, 'summary': summary,
               'published_at': published_at, 'updated_at': updated_at, 'featured': featured, 'launches': launches,
               'events': events, 'authors': authors, 'type': type} AS content
    FROM articles_raw),
compared AS (
    SELECT *, lag(content) OVER w AS before, row_number() OVER w AS nth FROM landed WINDOW w AS (PARTITION BY id ORDER BY batch_id, line_no)),
versions AS (
    SELECT id AS article, row_number() OVER w AS version, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, content,
           row_number() OVER (ORDER BY id, batch_id, line_no) AS id
    FROM (SELECT * FROM compared WHERE nth = 1 OR content IS DISTINCT FROM before)
    WINDOW w AS (PARTITION BY id ORDER BY batch_id, line_no)),
articles AS (SELECT id, content.summary AS summary FROM versions),""" + ",".join([_TOKENS, _CATEGORIES, _SUBSTRING_HITS, _SCORES, _TOPIC]) + """
SELECT article AS id, version, valid_from, valid_to, content.title, content.news_site, content.summary, content.published_at,
       content.updated_at, category
FROM versions JOIN topic USING (id)
"""

FEED_GAP_REPORT = """
WITH usable AS (
    SELECT feed, request_offset AS first, json_array_length(body, '$.results') AS n FROM feed_pages
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'),
delivered AS (SELECT DISTINCT feed, unnest(range(first, CAST(first + n AS BIGINT))) AS position FROM usable),
scanned AS (SELECT feed, unnest(range(0, CAST(max(request_offset + request_limit) AS BIGINT))) AS position FROM feed_pages GROUP BY feed),
lacking AS (
    SELECT feed, position, position - row_number() OVER (PARTITION BY feed ORDER BY position) AS stretch
    FROM scanned ANTI JOIN delivered USING (feed, position))
SELECT feed, min(position) AS first_position, max(position) AS last_position, count(*) AS missing FROM lacking GROUP BY feed, stretch
"""

# Links that each site gives to those that named an entity first in a month, and how many (entity, month) pairs each site leads.
SOURCE_LINKS = _with(_ARTICLES, _SPANS, _ENTITIES) + """,
mentions AS (
    SELECT label, phrase, date_trunc('month', published_ts) AS month, news_site, min(published_ts) AS first
    FROM entities JOIN articles USING (id) WHERE news_site IS NOT NULL AND published_ts IS NOT NULL GROUP BY ALL),
placed AS (SELECT *, first = min(first) OVER (PARTITION BY label, phrase, month) AS leads FROM mentions)
SELECT f.news_site AS follower, l.news_site AS leader, count(*) AS links
FROM placed f JOIN placed l USING (label, phrase, month) WHERE l.leads AND (NOT f.leads OR f.news_site = l.news_site)
GROUP BY ALL
"""

REPUBLISHED_STORIES = _with(_ARTICLES) + f""",
dated AS (
    SELECT *, lower(array_to_string(regexp_extract_all(title, {_TOKEN}), ' ')) AS words FROM articles
    WHERE news_site IS NOT NULL AND published_ts IS NOT NULL AND regexp_matches(title, '[\\p{{L}}\\p{{N}}]')),
compared AS (SELECT *, lag(published_ts) OVER (PARTITION BY words ORDER BY published_ts, id) AS before FROM dated),
numbered AS (
    SELECT *, count(*) FILTER (WHERE before IS NULL OR published_ts - before > to_days(7)) OVER (PARTITION BY words ORDER BY published_ts, id) AS story
    FROM compared)
SELECT arg_min(id, (published_ts, id)) AS first_id, arg_min(title, (published_ts, id)) AS headline, arg_min(news_site, (published_ts, id)) AS first_site,
       min(published_ts) AS first_published, max(published_ts) AS last_published, count(*) AS articles, count(DISTINCT news_site) AS sites
FROM numbered GROUP BY words, story HAVING count(DISTINCT news_site) > 1
"""

LEXICON_SUGGESTIONS = _with(_ARTICLES, _TOKENS, _CATEGORIES, _SUBSTRING_HITS, _SCORES, _TOPIC) + """,
topical AS (SELECT id, category FROM topic WHERE best_score > 0),
vocabulary AS (SELECT DISTINCT lower(token) AS word FROM tokens),
uncovered AS (
    SELECT word FROM vocabulary
    WHERE NOT EXISTS (SELECT 1 FROM topic_lexicon WHERE regexp_full_match(keyword, '[\\p{L}\\p{N}]*') AND contains(word, lower(keyword)))),
held AS (SELECT DISTINCT id, category, lower(token) AS word FROM tokens JOIN topical USING (id) WHERE lower(token) IN (SELECT word FROM uncovered)),
counted AS (
    SELECT category, word, CAST(a AS DOUBLE) AS a, CAST(sum(a) OVER (PARTITION BY word) AS DOUBLE) AS w,
           CAST((SELECT count(*) FROM topical t WHERE t.category = g.category) AS DOUBLE) AS c, CAST((SELECT count(*) FROM topical) AS DOUBLE) AS n
    FROM (SELECT category, word, count(*) AS a FROM held GROUP BY ALL) g),
cells AS (
    SELECT *, unnest([a, w - a, c - a, n - w - c + a]) AS o, unnest([w * c / n, w * (n - c) / n, (n - w) * c / n, (n - w) * (n - c) / n]) AS e
    FROM counted WHERE a * n > w * c),
scored AS (SELECT category, word, a, w, round(2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END), 6) AS score FROM cells GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY score DESC, word) AS pos FROM scored)
SELECT category, pos, word, score, CAST(a AS BIGINT) AS articles, CAST(w AS BIGINT) AS all_articles FROM placed WHERE pos <= 20
"""

# Every article twice: as first landed and as last updated, each with an id of its own.
CORRECTIONS_RUN = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id, line_no) AS nth,
           row_number() OVER (PARTITION BY id ORDER BY try_cast(updated_at AS TIMESTAMP) DESC NULLS LAST, batch_id DESC, line_no DESC) AS nth_last
    FROM articles_raw),
both_versions AS (SELECT *, false AS corrected FROM placed WHERE nth = 1 UNION ALL SELECT *, true FROM placed WHERE nth_last = 1),
articles AS (SELECT * REPLACE (row_number() OVER () AS id) FROM {with_published_ts("both_versions")}),""" + ",".join([_TOKENS, _CATEGORIES, _SUBSTRING_HITS, _SCORES, _TOPIC]) + """
SELECT date_trunc('month', published_ts) AS month, category,
       CAST(coalesce(sum(len(authors)) FILTER (WHERE NOT corrected), 0) AS BIGINT) AS before,
       CAST(coalesce(sum(len(authors)) FILTER (WHERE corrected), 0) AS BIGINT) AS after
FROM articles JOIN topic USING (id) WHERE len(authors) > 0 GROUP BY ALL
"""
