"""SQL fragments shared by the DuckDB reference queries. DuckDB sorts nulls last by default."""

KEYED_ENTRIES = """
(SELECT *, sha256(coalesce(title, 'nan') || source) AS unique_id FROM feed_entries)
"""

FIRST_SEEN_ENTRIES = f"""
(SELECT * FROM {KEYED_ENTRIES}
 QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY fetched_at, poll_id, feed_pos) = 1)
"""

ANALYSIS_TEXT = (
    "if(coalesce(summary, '') = '' OR contains(summary, 'href'), title, summary)"
)

VALID_SENTIMENTS = "('positive', 'negative', 'neutral')"

_RFC822_PARTS = (
    r"'^(?:[A-Z]+, )?(\d{1,2}) ([A-Z]{3}) (\d{4}|\d{2}) (\d\d:\d\d)(:\d\d)?"
    r"(?: ([+-]\d\d:?[0-5]\d|GMT|UTC|Z|IST))?$', ['d', 'mon', 'y', 'hm', 's', 'zone']"
)

_ISO_PARTS = (
    r"'^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d)(?:\.(\d{1,6}))?(Z|[+-]\d\d:[0-5]\d)?)?$', "
    r"['ymd', 'hms', 'fraction', 'zone']"
)


def local_date(timestamp: str) -> str:
    """The Asia/Kolkata date of an instant."""
    return f"timezone('Asia/Kolkata', {timestamp})::DATE"


def floored_seconds(start: str, end: str) -> str:
    """Build a SQL expression for the seconds from ``start`` to ``end``, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) * 0.000001)::BIGINT"


def with_pub_date(table: str) -> str:
    """Build a subquery that adds ``pub_date``, parsed from ``published``, to ``table``."""
    return f"""
    (WITH parts AS (
        SELECT *, regexp_extract(upper(trim(published, ' ')), {_RFC822_PARTS}) AS mail,
                  regexp_extract(upper(trim(published, ' ')), {_ISO_PARTS}) AS iso
        FROM {table}
     ),
     clocks AS (
        SELECT *,
               coalesce(
                   try_strptime(concat_ws(' ', lpad(mail.y, 4, '20'), mail.mon, mail.d,
                                          rpad(mail.hm || mail.s, 8, ':00')), '%Y %b %d %H:%M:%S'),
                   try_strptime(iso.ymd || ' ' || rpad(iso.hms, 8, '00:'), '%Y-%m-%d %H:%M:%S')
                       + to_microseconds(rpad(iso.fraction, 6, '0')::BIGINT)
               ) AS clock,
               replace(replace(mail.zone || iso.zone, ':', ''), 'IST', '+0530') AS zone_text,
               coalesce(TRY_CAST(zone_text AS INTEGER), 0) AS hhmm
        FROM parts
     )
     SELECT * EXCLUDE (mail, iso, clock, zone_text, hhmm),
            CASE WHEN clock < TIMESTAMP '0001-01-01' OR abs(hhmm) > 1800 THEN NULL
                 WHEN zone_text = '' THEN timezone('Asia/Kolkata', clock)
                 ELSE timezone('UTC', clock - to_minutes(hhmm // 100 * 60 + hhmm % 100))
            END AS pub_date
     FROM clocks)
    """


def with_keyword_labels(table: str) -> str:
    """Build a subquery adding ``text_for_analysis`` and the keyword model's sentiment and score."""
    return f"""
    (SELECT * EXCLUDE (words, p, n),
            CASE sign(p - n) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral'
            END AS sentiment,
            (abs(p - n) + 1) / (p + n + 2) AS score
     FROM (SELECT *,
                  len([w FOR w IN words IF w IN ('gain', 'growth', 'profit', 'strong')]) AS p,
                  len([w FOR w IN words IF w IN ('fall', 'loss', 'slump', 'weak')]) AS n
           FROM (SELECT *, {ANALYSIS_TEXT} AS text_for_analysis,
                        regexp_extract_all(lower(text_for_analysis), '[a-z]+') AS words
                 FROM {table})))
    """


def with_weighted_labels(table: str) -> str:
    """Build a subquery adding token-weight ``sentiment`` and ``score`` for the ``text`` column."""
    return f"""
    (WITH tokens AS (
        SELECT text, unnest(regexp_extract_all(lower(text), '[a-z]+') || [NULL]) AS token
        FROM (SELECT DISTINCT text FROM {table} WHERE text IS NOT NULL)
     ),
     sums AS (
        SELECT text, coalesce(sum(w_positive), 0) AS pos, coalesce(sum(w_negative), 0) AS neg,
               coalesce(sum(w_neutral), 0) AS neu, greatest(pos, neg, neu) AS best
        FROM tokens LEFT JOIN tone_weights USING (token) GROUP BY text
     )
     SELECT texts.*,
            CASE best WHEN neu THEN 'neutral' WHEN neg THEN 'negative' WHEN pos THEN 'positive'
            END AS sentiment,
            1 / (exp((pos - best) / 1000) + exp((neg - best) / 1000) + exp((neu - best) / 1000))
                AS score
     FROM {table} AS texts LEFT JOIN sums USING (text))
    """
