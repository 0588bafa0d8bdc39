"""DuckDB reference SQL for the expected table contents after the example loads."""

from feedlake.queries.shared_sql import (
    FIRST_SEEN_ENTRIES,
    local_date,
    with_keyword_labels,
    with_pub_date,
)

_FIRST_LOADS = """
(SELECT unique_id, source, load_date_time, nullif(title, 'nan') AS title,
        nullif(link, 'nan') AS link, nullif(summary, 'nan') AS summary,
        nullif(published, 'nan') AS published
 FROM bronze_rows QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY load_date_time) = 1)
"""

APPENDED_ENTRIES = f"""
SELECT unique_id, source, title, link, id, summary, published, author,
       fetched_at AS load_date_time, {local_date("fetched_at")} AS load_date
FROM {FIRST_SEEN_ENTRIES} WHERE unique_id NOT IN (SELECT unique_id FROM bronze_rows)
"""

GOLD_LABELS = f"""
SELECT unique_id, source, text_for_analysis, sentiment, score,
       if(load_date_time < TIMESTAMPTZ '2024-02-03 00:00:00+00',
          DATE '2024-02-03', DATE '2024-02-07') AS transform_date
FROM {with_keyword_labels(_FIRST_LOADS)}
"""

PUBLISHED_ROWS = f"""
SELECT unique_id, source, title, link, pub_date, pubdate, load_date_time, sentiment, score
FROM news_data
UNION ALL
SELECT unique_id, source, title, link, pub_date, {local_date("pub_date")}, load_date_time,
       sentiment, score
FROM {with_keyword_labels(with_pub_date(_FIRST_LOADS))} AS gold
ANTI JOIN news_data USING (unique_id)
"""

LAYER_SIZES = f"""
SELECT 'bronze' AS layer, count(DISTINCT (unique_id, load_date_time)) AS cnt,
       count(DISTINCT unique_id) AS distinct_keys, max(load_date_time) AS last_load,
       'shared folder' AS storage
FROM bronze_rows
UNION ALL
SELECT unnest(['silver', 'gold']), count(*), count(*), max(load_date_time), 'shared folder'
FROM {_FIRST_LOADS}
"""
