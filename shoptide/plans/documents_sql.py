"""The document queries in DuckDB SQL. Compare stored ``document`` values as parsed JSON, not as strings."""

from shoptide.plans.changes_sql import OBJECT_IMAGES

DOC_STORE_UPSERT = f"""
SELECT source_table AS index_name, json_extract_string(image, '$.id') AS doc_id, seq,
    len(list_distinct(json_keys(image)))::INT AS field_count, image::VARCHAR AS document
FROM {OBJECT_IMAGES} WHERE json_type(image, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND doc_id <> ''
QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY seq DESC) = 1
"""

DOC_LOOKUP = "SELECT * FROM documents WHERE doc_id = 2"

DOC_FILTER_QUERY = (
    "SELECT * FROM documents WHERE lang = 'en' AND n_chars BETWEEN 1000 AND 5000"
)

DOC_SEARCH_PAGE = r"""
WITH marked AS (
    SELECT *, array_to_string(
        [if(regexp_full_match(run, '[Ww][Ii][Tt][Hh]'), '<em>' || run || '</em>', run)
            FOR run IN regexp_extract_all(text, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+')], '') AS highlight
    FROM documents WHERE lang = 'en'
)
SELECT doc_id, (row_number() OVER (ORDER BY n_chars NULLS LAST, doc_id))::INT AS hit_rank, n_chars, highlight,
    count(*) OVER () AS total_hits
FROM marked WHERE highlight <> text QUALIFY hit_rank <= 20
"""
