"""Reference DuckDB SQL for two of the queries, using brute-force pairwise comparison.

Suitable for small tables only. The other queries can't be expressed in SQL.
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reach.vec_id, links.other FROM reach JOIN links ON reach.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""

CHAT_TRANSCRIPTS_SQL = """
WITH said AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), spelled AS (
    SELECT *, '<|im_start|>' || regexp_replace(role, '<([|]im_(start|end)[|]>)', '< \\1', 'g')
              || chr(10) AS head,
           regexp_replace(text, '<([|]im_(start|end)[|]>)', '< \\1', 'g') || '<|im_end|>' AS body,
           row_number() OVER (
               PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, md5(text)) - 1 AS place
    FROM said
), placed AS (
    SELECT *, place // 10000 AS part, sum(length(head) + length(body) + 1) OVER (
        PARTITION BY conv_id, place // 10000 ORDER BY place) - 1 AS stop
    FROM spelled
), chats AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(head || body || chr(10), '' ORDER BY place) AS text
    FROM spelled GROUP BY conv_id
), kept AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies FROM chats
    WHERE NOT EXISTS (SELECT 1 FROM chats longer
                      WHERE longer.n_turns > chats.n_turns AND starts_with(longer.text, chats.text))
    GROUP BY text
)
SELECT conv_id, n_copies, count(*) AS n_turns,
       string_agg(head || body || chr(10), '' ORDER BY place) AS text,
       coalesce(string_agg((stop - length(body)) || ':' || stop, ',' ORDER BY place)
                FILTER (role = 'assistant'), '') AS loss_spans, part
FROM placed JOIN kept USING (conv_id)
GROUP BY conv_id, n_copies, part
"""
