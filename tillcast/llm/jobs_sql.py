"""DuckDB queries for the parts of the corpus jobs that can be expressed in SQL."""

VERBATIM_BENCHMARK_ITEMS = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"

# Sort the sources in the order they reach their caps and compute the remaining words per unit weight after capping each
# prefix. That rate increases only while every source in the prefix really is capped, so its maximum is the final rate.
MIX_TARGETS = r"""
    WITH sized AS (
        SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
        FROM sized GROUP BY 1),
    rates AS (
        SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
               / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS rate
        FROM sources WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
    SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(rate) FROM rates))::DOUBLE AS target
    FROM sized d JOIN sources s ON d.source IS NOT DISTINCT FROM s.source"""

NEAREST_EMBEDDINGS = """
    WITH usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS embedding FROM embeddings
        WHERE list_bool_or([x <> 0 FOR x IN embedding])
          AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.embedding, c.embedding) AS score
        FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 10"""

REPEATED_PASSAGE_REPORT = r"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
    judged AS (
        SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
        FROM windows),
    marked AS (
        SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY 1"""
