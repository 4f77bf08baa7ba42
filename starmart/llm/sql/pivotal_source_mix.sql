-- The sizes and targets of the mix. Which documents it takes is drawn at random, and is not stated here.
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    -- The words per unit of weight if exactly the sources that fill up before this one are full.
    SELECT (2 * sum(source_size) OVER later - 0.5::DOUBLE * sum(source_size) OVER ()) / sum(weight) OVER later AS level
    FROM sources WINDOW later AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 2 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
