WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[place:place + 4], ' ')
         FOR place IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), linked AS (
    SELECT shared.doc_id, other_id
    FROM (
        SELECT one.doc_id, other.doc_id AS other_id, count(*) AS n_common
        FROM shingled one JOIN shingled other USING (shingle)
        WHERE one.doc_id <> other.doc_id GROUP BY ALL
    ) shared
    JOIN sized one ON one.doc_id = shared.doc_id
    JOIN sized other ON other.doc_id = other_id
    WHERE 100 * n_common >= 80 * (one.n_shingles + other.n_shingles - n_common)
), reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN linked ON linked.doc_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id,
       (SELECT count(*) FROM linked WHERE linked.doc_id = sized.doc_id) AS n_links
FROM sized JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
