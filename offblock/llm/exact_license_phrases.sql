-- The columns of license_labels that count exact occurrences of the base phrases.
WITH words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), phrases (label, phrase) AS (
    VALUES
        ('mit', ['under', 'the', 'mit', 'license']),
        ('apache-2', ['apache', 'license', 'version', '2']),
        ('cc-by-nc', ['cc', 'by', 'nc'])
), places AS (
    SELECT doc_id, label,
        unnest(list_filter(range(len(words)), lambda word: words[word + 1:word + len(phrase)] = phrase)) AS word
    FROM words, phrases
)
SELECT doc_id, len(words) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN places USING (doc_id)
GROUP BY doc_id, len(words)
