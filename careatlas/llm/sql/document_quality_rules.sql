WITH split AS (
    SELECT row_number() OVER () AS document, doc_id, lang, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT document, place, string_agg(word, ' ') OVER ahead AS content FROM placed
    WINDOW ahead AS (PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated AS (
    SELECT document, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT document, unnest(range(place, place + 8)) AS covered
          FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY document, content) > 1))
    GROUP BY document
), counted AS (
    SELECT document, doc_id, lang, source, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len([1 FOR place IN range(1, len(words)) IF words[place] = words[place + 1]]) AS n_doubled_words,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated.n_repeat_words, 0) AS n_repeats,
           n_words < 20 OR 100 * n_repeats > 30 * n_words AS base_failed
    FROM split LEFT JOIN repeated USING (document)
), signals AS (
    SELECT document, lang, source,
           unnest(['word_length', 'symbols', 'duplicate_lines', 'doubled_words', 'capitals']) AS signal,
           unnest([1, 2, 3, 4, 5]) AS position,
           unnest([0.75, 0.04, 0.15, 0.08, 0.08]::DOUBLE[]) AS least_spread,
           unnest([word_chars / n_words, n_symbols / n_words, n_dup_lines / n_lines, n_doubled_words / n_words,
                   n_capitals / word_chars]) AS value
    FROM counted WHERE NOT base_failed
), quartiles AS (
    SELECT *, CASE WHEN count(*) OVER own >= 30 THEN quantile_disc(rounded, [0.25, 0.75]) OVER own
                   WHEN count(*) OVER wider >= 30 THEN quantile_disc(rounded, [0.25, 0.75]) OVER wider END AS middle
    FROM (SELECT *, 2 * pow(1.02, ceil(ln(greatest(value, 1e-4)) / ln(1.02))) / 2.02 AS rounded FROM signals)
    WINDOW own AS (PARTITION BY lang, source, signal), wider AS (PARTITION BY lang, signal)
), outlying AS (
    SELECT document, string_agg(signal, ',' ORDER BY position) AS outliers
    FROM (SELECT *, 3 * greatest(middle[2] - middle[1], least_spread) AS margin FROM quartiles)
    WHERE value > middle[2] + margin OR signal = 'word_length' AND value < middle[1] - margin
    GROUP BY document
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeats AS n_repeat_words, base_failed,
       NOT base_failed AND outliers IS NULL AS kept, coalesce(outliers, '') AS outliers
FROM counted LEFT JOIN outlying USING (document)
