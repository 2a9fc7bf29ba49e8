-- Each language's 2,000 best phrases of two to four words, from a plain count of every phrase of every length.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), occurrences AS (
    SELECT lang, size,
           unnest(list_transform(range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')))
               AS phrase
    FROM split, range(1, 5) sizes(size)
), counts AS (
    SELECT lang, phrase, size, count(*) AS f FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
    SELECT lang, phrase, size, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM candidates, range(1, 4) places(k)
    WHERE k < size
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, rests.f AS r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts heads ON heads.lang = cuts.lang AND heads.phrase = cuts.head
    JOIN counts rests ON rests.lang = cuts.lang AND rests.phrase = cuts.rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), insides AS (
    SELECT lang, array_to_string(words[i:i + width - 1], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 4) places(i), range(2, 4) widths(width)
    WHERE width < size AND i + width - 1 <= size
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN totals USING (lang)
LEFT JOIN insides USING (lang, phrase)
WHERE 100 * coalesce(longer, 0)::HUGEINT < 80 * a::HUGEINT
QUALIFY rank <= 2000
