WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), openings AS (
    SELECT lang,
           [unnest(words), unnest(words[2 :]), unnest(words[3 :]), unnest(words[4 :])] AS words
    FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, array_to_string(words[1 : size], ' ') AS phrase, count(*) AS f
    FROM openings, range(1, 5) sizes(size)
    WHERE words[size] IS NOT NULL
    GROUP BY ALL
    HAVING f >= 30
), candidates AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, f AS a FROM counts
), inner_parts AS MATERIALIZED (
    SELECT lang, array_to_string(words[i : j], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 4) firsts(i), range(2, 5) lasts(j)
    WHERE j <= len(words) AND j - i + 1 < len(words)
    GROUP BY 1, 2
), cuts AS MATERIALIZED (
    SELECT lang, phrase, a, k, array_to_string(words[1 : k], ' ') AS head,
           array_to_string(words[k + 1 :], ' ') AS tail
    FROM candidates LEFT JOIN inner_parts USING (lang, phrase), range(1, 4) places(k)
    WHERE k < len(words) AND 100 * coalesce(longer, 0) < 80 * a
), weakest AS (
    SELECT lang, phrase, a, l, r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts
    LEFT JOIN counts heads(lang, head, l) USING (lang, head)
    LEFT JOIN counts tails(lang, tail, r) USING (lang, tail)
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, count(*) AS n FROM openings GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
