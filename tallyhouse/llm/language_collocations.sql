WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), split AS (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), starts AS (
  SELECT lang, unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third FROM split
), counts AS (
  SELECT lang, phrase, count(*) AS f
  FROM (SELECT lang, unnest([first, first || ' ' || second, first || ' ' || second || ' ' || third]) AS phrase FROM starts)
  WHERE phrase IS NOT NULL GROUP BY ALL
), candidates AS (
  SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE f >= 10 AND contains(phrase, ' ')
), inside AS (
  SELECT lang, a, unnest([array_to_string(words[1:2], ' '), array_to_string(words[2:3], ' ')]) AS phrase
  FROM candidates WHERE len(words) = 3
), cuts AS (
  SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
  WHERE NOT EXISTS (FROM inside i WHERE i.lang = c.lang AND i.phrase = c.phrase AND 100 * i.a >= 50 * c.a)
), scored AS (
  SELECT c.lang, c.phrase, a, one.f AS l, other.f AS r,
    (1000000::HUGEINT * a * a // (one.f::HUGEINT * other.f))::BIGINT AS score
  FROM cuts c
  JOIN counts one ON one.lang = c.lang AND one.phrase = array_to_string(words[:k], ' ')
  JOIN counts other ON other.lang = c.lang AND other.phrase = array_to_string(words[k + 1:], ' ')
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
