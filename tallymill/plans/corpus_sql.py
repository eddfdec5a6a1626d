"""DuckDB reference queries for :mod:`tallymill.plans.corpus`."""

_TOKENIZED_CTE = """
tokenized AS (
    SELECT *, if(line <> '' AND rtrim(line, ' ') = '', [], string_split(rtrim(line, ' '), ' ')) AS tokens
    FROM text_lines
),
articles AS (SELECT * FROM tokenized WHERE starts_with(path, 'articles/'))"""

_TOTALS_EXPRS = r"""
    count(*) AS lines,
    coalesce(sum(len(tokens)), 0)::BIGINT AS words,
    coalesce(sum(length(regexp_replace(line, '\p{Z}', '', 'g'))), 0)::BIGINT AS non_space_chars,
    coalesce(sum(length(regexp_replace(line, '\P{Nd}', '', 'g'))), 0)::BIGINT AS digit_chars"""

_FIVE_LETTER_WORDS_CTE = r"""
five_letter_words AS (
    SELECT lower(token) AS word, count(*) AS occurrences,
           row_number() OVER (ORDER BY count(*) DESC, lower(token)) AS position
    FROM (SELECT unnest(tokens) AS token FROM articles)
    WHERE regexp_full_match(token, '\p{L}...\p{L}') AND token <> 'DisCo'
    GROUP BY lower(token)
)"""

ARTICLE_SUMMARY = f"""
WITH {_TOKENIZED_CTE}, {_FIVE_LETTER_WORDS_CTE}
SELECT {_TOTALS_EXPRS},
       (SELECT coalesce(sum(occurrences), 0)::BIGINT FROM five_letter_words) AS five_letter_words,
       (SELECT word FROM five_letter_words WHERE position = 1) AS top_word,
       (SELECT coalesce(max(occurrences), 0) FROM five_letter_words) AS top_word_count
FROM articles
"""

FIVE_LETTER_RANKING = (
    f"WITH {_TOKENIZED_CTE}, {_FIVE_LETTER_WORDS_CTE} SELECT * FROM five_letter_words"
)

FILE_STATS = (
    f"WITH {_TOKENIZED_CTE} SELECT path, {_TOTALS_EXPRS} FROM tokenized GROUP BY path"
)

FIRST_ARTICLE_LINES = """
SELECT row_number() OVER (ORDER BY path, line_no)::INT AS position, path, line_no, line
FROM text_lines WHERE starts_with(path, 'articles/') QUALIFY position <= 10
"""

CHARACTER_COUNTS = r"""
SELECT unicode(symbol) AS code_point,
       CASE WHEN regexp_matches(symbol, '\p{Z}') THEN 'space'
            WHEN regexp_matches(symbol, '\p{Nd}') THEN 'digit'
            WHEN regexp_matches(symbol, '\p{L}') THEN 'letter'
            ELSE 'other' END AS char_class,
       count(*) AS occurrences
FROM (SELECT unnest(string_split(line, '')) AS symbol FROM text_lines WHERE starts_with(path, 'articles/'))
WHERE symbol <> '' GROUP BY symbol
"""

LYRICS_WORD_COUNTS = f"""
WITH {_TOKENIZED_CTE}
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(tokens) AS word FROM tokenized WHERE regexp_full_match(path, 'lyrics/[^/]*[.]txt'))
GROUP BY word
"""

DOCUMENT_LINES = r"""
SELECT doc_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (
    SELECT doc_id, string_split(regexp_replace(regexp_replace(text, '\r\n?', chr(10), 'g'), '\n\z', ''), chr(10))
               AS lines
    FROM documents WHERE text <> ''
)
"""
