"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`tallymill.plans.vocabulary`."""

WORDS_CTE = """
words AS (
    SELECT path, split_part(path, '/', 1) AS folder, word
    FROM (SELECT path, unnest(string_split(line, ' ')) AS word FROM text_lines) WHERE word <> ''
)"""

TOP_WORDS_PER_FILE = f"""
WITH {WORDS_CTE}
SELECT path, row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, word)::INT AS position,
       word, count(*) AS occurrences
FROM words GROUP BY path, word QUALIFY position <= 10
"""

VOCABULARY_COMPARISON = f"""
WITH {WORDS_CTE},
counts AS (
    SELECT word, count(*) FILTER (starts_with(path, 'articles/')) AS article_count,
           count(*) FILTER (starts_with(path, 'lyrics/')) AS lyrics_count
    FROM words GROUP BY word
)
SELECT *, article_count / nullif(sum(article_count) OVER (), 0) AS article_share,
       lyrics_count / nullif(sum(lyrics_count) OVER (), 0) AS lyrics_share
FROM counts WHERE article_count + lyrics_count > 0
"""

RANK_FREQUENCY_FIT = f"""
WITH {WORDS_CTE},
ranked AS (
    SELECT folder, ln(count(*)) AS y, ln(row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC)) AS x
    FROM words GROUP BY folder, word
)
SELECT folder, count(*) AS distinct_words,
       if(count(*) > 1, regr_slope(y, x), NULL) AS slope, if(count(*) > 1, regr_intercept(y, x), NULL) AS intercept
FROM ranked GROUP BY folder
"""
