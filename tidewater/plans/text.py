"""Word-count and text jobs over the text lines and documents tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import text
from tidewater.sources.tables import read_table, text_lines

# Tokens with single-space splitting: trailing empty tokens dropped, an empty
# line one empty token, an all-space line none.
TOKENS_CTE = """
t AS (SELECT line_id, file_name, unnest(CASE WHEN line = '' THEN ['']
                                  WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                  ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM text_lines)"""


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's tokens with their positions."""
    return text.tokens(text_lines(spark, data_dir), keep=("line_id",))


LINE_TOKENS_SQL = """
WITH s AS (SELECT line_id, CASE WHEN line = '' THEN ['']
                                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(line, ' '), ' ') END AS ws FROM text_lines)
SELECT line_id, CAST(i AS INTEGER) AS pos, ws[i] AS word FROM s, range(1, len(ws) + 1) AS r(i)
"""


def word_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of every word over the text lines table."""
    return text.word_counts(text_lines(spark, data_dir))


WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(*) AS n FROM t GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words."""
    return text.top_words(text.word_counts(text_lines(spark, data_dir)), k=20)


TOP_WORDS_SQL = f"""
WITH {TOKENS_CTE},
c AS (SELECT word, count(*) AS n FROM t GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word COLLATE "binary" ASC) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word COLLATE "binary" ASC LIMIT 20
"""


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of every word within each text file."""
    return text.word_counts_by(text_lines(spark, data_dir), "file_name")


WORD_COUNT_PER_FILE_SQL = f"""
WITH {TOKENS_CTE}
SELECT file_name, word, count(*) AS n FROM t GROUP BY file_name, word
"""


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final word counts over the document collection, split into lines first."""
    lines = text.document_lines(read_table(spark, data_dir, "documents").select("text"))
    return text.word_counts(lines)


WORD_COUNT_DOCUMENTS_SQL = """
WITH d AS (SELECT unnest(string_split(regexp_replace(text, '\\r?\\n$', ''), chr(10))) AS raw FROM documents
           WHERE text IS NOT NULL),
l AS (SELECT regexp_replace(raw, '\\r$', '') AS line FROM d),
t AS (SELECT unnest(CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l)
SELECT word, count(*) AS n FROM t GROUP BY word
"""


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every word occurrence, that word's count so far (as a set of rows)."""
    return text.running_counts_from_totals(text.word_counts(text_lines(spark, data_dir)))


WORD_COUNT_RUNNING_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, CAST(row_number() OVER (PARTITION BY word) AS BIGINT) AS n FROM t
"""


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter words (at least 1% of tokens) with approximate counts."""
    return text.heavy_hitters(text.words(text_lines(spark, data_dir)), share=0.01)


def approx_distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct words per text file."""
    return text.distinct_words_by(text_lines(spark, data_dir), "file_name")


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each text file apart from the others, to label and search the files."""
    return text.keywords(text_lines(spark, data_dir), "file_name", k=10)


FILE_KEYWORDS_SQL = f"""
WITH {TOKENS_CTE},
c AS (SELECT file_name, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_files FROM t GROUP BY file_name, word),
s AS (SELECT *, n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / n_files) AS score FROM c)
SELECT file_name, word, n, n_files, score FROM s WHERE n_files < (SELECT count(DISTINCT file_name) FROM text_lines)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY round(score, 9) DESC, word COLLATE "binary") <= 10
"""
