"""The keyed book-table results stated in plain SQL (DuckDB dialect) over the landed tables."""

from __future__ import annotations

BOOK = "book_id, book_author, book_name, book_pub_year, book_price, written_at, ttl_seconds"
AS_BOOK = "book_id, book_author, book_name, book_pub_year, book_price, changed_at AS written_at, ttl_seconds"

APPEND_BOOK_ROWS_SQL = f"""SELECT {BOOK} FROM books
UNION ALL SELECT {AS_BOOK} FROM book_changes WHERE change_type = 'insert'"""

MERGE_BOOK_CHANGES_SQL = f"""WITH src AS (
  SELECT {AS_BOOK} FROM book_changes WHERE change_type = 'upsert' AND book_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT s.* FROM books t JOIN src s USING (book_id)
UNION ALL SELECT {BOOK} FROM books WHERE book_id NOT IN (SELECT book_id FROM src)
UNION ALL SELECT * FROM src WHERE book_id NOT IN (SELECT book_id FROM books)"""

UPSERT_BOOKS_BY_KEY_SQL = f"""WITH cand AS (
  SELECT {BOOK}, written_at AS t, 0 AS is_change, CAST(NULL AS BIGINT) AS cid FROM books
  UNION ALL
  SELECT {AS_BOOK}, changed_at AS t, 1 AS is_change, change_id AS cid FROM book_changes
  WHERE change_type IN ('upsert', 'insert') AND book_id IS NOT NULL
)
SELECT {BOOK} FROM cand
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY t DESC NULLS LAST, is_change DESC, cid DESC NULLS LAST,
  book_pub_year DESC NULLS LAST, book_author DESC NULLS LAST, book_name DESC NULLS LAST,
  book_price DESC NULLS LAST, ttl_seconds DESC NULLS LAST) = 1"""

PATCH_BOOKS_SQL = f"""WITH p AS (
  SELECT book_id,
    arg_max(book_author, (changed_at, change_id)) FILTER (WHERE book_author IS NOT NULL) AS a,
    arg_max(book_name, (changed_at, change_id)) FILTER (WHERE book_name IS NOT NULL) AS n,
    arg_max(book_pub_year, (changed_at, change_id)) FILTER (WHERE book_pub_year IS NOT NULL) AS y,
    arg_max(book_price, (changed_at, change_id)) FILTER (WHERE book_price IS NOT NULL) AS pr,
    max(changed_at) AS w
  FROM book_changes WHERE change_type = 'patch' AND book_id IS NOT NULL GROUP BY book_id
)
SELECT t.book_id, coalesce(p.a, t.book_author) AS book_author, coalesce(p.n, t.book_name) AS book_name,
  coalesce(p.y, t.book_pub_year) AS book_pub_year, coalesce(p.pr, t.book_price) AS book_price,
  p.w AS written_at, t.ttl_seconds
FROM books t JOIN p USING (book_id)
UNION ALL SELECT {BOOK} FROM books WHERE book_id NOT IN (SELECT book_id FROM p)
UNION ALL SELECT book_id, a, n, y, pr, w, CAST(NULL AS INTEGER) FROM p WHERE book_id NOT IN (SELECT book_id FROM books)"""

INSERT_NEW_BOOKS_SQL = f"""SELECT {BOOK} FROM books
UNION ALL
SELECT {AS_BOOK} FROM book_changes
WHERE change_type = 'insert' AND book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books)
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY changed_at, change_id) = 1"""

DELETE_BOOK_KEYS_SQL = f"""SELECT {BOOK} FROM books WHERE book_id NOT IN (
  SELECT book_id FROM book_changes WHERE change_type = 'delete' AND book_id IS NOT NULL)"""

DELETE_BOOKS_WHERE_SQL = f"SELECT {BOOK} FROM books WHERE NOT coalesce(book_pub_year >= 1900, false)"

CLEAR_BOOK_COLUMNS_SQL = """SELECT book_id, book_author, book_name, book_pub_year,
  CASE WHEN coalesce(book_pub_year < 1900, false) THEN NULL ELSE book_price END AS book_price,
  written_at, ttl_seconds FROM books"""

EXPIRE_BOOKS_SQL = f"""SELECT {BOOK} FROM books
WHERE coalesce(ttl_seconds, 0) = 0
   OR epoch_us(written_at) + CAST(coalesce(ttl_seconds, 0) AS BIGINT) * 1000000
      > epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00')"""

EVOLVE_BOOK_SCHEMA_SQL = f"""SELECT {BOOK}, CAST(NULL AS BIGINT) AS change_id, CAST(NULL AS VARCHAR) AS change_type FROM books
UNION ALL SELECT {AS_BOOK}, change_id, change_type FROM book_changes"""

TOP_PRICED_BOOKS_SQL = f"""SELECT CAST(row_number() OVER w - 1 AS INTEGER) AS position, {BOOK}
FROM books WHERE book_price IS NOT NULL
WINDOW w AS (ORDER BY book_price DESC, book_id, book_pub_year NULLS LAST, book_author, book_name, written_at, ttl_seconds)
QUALIFY position < 3"""

BOOK_PRICE_STATS_SQL = """SELECT count(*) AS row_count, count(book_price) AS priced_count,
  avg(CAST(book_price AS DOUBLE)) AS avg_price, min(CAST(book_price AS DOUBLE)) AS min_price,
  max(CAST(book_price AS DOUBLE)) AS max_price, sum(CAST(book_price AS DOUBLE)) AS sum_price FROM books"""

STREAM_BOOK_UPSERTS_SQL = """SELECT book_id, book_author, book_name, book_pub_year, book_price, changed_at, change_id
FROM book_changes WHERE change_type IN ('upsert', 'insert') AND book_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY changed_at DESC, change_id DESC) = 1"""

STREAM_BOOK_CHANGE_FEED_SQL = """SELECT DISTINCT change_id, book_id, change_type, book_price, changed_at FROM book_changes"""

COPY_BOOK_TABLE_SQL = """SELECT book_id, book_name, book_author, ttl_seconds, book_pub_year, book_price, written_at FROM books"""
