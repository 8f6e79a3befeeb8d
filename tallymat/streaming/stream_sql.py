"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

A streaming job's final result, after the whole feed has arrived, equals a
batch query over the stored feed; these queries state it.  A message is the
first delivery (earliest arrival) of its ``seq``.  Hours are
``date_trunc('hour', event_time)`` in UTC.
"""

_FEED = r"""
WITH firsts AS (SELECT seq, arg_min({'host': host, 'path': path, 'event_time': event_time, 'line': line},
                                     arrival_time) AS f,
                       min(arrival_time) AS first_arrival, count(*) AS n_deliveries
                FROM line_stream GROUP BY seq),
msgs AS (SELECT seq, f.host AS host, f.path AS path, f.event_time AS event_time, f.line AS line,
                first_arrival, n_deliveries FROM firsts),
toks AS (SELECT seq, event_time, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM msgs)
"""

STREAM_WORD_COUNT_SQL = _FEED + "SELECT word, count(*)::BIGINT AS cnt FROM toks GROUP BY word"

STREAM_WORD_COUNT_RESTART_SQL = STREAM_WORD_COUNT_SQL

STREAM_WINDOWED_WORD_COUNT_SQL = _FEED + """
SELECT date_trunc('hour', event_time) AS window_start, word, count(*)::BIGINT AS cnt FROM toks GROUP BY ALL"""

STREAM_TOKENS_PER_HOST_SQL = _FEED + r"""
SELECT host, date_trunc('hour', event_time) AS window_start, count(*)::BIGINT AS n_messages,
       sum(coalesce(len(regexp_extract_all(line, '[^ \t\n\r\f]+')), 0))::BIGINT AS n_tokens
FROM msgs GROUP BY ALL"""

STREAM_DEDUP_LINES_SQL = _FEED + """
SELECT seq, host, path, event_time, line, first_arrival, n_deliveries::BIGINT AS n_deliveries FROM msgs"""

STREAM_LATE_LINES_SQL = _FEED + """
SELECT seq, host, event_time, first_arrival, (epoch_us(first_arrival) - epoch_us(event_time)) / 1e6 AS delay_s
FROM msgs WHERE (epoch_us(first_arrival) - epoch_us(event_time)) / 1e6 > 600"""

STREAM_TOP_WORDS_PER_HOUR_SQL = _FEED + """
, c AS (SELECT date_trunc('hour', event_time) AS window_start, word, count(*)::BIGINT AS cnt FROM toks GROUP BY ALL)
SELECT window_start, rank::INTEGER AS rank, word, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word) AS rank FROM c)
WHERE rank <= 10"""

STREAM_TOP_WORDS_PER_HOUR_PUBLISHED_SQL = _FEED + r"""
, hours AS (SELECT seq, date_trunc('hour', event_time) AS window_start, first_arrival::DATE AS day, line FROM msgs),
touched AS (SELECT DISTINCT day AS batch_day, window_start FROM hours),
w AS (SELECT window_start, day, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM hours),
c AS (SELECT batch_day, window_start, word, count(*)::BIGINT AS cnt
      FROM touched JOIN w USING (window_start) WHERE day <= batch_day GROUP BY ALL)
SELECT batch_day, window_start, rank::INTEGER AS rank, word, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_day, window_start ORDER BY cnt DESC, word) AS rank FROM c)
WHERE rank <= 10"""

STREAM_FILE_WORD_COUNT_SQL = r"""
WITH files AS (SELECT DISTINCT ON (file_id) file_id, body FROM text_files)
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM files) GROUP BY word"""
