"""DuckDB SQL stating the results of the post jobs (RE2 has no look-behind, so the
token boundary is matched as a consumed character)."""


def _mentions(term: str) -> str:
    return f"coalesce(regexp_matches(lower(text), '(^|[^\\p{{L}}\\p{{N}}_#]){term}([^\\p{{L}}\\p{{N}}_]|$)'), false)"


_TAGS = """
WITH t AS (
  SELECT post_id, user, lower(unnest(regexp_extract_all(text, '(^|[^\\p{L}\\p{N}_])(#[\\p{L}\\p{N}_]+)', 2))) AS tag
  FROM posts)
"""

HASHTAG_COUNTS_SQL = _TAGS + "SELECT tag, count(DISTINCT post_id) AS posts, count(*) AS mentions FROM t GROUP BY tag"

DISTINCT_AUTHORS_PER_TAG_SQL = _TAGS + """
SELECT tag, count(DISTINCT user.screen_name) AS authors FROM t WHERE user.screen_name IS NOT NULL GROUP BY tag"""

AUTHOR_MESSAGES_SQL = f"""
SELECT post_id, to_json(struct_pack(userName := user.name, screenName := user.screen_name,
                                    location := user.location, description := user.description)) AS message
FROM posts WHERE {_mentions('#spark')}"""

TRACKED_POSTS_SQL = f"""
SELECT post_id, created_at, text,
       concat_ws(',', CASE WHEN {_mentions('#café')} THEN '#café' END,
                      CASE WHEN {_mentions('#kafka')} THEN '#kafka' END,
                      CASE WHEN {_mentions('#spark')} THEN '#spark' END) AS terms
FROM posts WHERE {_mentions('#café')} OR {_mentions('#kafka')} OR {_mentions('#spark')}"""
