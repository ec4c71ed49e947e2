"""Common table expressions shared by the reference DuckDB SQL queries."""

VALID_RATINGS_CTE = """usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating))"""

PAIR_BUCKET_EXPR = "CAST('0x' || substr(md5('{salt}:' || user_id || ':' || item_id), 1, 8) AS BIGINT) % 10"

SPLIT_CTE = f"""{VALID_RATINGS_CTE},
split_ratings AS (
    SELECT user_id, item_id, rating,
           CASE WHEN {PAIR_BUCKET_EXPR.format(salt="split")} < 8 THEN 'train' ELSE 'test' END AS split,
           CASE WHEN split = 'train' THEN CAST({PAIR_BUCKET_EXPR.format(salt="fold")} AS INTEGER) END AS fold
    FROM usable),
train AS (SELECT * FROM split_ratings WHERE split = 'train'),
test AS (SELECT * FROM split_ratings WHERE split = 'test')"""

RATING_LINES_CTE = r"""line_fields AS (SELECT *, string_split(line_text, ',') AS f FROM rating_lines),
parsed_lines AS (
    SELECT line_id, file_name,
           CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN try_cast(f[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]+ *') THEN try_cast(f[2] AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(f[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(f[3] AS DOUBLE) END AS rating,
           CASE WHEN line_text = (SELECT arg_min(line_text, line_id) FROM rating_lines) THEN 'header'
                WHEN trim(line_text, ' ') = '' THEN 'blank'
                WHEN len(f) < 3 THEN 'short'
                WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id'
                WHEN isfinite(rating) THEN 'good' ELSE 'bad_rating' END AS kind
    FROM line_fields)"""

CATALOG_UPDATE_CTE = """title_fields AS (
    SELECT line_id,
           regexp_extract(line_text, '^ *([+-]?[0-9]+) *,("(?:[^"]|"")*"|[^",][^,]*|)(?:,|$)', ['id', 'title']) AS f
    FROM movie_lines WHERE line_text <> (SELECT arg_min(line_text, line_id) FROM movie_lines)),
edition AS (
    SELECT try_cast(f.id AS BIGINT) AS item_id,
           arg_max(if(f.title LIKE '"%', replace(f.title[2:-2], '""', '"'), f.title), line_id) AS title
    FROM title_fields WHERE try_cast(f.id AS BIGINT) IS NOT NULL GROUP BY 1)"""

DOT_PRODUCT_EXPR = "list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])"

# Valid ratings with their predictions; the prediction is null if the user or item vector is missing.
PREDICTIONS_CTE = f"""{VALID_RATINGS_CTE},
predicted AS (
    SELECT user_id, item_id, rating, {DOT_PRODUCT_EXPR} AS prediction
    FROM usable LEFT JOIN user_vectors u USING (user_id) LEFT JOIN item_vectors i USING (item_id))"""

# Naive cross join used as the reference for rankings. The Spark jobs never materialize these rows.
SCORES_CTE = f"scores AS (SELECT user_id, item_id, {DOT_PRODUCT_EXPR} AS score FROM user_vectors u, item_vectors i)"

RANK_EXPR = "CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER)"

NONZERO_VECTORS_CTE = """item_directions AS (
    SELECT item_id, features::DOUBLE[] AS v FROM item_vectors WHERE list_dot_product(v, v) > 0),
user_directions AS (
    SELECT user_id, features::DOUBLE[] AS v FROM user_vectors WHERE list_dot_product(v, v) > 0)"""

COSINE_EXPR = "list_dot_product(a.v, b.v) / sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v))"
