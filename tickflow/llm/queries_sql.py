"""Brute-force DuckDB SQL reference implementations for some of the corpus queries."""

_WORDS_SUBQUERY = r"""(
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
), classes AS (
    SELECT id, min(other) AS root, (SELECT count(*) FROM links WHERE links.id = reached.id) AS links
    FROM reached GROUP BY id
)"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
), sound AS MATERIALIZED (
    FROM nodes
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.id, b.id AS other FROM sound a JOIN sound b ON a.label = b.label AND a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), {_COMPONENTS_CTE}
SELECT id AS vec_id, links AS n_links, root AS component_id, id = root AS kept FROM classes"""

JACCARD_CLASSES = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, words FROM {_WORDS_SUBQUERY}
), ngrams AS (
    SELECT DISTINCT id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS ngram
    FROM nodes WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM ngrams
), links AS (
    SELECT a.id, b.id AS other FROM sized a JOIN sized b ON a.ngram = b.ngram AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, root AS class_id, links AS n_links, id = root AS kept FROM classes"""

DEDUPLICATED_WORDS = f"""
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM {_WORDS_SUBQUERY}
), windows AS (
    SELECT *, CASE WHEN place + 49 <= size THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) END AS passage
    FROM placed
), repeats AS (
    SELECT doc_id, word, place,
           passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

TOP_K_INNER_PRODUCTS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.steps, d.steps)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER best_first::INTEGER AS rank, vec_id, score FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20"""
