"""What the corpus queries compute, in plain DuckDB SQL, as far as SQL can state it.

These statements group whole strings and form all pairs. They are meant for small tables, to check
the queries against. Each gives some of its query's columns, under the same names.
"""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_TEXT = "coalesce(text, '')"
_LOWER_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _docs_cte(text: str, word: str) -> str:
    return f"""
    docs AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, doc_id, text,
               regexp_extract_all({text}, {word}) AS words
        FROM documents
    )"""


WORDS_OUTSIDE_REPEATED_WINDOWS = f"""
    WITH {_docs_cte(_TEXT, _WORD_PATTERN)},
    words AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    windows AS (
        SELECT doc, place, string_agg(word, ' ') OVER ahead AS passage FROM words
        WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        QUALIFY count(*) OVER ahead = 35
    ),
    repeated AS (SELECT doc, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
    removed AS (SELECT doc, unnest(range(place, place + 35)) AS place FROM repeated),
    kept AS (
        SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
        FROM words ANTI JOIN removed USING (doc, place) GROUP BY doc
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(kept.kept, '')) AS kept_sha256
    FROM docs LEFT JOIN kept USING (doc)
"""

SHINGLE_SIMILARITY_CLASSES = f"""
    WITH RECURSIVE {_docs_cte(_LOWER_TEXT, _WORD_PATTERN)},
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc, unnest([
            array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))
        ]) AS shingle
        FROM docs WHERE len(words) > 0
    ),
    sizes AS (SELECT doc, count(*) AS size FROM shingles GROUP BY doc),
    links AS MATERIALIZED (
        SELECT one.doc AS a, other.doc AS b
        FROM shingles one JOIN shingles other USING (shingle)
        JOIN sizes one_size ON one_size.doc = one.doc
        JOIN sizes other_size ON other_size.doc = other.doc
        WHERE one.doc <> other.doc
        GROUP BY a, b, one_size.size, other_size.size
        HAVING 100 * count(*) >= 85 * (one_size.size + other_size.size - count(*))
    ),
    reached(doc, other) AS (
        SELECT doc, doc FROM docs UNION SELECT doc, b FROM reached JOIN links ON a = other
    ),
    classes AS (
        SELECT reached.doc, min(doc_id) AS component_id
        FROM reached JOIN docs ON docs.doc = other GROUP BY reached.doc
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
           (SELECT count(*) FROM links WHERE a = docs.doc) AS n_links
    FROM docs JOIN classes USING (doc) LEFT JOIN sizes USING (doc)
"""

BENCHMARK_WINDOW_HITS = f"""
    WITH {_docs_cte(_LOWER_TEXT, _ALPHANUMERIC_WORD_PATTERN)},
    items AS (
        SELECT item_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_WORD_PATTERN}) AS words,
               least(len(words), 10) AS size
        FROM benchmark WHERE size > 0
    ),
    item_windows AS (
        SELECT item_id, unnest([
            array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
        ]) AS passage
        FROM items
    ),
    doc_windows AS (
        SELECT doc, size, unnest(range(1, len(words) - size + 2)) AS place, unnest([
            array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
        ]) AS passage
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM docs)
    ),
    hit_words AS (
        SELECT doc, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
        FROM doc_windows JOIN item_windows USING (passage)
    )
    SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words,
           count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM docs LEFT JOIN hit_words USING (doc) GROUP BY doc
"""

BASE_QUALITY_COUNTS = f"""
    WITH {_docs_cte(_TEXT, _WORD_PATTERN)},
    triples AS (
        SELECT doc, unnest(range(1, len(words) - 1)) AS place,
               unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS triple
        FROM docs
    ),
    repeated AS (FROM triples QUALIFY count(*) OVER (PARTITION BY doc, triple) > 1),
    covered AS (
        SELECT doc, count(DISTINCT place) AS n
        FROM (SELECT doc, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc
    ),
    lined AS (
        SELECT *, [
            line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})
        ] AS lines
        FROM docs
    )
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM lined LEFT JOIN covered USING (doc)
"""
