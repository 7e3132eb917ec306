"""DuckDB reference queries that compute the text plans' results independently of the operators."""

_TEXT = "coalesce(text, '')"
_WORD = r"'[^\x20\x09-\x0D]+'"


def _shingles_sql(words: str, width: int) -> str:
    """Return a SQL expression listing all shingles of ``width`` consecutive ``words``."""
    shingle = f"array_to_string({words}[i : i + {width - 1}], ' ')"
    return f"[{shingle} FOR i IN range(1, len({words}) - {width - 2})]"


REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words FROM documents),
windows AS (
    SELECT doc_id, unnest({_shingles_sql("words", 50)}) AS passage,
        unnest(range(1, len(words) - 48)) AS start
    FROM split
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id
), removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256({_TEXT}) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), split AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words FROM lowered),
sets AS (
    SELECT doc_id, if(
        len(words) BETWEEN 1 AND 4, [array_to_string(words, ' ')],
        list_distinct({_shingles_sql("words", 5)})
    ) AS shingles FROM split
), entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS goal FROM sets
    UNION SELECT doc_id, other FROM reached JOIN links ON goal = one
)
SELECT doc_id, len(shingles) AS n_shingles, min(goal) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

_BARE_WORDS = rf"regexp_extract_all(lower({_TEXT}), '[0-9a-z\x{{80}}-\x{{10FFFF}}]+')"

BENCHMARK_LEAKS_SQL = f"""
WITH items AS (SELECT DISTINCT item_id, text, {_BARE_WORDS} AS words FROM benchmark),
texts AS (SELECT doc_id, {_BARE_WORDS} AS words FROM documents),
wanted AS (
    SELECT item_id, text, len(shingles) AS size, unnest(shingles) AS shingle
    FROM (SELECT *, list_distinct({_shingles_sql("words", 5)}) AS shingles FROM items)
), present AS (SELECT doc_id, unnest(list_distinct({_shingles_sql("words", 5)})) AS shingle FROM texts),
matches AS (
    SELECT doc_id, item_id AS item, count(*) / size AS share
    FROM present JOIN wanted USING (shingle)
    GROUP BY doc_id, item_id, text, size HAVING 100 * count(*) >= 80 * size
    UNION ALL
    SELECT doc_id, item_id, 1 FROM texts t JOIN items i
    ON len(i.words) BETWEEN 1 AND 4 AND contains(
        ' ' || array_to_string(t.words, ' ') || ' ', ' ' || array_to_string(i.words, ' ') || ' ')
)
SELECT doc_id, count(share) > 0 AS contaminated, count(DISTINCT item) AS n_items,
    first(item ORDER BY share DESC, item) AS item_id, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = rf"""
WITH spaced AS (
    SELECT doc_id, regexp_replace({_TEXT}, '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM spaced WINDOW same AS (PARTITION BY text)
"""

URL_VERDICTS_SQL = """
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS part
    FROM pages
), places AS (
    SELECT page_id, part.p AS path,
        translate(part.h, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NUMBERED_TURNS = """
SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text) AS depth
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {turns})
"""


def prefix_trie_sql(turns: str, conv_ids: str) -> str:
    """Return the trie report query for ``turns``, aggregating each node over all descendants."""
    return f"""
    WITH paths AS (
        SELECT conv_id, depth, strlen(text) AS tokens,
            string_agg(md5(role) || md5(text), '') OVER (PARTITION BY conv_id ORDER BY depth)
                AS path
        FROM ({NUMBERED_TURNS.format(turns=turns)})
        UNION ALL SELECT DISTINCT conv_id, 0, 0, '' FROM {conv_ids}
    ), nodes AS (
        SELECT path, depth, tokens, min(conv_id) AS first_id, count(*) AS n_convs,
            string_agg(conv_id, ',' ORDER BY conv_id) FILTER (is_end) AS ends
        FROM (SELECT *, depth = max(depth) OVER (PARTITION BY conv_id) AS is_end FROM paths)
        GROUP BY path, depth, tokens
    ), counted AS (
        SELECT nodes.*, coalesce(children, 0) AS n_children FROM nodes LEFT JOIN (
            SELECT left(path, -64) AS path, count(*) AS children
            FROM nodes WHERE depth > 0 GROUP BY 1
        ) USING (path)
    ), totals AS (
        SELECT left(path, 64 * top) AS path, count(*) FILTER (n_children = 0) AS n_leaves,
            sum((n_convs - 1) * tokens)::BIGINT AS saved_tokens
        FROM (SELECT *, unnest(range(depth + 1)) AS top FROM counted) GROUP BY 1
    )
    SELECT n.first_id AS conv_id, n.depth, p.first_id AS parent_conv_id, n.n_convs, n_children,
        n_leaves, saved_tokens, sha256(coalesce(n.ends, '')) AS ends_sha256
    FROM counted n JOIN totals USING (path)
    LEFT JOIN nodes p ON p.path = if(n.depth > 0, left(n.path, -64), NULL)
    """


CONVERSATION_PREFIXES_SQL = prefix_trie_sql("conversations", "conversations")

LETTER_RUNS = rf"""
SELECT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (
    SELECT doc_id, unnest(regexp_extract_all({_TEXT}, '[A-Za-z\x{{C0}}-\x{{FF}}]+')) AS run
    FROM documents
)
"""


def spelling_groups_sql(occurrences: str) -> str:
    """Return a query that clusters the ``word`` rows of a subquery via single-letter deletions."""
    return f"""
    WITH RECURSIVE words AS (
        SELECT word, count(*) AS n FROM ({occurrences})
        WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
    ), shortened AS (
        SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
        FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
    ), near AS (
        SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest)
        WHERE a.word <> b.word
        UNION SELECT word, rest FROM shortened UNION SELECT rest, word FROM shortened
    ), around AS (
        SELECT near.word, count(*) AS neighbours, first(other ORDER BY n DESC, other) AS best,
            max(n) AS best_n
        FROM near JOIN words ON words.word = other GROUP BY near.word
    ), forms AS (
        SELECT word, if(best_n >= 10 * n, best, NULL) AS form, n, coalesce(neighbours, 0) AS n_near,
            if(best_n >= 10 * n, best_n, NULL) AS form_n
        FROM words LEFT JOIN around USING (word)
    ), followed AS (
        SELECT word, word AS root, form AS onward FROM forms UNION ALL
        SELECT followed.word, forms.word, form FROM followed JOIN forms ON forms.word = onward
    )
    SELECT word, form, root, n, n_near, form_n
    FROM forms JOIN followed USING (word) WHERE onward IS NULL
    """


SPELLING_VARIANTS_SQL = spelling_groups_sql(LETTER_RUNS)
