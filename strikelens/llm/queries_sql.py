"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""


def _words(table: str, key: str) -> str:
    return rf"""
    SELECT {key}, regexp_extract_all(upper(replace(text, 'ß', 'ss')), '[\pL\pM\pN]+') AS words
    FROM {table}"""


def _shingles_sql(table: str, key: str) -> str:
    return f"""
    SELECT DISTINCT {key}, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS shingle
    FROM {table}"""


LEAKED_ITEMS_SQL = f"""
WITH item_words AS (
    SELECT *, least(len(words), 5) AS width
    FROM ({_words("benchmark", "item_id")}) WHERE len(words) > 0
), document_words AS (
    SELECT * FROM ({_words("documents", "doc_id")}), (SELECT DISTINCT width FROM item_words)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM ({_shingles_sql("item_words", "item_id")})
), leaks AS (
    SELECT doc_id, item_id, count(*) / size AS containment,
           min(len(string_split(shingle, ' '))) < 5 AS is_short
    FROM ({_shingles_sql("document_words", "doc_id")}) JOIN items USING (shingle)
    GROUP BY doc_id, item_id, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(*) FILTER (NOT is_short) > 0 AS contaminated,
       list_sort(list_distinct(list(if(is_short, NULL, item_id)))) AS item_ids,
       max(containment) FILTER (NOT is_short) AS containment,
       list_sort(list_distinct(list(if(is_short, item_id, NULL)))) AS short_item_ids
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), ahead AS (
    SELECT doc_id, number, list(line) OVER three AS run, list(number) OVER three AS numbers
    FROM lines WHERE regexp_matches(line, '[^\x09-\x0D ]')
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), copies AS (
    SELECT doc_id, number, numbers[size] AS last_number
    FROM (SELECT *, unnest(range(1, len(run) + 1)) AS size FROM ahead)
    QUALIFY row_number() OVER (PARTITION BY run[1:size] ORDER BY doc_id, number) > 1
        AND (size = 3 OR length(array_to_string(run[1:size], '')) >= 50
             OR count(*) OVER (PARTITION BY run[1:size]) >= 10)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(number, last_number + 1)) AS number, true AS is_removed
    FROM copies
), rebuilt AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '')
               AS text,
           count(is_removed) FILTER (regexp_matches(line, '[^\x09-\x0D ]')) AS n_removed_lines
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)"""

INFILLING_SPLITS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\n]*\n|[^\n]+') AS units, len(units) AS n,
           [('0x' || substr(sha256(concat('7:', doc_id)), 1 + 8 * i, 8))::BIGINT FOR i IN range(4)]
               AS draws
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), parts AS (
    SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
           coalesce(array_to_string(units[1:cuts[1]], ''), '') AS head,
           coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(units[cuts[2] + 1:], ''), '') AS tail,
           CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') THEN 'plain'
                WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
                        ELSE text END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts"""


def build_trie_nodes_sql(conversations_sql: str) -> str:
    """Build the trie-node SQL for a subquery with one row per ``conv_id`` and a ``turns`` list."""
    return rf"""
    WITH prefixes AS (
        SELECT conv_id, turns, unnest(range(len(turns) + 1)) AS depth FROM ({conversations_sql})
    ), nodes AS (
        SELECT turns[1:depth] AS node, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
               count(DISTINCT turns[depth + 1]) AS n_children,
               string_agg(conv_id, ',' ORDER BY conv_id) FILTER (len(turns) = depth) AS ends
        FROM prefixes GROUP BY ALL
    ), subtrees AS (
        SELECT node[1:above] AS node, count(*) FILTER (n_children = 0) AS n_leaves,
               sum((n_convs - 1) * words)::BIGINT AS saved_tokens
        FROM (
            SELECT *, unnest(range(depth + 1)) AS above,
                   len(regexp_extract_all(coalesce(node[-1].text, ''), '[^ \x09-\x0D]+')) AS words
            FROM nodes
        ) GROUP BY ALL
    )
    SELECT own.conv_id, own.depth, parent.conv_id AS parent_conv_id, own.n_convs, own.n_children,
           n_leaves, saved_tokens, sha256(coalesce(own.ends, '')) AS ends_sha256
    FROM nodes AS own JOIN subtrees USING (node)
    LEFT JOIN nodes AS parent ON parent.node = own.node[1:-2] AND parent.depth = own.depth - 1"""


CONVERSATION_TRIE_SQL = build_trie_nodes_sql("""
    SELECT conv_id,
           list({role: role, text: text} ORDER BY turn NULLS FIRST,
                sha256(concat_ws(':', length(role), role, text))) AS turns
    FROM (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
        FROM conversations
    ) GROUP BY conv_id""")
