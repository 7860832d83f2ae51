"""DuckDB SQL equivalents of the queries in `treeframe.plans.datasets`."""

from treeframe.plans.shared_sql import (
    EXAMPLE_ROOTS,
    ROOT_CELLS,
    ROOT_SEEDS,
    SCORES,
    snap_to_zero,
    tree_growth_ctes,
    node_id,
    build_query,
)


def parsed_headers_ctes(files: str = "header_files") -> str:
    """Return CTEs that parse header files into ``faults``, ``sound`` (valid) and ``domains``."""
    return rf"""
header_lines AS (
    SELECT dataset_id, line, starts_with(line, 'Class values: ') AS is_target,
           (row_number() OVER (PARTITION BY dataset_id ORDER BY place) - 1)::INT AS attr_idx
    FROM (SELECT dataset_id, unnest(lines) AS line, unnest(range(len(lines))) AS place
          FROM (SELECT *, regexp_split_to_array(file_text, '\r\n|\r|\n') AS lines FROM {files}))
    WHERE line <> '' AND NOT starts_with(line, 'Name File: ')
      AND NOT starts_with(line, 'Attributes values: ')),
header_columns AS (
    SELECT dataset_id, attr_idx, is_target,
           CASE WHEN NOT is_target THEN split_part(line, ':', 1) END AS attr,
           rtrim(CASE WHEN is_target THEN substr(line, 15) ELSE split_part(line, ':', 2) END, ',')
               AS listed,
           CASE WHEN listed = '' THEN []
                ELSE string_split(replace(listed, ' ', ''), ',') END AS known
    FROM header_lines),
faults AS (
    SELECT dataset_id, 'no_attribute' AS fault FROM {files}
    ANTI JOIN (FROM header_columns WHERE NOT is_target) USING (dataset_id)
    UNION SELECT dataset_id, 'no_class' FROM {files}
    ANTI JOIN (FROM header_columns WHERE is_target) USING (dataset_id)
    UNION SELECT dataset_id, 'class_not_last' FROM header_columns
    GROUP BY dataset_id HAVING min(attr_idx) FILTER (is_target) < max(attr_idx)
    UNION SELECT dataset_id, 'no_values' FROM header_columns WHERE len(known) = 0
    UNION SELECT dataset_id, 'repeated_value' FROM header_columns
    WHERE list_unique(known) < len(known)),
sound AS (
    SELECT dataset_id, (count(*) - 1)::INT AS k, list(attr ORDER BY attr_idx) AS names,
           list(known ORDER BY attr_idx) AS declared, max(len(known)) AS branch_factor
    FROM header_columns ANTI JOIN faults USING (dataset_id) GROUP BY ALL),
domains AS (
    SELECT dataset_id AS tree, dataset_id, attr_idx, unnest(range(len(known)))::INT AS value_idx,
           attr, is_target, unnest(known) AS value
    FROM header_columns ANTI JOIN faults USING (dataset_id))"""


def validated_lines_ctes(lines: str = "data_lines", files: str = "header_files") -> str:
    """Extend `parsed_headers_ctes` with ``checked`` (each line's status) and ``valid`` lines."""
    return f"""{parsed_headers_ctes(files)},
split_lines AS (
    SELECT *, CASE WHEN rtrim(line, ',') <> '' THEN string_split(rtrim(line, ','), ',') ELSE [] END
                  AS fields
    FROM {lines}),
located AS (
    SELECT * EXCLUDE (declared),
           list_transform(
               declared, lambda known, i: coalesce(list_position(known, fields[i]), 0) - 1
           ) AS places
    FROM split_lines LEFT JOIN sound USING (dataset_id)),
checked AS (
    SELECT *, CASE WHEN dataset_id NOT IN (SELECT dataset_id FROM {files}) THEN 'no_header'
                   WHEN k IS NULL THEN 'bad_header'
                   WHEN len(fields) = 0 THEN 'blank'
                   WHEN len(fields) <= k THEN 'short'
                   WHEN list_contains(places, -1) THEN 'undeclared'
                   ELSE 'loaded' END AS status
    FROM located),
valid AS (
    SELECT *, places[1:k] AS x, fields[k + 1] AS label FROM checked WHERE status = 'loaded')"""


_VALIDATED_LINES = validated_lines_ctes()
_EXAMPLES = "examples AS (SELECT dataset_id AS tree, x, label FROM valid)"

DECLARED_VALUES = build_query(
    parsed_headers_ctes(), "SELECT * EXCLUDE (tree) FROM domains"
)

HEADER_FAULTS = build_query(
    parsed_headers_ctes(),
    "SELECT dataset_id, fault, file_name FROM faults JOIN header_files USING (dataset_id)",
)

DATASET_VERDICTS = build_query(
    _VALIDATED_LINES,
    """
tallies AS (
    SELECT dataset_id, count(status) AS n_lines,
           count(*) FILTER (status IN ('blank', 'short')) AS n_short,
           count(*) FILTER (status = 'undeclared') AS n_undeclared,
           count(*) FILTER (status = 'loaded') AS n_valid,
           count(*) FILTER (status = 'loaded' AND len(fields) > k + 1) AS n_extra,
           count(file_name) > 0 AS has_header
    FROM checked FULL JOIN header_files USING (dataset_id) GROUP BY ALL)""",
    """
SELECT dataset_id,
       CASE WHEN NOT has_header THEN 'no_header' WHEN k IS NULL THEN 'bad_header'
            WHEN n_lines = 0 THEN 'no_lines' WHEN n_valid < n_lines THEN 'bad_lines'
            ELSE 'ok' END AS status,
       n_lines,
       CASE WHEN k > 0 THEN n_short END AS n_short,
       CASE WHEN k > 0 THEN n_undeclared END AS n_undeclared,
       CASE WHEN k > 0 THEN n_valid END AS n_valid,
       CASE WHEN k > 0 THEN n_extra END AS n_extra
FROM tallies LEFT JOIN sound USING (dataset_id)""",
)

DOMAIN_CARDINALITY = build_query(
    _VALIDATED_LINES,
    """
seen AS (
    SELECT DISTINCT dataset_id, unnest(range(k + 1)) AS attr_idx, unnest(places) AS value_idx,
           true AS occurs
    FROM valid)""",
    """
SELECT dataset_id, attr_idx, count(*)::INT AS n_declared, count(occurs)::INT AS n_seen,
       branch_factor::INT AS branch_factor
FROM domains JOIN sound USING (dataset_id) LEFT JOIN seen USING (dataset_id, attr_idx, value_idx)
GROUP BY ALL""",
)

_INVALID_VALUES = """
offenders AS (
    SELECT dataset_id, status, attr_idx, fields[attr_idx + 1] AS value, names[attr_idx + 1] AS attr
    FROM (SELECT *, unnest(range(k + 1))::INT AS attr_idx, unnest(places) AS place
          FROM checked WHERE status <> 'loaded')
    WHERE place = -1)"""

DOMAIN_VIOLATIONS = build_query(
    _VALIDATED_LINES,
    _INVALID_VALUES,
    "SELECT dataset_id, attr_idx, value, attr, count(*) AS n FROM offenders GROUP BY ALL",
)

EXTENDED_DOMAINS = build_query(
    _VALIDATED_LINES,
    _INVALID_VALUES,
    """
newcomers AS (
    SELECT dataset_id, attr_idx, value FROM offenders
    WHERE status = 'undeclared' AND value <> '' AND NOT regexp_matches(value, '[ :]')
    GROUP BY ALL HAVING count(*) >= 3)""",
    """
SELECT dataset_id, attr_idx, value_idx, value, false AS is_new FROM domains
UNION ALL
SELECT dataset_id, attr_idx,
       (len(known) - 1 + row_number() OVER (PARTITION BY dataset_id, attr_idx ORDER BY value))::INT,
       value, true
FROM newcomers JOIN header_columns USING (dataset_id, attr_idx)""",
)

LINE_OUTCOMES = build_query(
    _VALIDATED_LINES,
    """
SELECT DISTINCT file_id, line_no, dataset_id, status,
       CASE WHEN status = 'undeclared' THEN list_position(places, -1) - 1 END AS bad_idx,
       CASE WHEN status = 'loaded' THEN array_to_string(fields[1:k], ',') END AS features,
       CASE WHEN status = 'loaded' THEN fields[k + 1] END AS label
FROM checked""",
)

MERGED_COUNTS = build_query(
    _VALIDATED_LINES,
    """
SELECT dataset_id, attr_idx, fields[attr_idx + 1] AS value, label, count(*) AS n,
       count(DISTINCT date_trunc('month', written_at))::INT AS n_batches
FROM (SELECT *, unnest(range(k))::INT AS attr_idx FROM valid) GROUP BY ALL""",
)

BRANCH_TOTALS = build_query(
    _VALIDATED_LINES,
    _EXAMPLES,
    ROOT_CELLS,
    """
seen AS (
    SELECT grp AS tree, attr_idx, value AS value_idx, sum(n) AS size FROM cells GROUP BY ALL)""",
    """
SELECT dataset_id, attr_idx, value_idx, value, coalesce(size, 0)::BIGINT AS n,
       coalesce(size, 0) / n_valid AS share
FROM domains
JOIN (SELECT tree, count(*) AS n_valid FROM examples GROUP BY ALL) USING (tree)
LEFT JOIN seen USING (tree, attr_idx, value_idx)
WHERE NOT is_target""",
)

ATTRIBUTE_RANKS = build_query(
    _VALIDATED_LINES,
    _EXAMPLES,
    ROOT_CELLS,
    SCORES,
    f"""
SELECT dataset_id, attr_idx, names[attr_idx + 1] AS attr, n,
       {snap_to_zero("cond_entropy")} AS cond_entropy, {snap_to_zero("gain")} AS gain,
       (SELECT 1 + count(*) FROM scores other
        WHERE other.grp = own.grp
          AND own.cond_entropy - other.cond_entropy > 1e-10)::INT AS gain_rank
FROM scores own JOIN sound ON dataset_id = grp""",
)

CONFLICTING_EXAMPLES = build_query(
    _VALIDATED_LINES,
    """
classes AS (
    SELECT dataset_id, array_to_string(fields[1:k], ',') AS features, label, count(*) AS size
    FROM valid GROUP BY ALL)""",
    """
SELECT dataset_id, features, sum(size)::BIGINT AS n, count(*)::INT AS n_classes,
       first(label ORDER BY size DESC, label DESC) AS label,
       (sum(size) - max(size))::BIGINT AS n_errors
FROM classes GROUP BY ALL HAVING count(*) > 1""",
)

DATASET_TREES = build_query(
    _VALIDATED_LINES,
    _EXAMPLES,
    ROOT_SEEDS,
    "roots AS (SELECT dataset_id AS tree, '' AS path, 0 AS depth FROM sound)",
    tree_growth_ctes(),
    f"""
SELECT dataset_id, path, {node_id("path", "branch_factor")} AS node_id, edge_value,
       split_attr_idx, n, label
FROM nodes JOIN sound ON dataset_id = tree""",
)

RETRAINED_TREE_SIZES = build_query(
    _VALIDATED_LINES,
    _EXAMPLES,
    ROOT_SEEDS,
    EXAMPLE_ROOTS,
    tree_growth_ctes(),
    """
runs AS (
    SELECT dataset_id, CASE WHEN max(written_at) >= '2025-06-01' THEN 2 ELSE 1 END AS run_no,
           count(*) AS n_lines
    FROM valid GROUP BY dataset_id)""",
    """
SELECT dataset_id, run_no, n_lines, count(*) AS n_nodes, count(*) FILTER (is_leaf) AS n_leaves,
       max(depth) AS max_depth, max(split_attr_idx) FILTER (depth = 0) AS root_attr_idx
FROM nodes JOIN runs ON dataset_id = tree GROUP BY ALL""",
)

_REPORT_NODES = r"""
complete AS (
    SELECT report_id, dataset_id, written_at, lines[3:-2] AS body
    FROM (SELECT *, list_filter(string_split(file_text, chr(10)), lambda line: line <> '') AS lines
          FROM report_files)
    WHERE lines[2] = '---new tree---' AND lines[-1] = '---end tree---'),
body_lines AS (
    SELECT report_id, place, (length(part.margin) // 5 + 1)::INT AS depth, part.attr, part.value,
           CASE WHEN part.suffix <> '' THEN substr(part.suffix, 4) END AS printed_label
    FROM (SELECT report_id, unnest(range(len(body))) AS place,
                 regexp_extract(unnest(body), '^((?:\|----)*)([^:]*) = ([^ :]*)( : .*)?$',
                                ['margin', 'attr', 'value', 'suffix']) AS part
          FROM complete)),
linked AS MATERIALIZED (
    SELECT own.*, coalesce(above.place, -1) AS parent,
           row_number() OVER (PARTITION BY own.report_id, above.place ORDER BY own.place) - 1
               AS rank
    FROM body_lines own
    ASOF LEFT JOIN body_lines above
      ON above.report_id = own.report_id AND above.depth = own.depth - 1
     AND own.place > above.place),
printed AS (
    SELECT report_id, -1::BIGINT AS place, '' AS path, 0 AS depth, NULL::VARCHAR AS attr,
           NULL::VARCHAR AS value, len(body) = 0 AS is_leaf, NULL::VARCHAR AS printed_label,
           []::VARCHAR[] AS tests
    FROM complete
    UNION ALL
    SELECT l.report_id, l.place, ltrim(p.path || '.' || l.rank, '.'), l.depth, l.attr, l.value,
           l.printed_label IS NOT NULL, l.printed_label,
           list_append(p.tests, l.attr || ' = ' || l.value)
    FROM printed p JOIN linked l ON l.report_id = p.report_id AND l.parent = p.place)"""

IMPORTED_NODES = build_query(
    _REPORT_NODES,
    """
SELECT report_id, path, depth, attr AS edge_attr, value AS edge_value, is_leaf,
       nullif(printed_label, 'null') AS label
FROM printed""",
)

REPORT_PREDICTIONS = build_query(
    _VALIDATED_LINES,
    _REPORT_NODES,
    """
newest AS (
    SELECT dataset_id, first(report_id ORDER BY written_at DESC, report_id DESC) AS report_id
    FROM complete GROUP BY ALL),
followed AS (
    SELECT DISTINCT file_id, line_no, report_id, fields, names, -1::BIGINT AS place,
           NULL::VARCHAR AS printed_label
    FROM checked JOIN newest USING (dataset_id) WHERE k IS NOT NULL
    UNION ALL
    SELECT file_id, line_no, f.report_id, fields, names, l.place, l.printed_label
    FROM followed f JOIN linked l ON l.report_id = f.report_id AND l.parent = f.place
    WHERE l.value = fields[list_position(names, l.attr)]
    QUALIFY l.place = min(l.place) OVER (PARTITION BY file_id, line_no))""",
    """
SELECT file_id, line_no, report_id, nullif(max(printed_label), 'null') AS prediction
FROM followed GROUP BY ALL""",
)

REPORT_CHANGES = build_query(
    _REPORT_NODES,
    """
rules AS (
    SELECT DISTINCT report_id, printed_label, list_sort(list_distinct(tests)) AS tests
    FROM printed WHERE printed_label IS NOT NULL),
summaries AS (
    SELECT report_id, dataset_id, written_at,
           (SELECT count(*) FROM rules WHERE report_id = c.report_id) AS n_rules,
           (SELECT attr FROM body_lines WHERE report_id = c.report_id AND place = 0) AS root
    FROM complete c),
successions AS (
    SELECT *, lag(report_id) OVER age AS previous_id, lag(n_rules) OVER age AS n_before,
           lag(root) OVER age AS root_before
    FROM summaries WINDOW age AS (PARTITION BY dataset_id ORDER BY written_at, report_id)),
compared AS (
    SELECT *, (SELECT count(*) FROM rules a JOIN rules b USING (printed_label, tests)
               WHERE a.report_id = s.report_id AND b.report_id = s.previous_id) AS n_kept
    FROM successions s WHERE previous_id IS NOT NULL)""",
    """
SELECT report_id, dataset_id, previous_id, n_kept, n_rules - n_kept AS n_added,
       n_before - n_kept AS n_removed, root IS DISTINCT FROM root_before AS root_changed
FROM compared""",
)
