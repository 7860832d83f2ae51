"""Jobs that import, score from, diff and verify an archive of text reports.

The archive is a table of ``report_id, dataset_id, written_at, file_text``. By default a report is
complete only if it starts with a timing line; ``timed=False`` also accepts those without one, such
as the reports that this library writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from treeframe.errors import MalformedTreeError
from treeframe.functions import paths
from treeframe.functions.categories import UNDECLARED, index_of, split_fields
from treeframe.functions.sql import Sql, aggregate, derive, comma_separated, quoted
from treeframe.operators.counts import build_contingency_table
from treeframe.operators.examples import CELL_COUNT_SQL, Examples, aggregate_examples
from treeframe.operators.gathering import KeyPartitioning
from treeframe.operators.lookup import SALT_COLUMN, Lookup
from treeframe.operators.ordering import number_rows
from treeframe.operators.rendering import EMPTY_LABEL
from treeframe.operators.routing import Router, leaf_label
from treeframe.operators.schema import Schemas
from treeframe.operators.splits import decide_splits
from treeframe.operators.staging import (
    checkpointed,
    materialize_with_metrics,
    repartition_if_small,
)
from treeframe.operators.validation import validate_lines
from treeframe.session import run_concurrently
from treeframe.sources.reports import (
    parse_report_nodes,
    parse_report_rules,
    extract_report_bodies,
)
from treeframe.sources.tables import save_table

_RECENCY_ORDER = ["written_at", "report_id"]
_REPORT_KEY = ["dataset_id", "report_id"]
# Classifies how a report's node differs from the node that retraining would produce.
_FINDING: Sql = f"""
CASE WHEN printed.kind = 'leaf' AND kind = 'inner' THEN 'should_split'
     WHEN printed.kind = 'inner' AND kind = 'leaf' THEN 'should_stop'
     WHEN kind = 'inner' AND printed.split_attr_idx <> split_attr_idx THEN 'other_attr'
     WHEN kind = 'inner' AND NOT printed.as_declared THEN 'other_branches'
     WHEN kind = 'leaf' AND depth > 0 AND NOT printed.label <=> nullif(label, '{EMPTY_LABEL}')
         THEN 'other_label'
     ELSE 'ok' END"""


def import_reports(
    archive: DataFrame, output_path: str, timed: bool = True
) -> DataFrame:
    """Parse complete reports into ``nodes``, list the rest in ``rejected`` and return the nodes."""
    reports = extract_report_bodies(archive, timed)
    nodes = parse_report_nodes(reports, ["report_id", "dataset_id"])
    rejected_df = reports.filter("body IS NULL").drop("body")
    return run_concurrently(
        archive.sparkSession,
        lambda: save_table(nodes, f"{output_path}/nodes"),
        lambda: save_table(rejected_df, f"{output_path}/rejected"),
    )[0]


def score_from_reports(
    lines: DataFrame, archive: DataFrame, schemas: Schemas, timed: bool = True
) -> DataFrame:
    """Add ``report_id`` and ``prediction`` from the latest complete report of each line's dataset.

    Lines are matched to branches by text, so they need not be valid under the current header.
    Lines are dropped if their dataset has no valid header or no complete report.
    """
    latest_expr = (
        f"max_by(struct(report_id, body), struct({comma_separated(_RECENCY_ORDER)}))"
    )
    latest_df = aggregate(
        _complete_reports(archive, timed), ["dataset_id"], newest=latest_expr
    )
    with_headers_df = schemas.attach(
        latest_df.select("dataset_id", "newest.*"), few_per_key=True
    ).filter("sound")
    nodes = parse_report_nodes(with_headers_df, ["dataset_id", "report_id", "names"])
    indexed_nodes = derive(nodes, split_attr_idx=index_of("names", "split_attr"))
    # Each tree was parsed from a single archive row, so it is known to fit in one row.
    router = Router(indexed_nodes, None, ["dataset_id"], ["report_id"])
    routed_df = router.route(lines, features=split_fields("line"))
    return routed_df.filter("node IS NOT NULL").selectExpr(
        *map(quoted, lines.columns), "node.report_id", f"{leaf_label()} AS prediction"
    )


def diff_reports(archive: DataFrame, timed: bool = True) -> DataFrame:
    """Count the rules kept, added and removed by each complete report that has a predecessor."""
    reports = _complete_reports(archive, timed)
    # Sort only the ids, so the report bodies of a frequently retrained dataset stay distributed.
    report_ids, metrics = materialize_with_metrics(
        reports.select("dataset_id", *_RECENCY_ORDER), size="count(*)"
    )
    ranked_ids = number_rows(
        report_ids, ["dataset_id"], _RECENCY_ORDER, "turn", metrics["size"]
    )
    ranked_reports = reports.join(ranked_ids.select("report_id", "turn"), "report_id")
    # Parse each report once, then group it once with its predecessor and once with its successor.
    report_struct = "struct(report_id, root_attr, rules)"
    report_pairs = aggregate(
        derive(
            parse_report_rules(ranked_reports), meeting="explode(array(turn, turn + 1))"
        ),
        ["dataset_id", "meeting"],
        newer=f"first(if(turn = meeting, {report_struct}, NULL)) IGNORE NULLS",
        older=f"first(if(turn < meeting, {report_struct}, NULL)) IGNORE NULLS",
    )
    return report_pairs.filter("newer IS NOT NULL AND older IS NOT NULL").selectExpr(
        "newer.report_id",
        "dataset_id",
        "older.report_id AS previous_id",
        "bigint(size(array_intersect(newer.rules, older.rules))) AS n_kept",
        "size(newer.rules) - n_kept AS n_added",
        "size(older.rules) - n_kept AS n_removed",
        "NOT newer.root_attr <=> older.root_attr AS root_changed",
    )


def verify_reports(
    lines: DataFrame, archive: DataFrame, schemas: Schemas, timed: bool = True
) -> DataFrame:
    """Recompute every node of every complete report from the current valid lines that reach it.

    Returns ``report_id``, ``path``, the line count ``n``, the majority ``label``, the
    ``best_attr_idx`` that training would split on, and the first ``finding`` that applies:
    ``should_split``, ``should_stop``, ``other_attr``, ``other_branches`` (not the declared values
    in order), ``other_label`` or ``ok``.

    A name in a report resolves to the first attribute with that name. A line follows the first
    matching branch and stops if none matches. Datasets without a valid header are skipped.

    Lines are read once and aggregated. Each dataset's examples and reports are co-located in one
    task for routing, counting and split selection. Only skewed datasets use partial aggregation.
    """
    nodes = checkpointed(
        _resolve_against_current_headers(_complete_reports(archive, timed), schemas)
    )
    reports = _report_sizes(nodes)
    examples = _build_examples_for_reports(lines, reports, schemas)
    # The bound from the examples counts classes across all datasets, so it grows with them.
    node_cells = min(examples.node_cells, schemas.node_cells)
    workload_df = examples.rows.unionByName(reports, allowMissingColumns=True)
    # For each report, a contingency cell is counted and then summed into two marginal totals.
    partitioning = KeyPartitioning(
        workload_df,
        ["dataset_id"],
        f"3 * {CELL_COUNT_SQL} * count(n_nodes) + sum(n_nodes)",
    )

    partitioned_df = partitioning.gather(partitioning.ordinary(examples.rows))
    recomputed_df = _recompute_nodes(
        partitioning.ordinary(nodes), partitioned_df, node_cells, partitioning
    )
    if partitioning.has_busy_keys:
        skewed_lookup = Lookup.of(
            partitioning.busy(reports).select(*_REPORT_KEY), ["dataset_id"]
        )
        report_examples = skewed_lookup.join(partitioning.busy(examples.rows))
        recomputed_df = recomputed_df.unionByName(
            _recompute_nodes(partitioning.busy(nodes), report_examples, node_cells)
        )
    return derive(
        recomputed_df, best_attr_idx="split_attr_idx", finding=_FINDING
    ).select("report_id", "path", "n", "label", "best_attr_idx", "finding")


def _report_sizes(nodes: DataFrame) -> DataFrame:
    """Materialize each report's ``dataset_id`` and ``n_nodes``, raising on duplicate report ids."""
    sizes = aggregate(
        nodes,
        ["report_id"],
        dataset_id="max(dataset_id)",
        n_nodes="count(*)",
        n_roots="count_if(depth = 0)",
    )
    materialized_df, metrics = materialize_with_metrics(
        sizes, repeated="bool_or(n_roots > 1)"
    )
    if metrics["repeated"]:
        raise MalformedTreeError("Several trees have the same report_id")
    return materialized_df.drop("n_roots")


def _build_examples_for_reports(
    lines: DataFrame, reports: DataFrame, schemas: Schemas
) -> Examples:
    """Aggregate valid lines of datasets with a report, reusing the header join's partitioning."""
    report_schemas = Schemas(
        schemas.headers.join(reports, "dataset_id", "left_semi"), schemas.keys
    )
    valid_df = validate_lines(lines, report_schemas, keep_slices=True).filter(
        "sound AND valid"
    )
    salt_cols = [SALT_COLUMN] if SALT_COLUMN in valid_df.columns else []
    return aggregate_examples(valid_df, ["dataset_id", *salt_cols])


def _recompute_nodes(
    nodes: DataFrame,
    examples: DataFrame,
    node_cells: int,
    partitioning: KeyPartitioning | None = None,
) -> DataFrame:
    """Recompute each node as training would, keeping the report's version in ``printed``.

    The examples must be either partitioned by dataset or replicated for each ``report_id``.
    """
    # Each tree was parsed from a single archive row, so it is known to fit in one row.
    router = Router(nodes, None, _REPORT_KEY, ["report_id", "trail"])
    if partitioning is not None:
        router = router.beside(partitioning)
    routed_df = router.route(examples, features="CAST(features AS array<string>)")
    node_examples = derive(
        derive(routed_df, depth="explode(sequence(0, node.depth))"),
        report_id="node.report_id",
        path=paths.ancestor_path("node.path", "depth"),
        used="array_distinct(slice(node.trail, 1, depth))",
    )
    frontier = nodes.selectExpr(
        *_REPORT_KEY,
        "path",
        f"array_remove(array_distinct(trail), {UNDECLARED}) AS used",
        "struct(kind, split_attr_idx, as_declared, label) AS printed",
    )
    counts = build_contingency_table(node_examples, [*_REPORT_KEY, "path"])
    return decide_splits(
        frontier,
        counts,
        _REPORT_KEY,
        node_cells=node_cells,
        gathered=partitioning is not None,
    )


def _resolve_against_current_headers(reports: DataFrame, schemas: Schemas) -> DataFrame:
    """Parse report nodes and replace attribute names and values with their header indices."""
    with_headers_df = schemas.attach(repartition_if_small(reports)).filter("sound")
    nodes = parse_report_nodes(
        with_headers_df,
        ["dataset_id", "report_id", "names", "declared"],
        with_trail=True,
    )
    domain_expr = "get(declared, split_attr_idx)"
    return derive(nodes, split_attr_idx=index_of("names", "split_attr")).selectExpr(
        "dataset_id",
        "report_id",
        "path",
        "depth",
        "kind",
        "label",
        "split_attr_idx",
        f"branches <=> {domain_expr} AS as_declared",
        f"transform(branches, value -> string({index_of(domain_expr, 'value')})) AS branches",
        f"transform(trail, name -> {index_of('names', 'name')}) AS trail",
    )


def _complete_reports(archive: DataFrame, timed: bool) -> DataFrame:
    return extract_report_bodies(archive, timed).filter("body IS NOT NULL")
