"""Connected components, outage paths and criticality, derived from the client hosts listed in each workbook.

Host names are compared ignoring surrounding whitespace and ASCII case. Workbook A depends on
workbook B if one of A's servers is a client of B.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import ascii_lower, strip
from fleetvitals.functions.values import to_number
from fleetvitals.operators.components import connected_components
from fleetvitals.operators.graph import Graph, find_nearest_goal, page_rank
from fleetvitals.operators.lookups import lookup, with_group_aggregates
from fleetvitals.operators.sheets import (
    headers,
    select_multi_sheet_columns,
    filter_sheets,
)
from fleetvitals.sources.storage import keeps_only_its_result, materialize

_CONNECTIONS_SHEET = "Connection Counts by IP Address"
_VERSION_SHEET = "Version Info"
_VOLUMES_SHEET = "Volume Info"
_COLUMNS_BY_SHEET = {
    _CONNECTIONS_SHEET: {"client": "host_name"},
    _VERSION_SHEET: {"server": "Server Name"},
    _VOLUMES_SHEET: {"free_percent": "Space Free %"},
}


@keeps_only_its_result
def client_groups(sheet_rows: DataFrame) -> DataFrame:
    """Assign each workbook to its connected component, where workbooks are connected by shared clients.

    Workbooks that share a client are linked only to the one with the lowest ID. This gives the same components
    as linking every pair, but stays linear even for a monitoring host shared by the whole fleet.
    """
    clients = _select_hosts(_extract_facts(sheet_rows, _CONNECTIONS_SHEET), "client")
    min_workbook_by_host = clients.groupBy("host").agg(
        F.min("workbook_id").alias("first_user")
    )
    edges = lookup(clients, min_workbook_by_host, ["host"]).select(
        "workbook_id", "first_user"
    )
    components = connected_components(edges).toDF("workbook_id", "component")
    client_counts = (
        min_workbook_by_host.groupBy("first_user")
        .count()
        .toDF("workbook_id", "n_first_uses")
    )
    members = (
        headers(filter_sheets(sheet_rows, [_CONNECTIONS_SHEET]))
        .join(components, "workbook_id", "left")
        .join(client_counts, "workbook_id", "left")
        .select(
            "workbook_id",
            F.coalesce("component", "workbook_id").alias("group_id"),
            "n_first_uses",
        )
        .fillna({"n_first_uses": 0})
    )
    groups = with_group_aggregates(
        members, ["group_id"], n_workbooks=F.count("*"), n_clients=F.sum("n_first_uses")
    )
    return groups.drop("n_first_uses")


@keeps_only_its_result
def exposed_to_full_disks(
    sheet_rows: DataFrame, min_free_percent: float = 10
) -> DataFrame:
    """Return the workbooks with a volume below ``min_free_percent``, plus their direct and transitive dependents."""
    facts = _extract_facts(
        sheet_rows, _CONNECTIONS_SHEET, _VERSION_SHEET, _VOLUMES_SHEET
    )
    low_disk_nodes = facts.filter(F.col("free_percent") < min_free_percent).select(
        F.col("workbook_id").alias("node")
    )
    return find_nearest_goal(_build_dependency_graph(facts), low_disk_nodes).toDF(
        "workbook_id", "hops", "source_id"
    )


@keeps_only_its_result
def criticality(
    sheet_rows: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each workbook's number of direct dependents and its PageRank in the dependency graph."""
    nodes = sheet_rows.select(F.col("workbook_id").alias("node"))
    ranks = page_rank(
        _build_dependency_graph(
            _extract_facts(sheet_rows, _CONNECTIONS_SHEET, _VERSION_SHEET)
        ),
        nodes,
        iterations,
        damping,
    )
    return ranks.toDF("workbook_id", "n_dependents", "score")


def _extract_facts(sheet_rows: DataFrame, *sheets: str) -> DataFrame:
    """Extract distinct (workbook_id, client, own_host, free_percent) rows from the given sheets in a single scan."""
    cells = select_multi_sheet_columns(
        filter_sheets(sheet_rows, sheets), _COLUMNS_BY_SHEET
    )
    facts = cells.select(
        "workbook_id",
        ascii_lower(strip(F.col("client"))).alias("client"),
        ascii_lower(strip(F.substring_index("server", "\\", 1))).alias("own_host"),
        to_number(F.col("free_percent")).alias("free_percent"),
    )
    return materialize(facts.distinct(), "hosts")


def _select_hosts(facts: DataFrame, host_column: str) -> DataFrame:
    return facts.filter(F.col(host_column) != "").select(
        "workbook_id", F.col(host_column).alias("host")
    )


def _build_dependency_graph(facts: DataFrame) -> Graph:
    servers = _select_hosts(facts, "own_host")
    clients = _select_hosts(facts, "client")
    return Graph.through_keys(
        servers.toDF("source", "key"), clients.toDF("target", "key")
    )
