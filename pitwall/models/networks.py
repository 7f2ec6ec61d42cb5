"""Connected components of the teammate graph, within which drivers can be compared."""

from pyspark.sql import DataFrame

from pitwall.analytics.drivers import LINEUP_KEY, get_lineup_entries
from pitwall.operators.graph import connected_components
from pitwall.operators.joins import join_group_summary, join_in_tiles
from pitwall.operators.shaping import with_columns, summarise, union_all
from pitwall.scratch import materialize
from pitwall.warehouse.star import Star


def find_teammate_networks(star: Star) -> DataFrame:
    """Return each driver's teammate count and network, identified by its smallest driver id."""
    lineup_entries = materialize(get_lineup_entries(star))
    # An edge to one member of each line-up gives the same components as edges to all members.
    components = connected_components(
        lineup_entries.selectExpr("driver_id AS a", "anchor AS b")
    )
    drivers = _count_teammates(lineup_entries).join(
        components.toDF("driver_id", "component"), "driver_id", "left"
    )
    drivers = materialize(
        with_columns(drivers, component="coalesce(component, driver_id)")
    )
    networks = summarise(
        drivers, ["component"], network_id="min(driver_id)", network_size="count(*)"
    )
    return join_group_summary(drivers, networks, ["component"]).drop("component")


def _count_teammates(lineup_entries: DataFrame) -> DataFrame:
    """Count each driver's distinct ``teammates``.

    Drivers with identical sets of line-ups are deduplicated to one representative, the ``proxy``.
    Teammates in its largest line-up are counted from that line-up's size, so pairs are generated
    only for its other line-ups.
    """
    fingerprint = {
        f"hash{n}": f"bit_xor(xxhash64({n}, race_id, team_id))" for n in range(2)
    }
    driver_hashes = summarise(lineup_entries, ["driver_id"], **fingerprint)
    proxy_groups = summarise(
        driver_hashes, [*fingerprint], proxy="min(driver_id)", people="count(*)"
    )
    drivers = materialize(
        join_group_summary(driver_hashes, proxy_groups, [*fingerprint]).drop(
            *fingerprint
        )
    )
    proxy_entries = materialize(
        lineup_entries.join(drivers.filter("driver_id = proxy"), "driver_id").drop(
            "driver_id", "anchor"
        )
    )

    largest_by_proxy = summarise(
        proxy_entries, ["proxy"], home="max(struct(crowd, race_id, team_id))"
    )
    largest_lineups = materialize(largest_by_proxy.select("proxy", "home.*"))
    other_lineups = proxy_entries.join(
        largest_lineups, [*LINEUP_KEY, "proxy"], "left_anti"
    ).drop("people")
    members = proxy_entries.withColumnRenamed("proxy", "other")
    pairs = join_in_tiles(other_lineups, members, LINEUP_KEY, "crowd")
    distinct_pairs = pairs.select("proxy", "other", "people").distinct()
    additional_pairs = join_group_summary(
        join_group_summary(distinct_pairs, largest_lineups, ["proxy"]),
        members,
        [*LINEUP_KEY, "other"],
        "left_anti",
    )
    partial_counts = union_all(
        df.selectExpr("proxy", f"{count_expr} AS n")
        for df, count_expr in (
            (largest_lineups, "crowd - 1"),
            (additional_pairs, "people"),
        )
    )
    counts = summarise(partial_counts, ["proxy"], teammates="sum(n)")
    return join_group_summary(drivers, counts, ["proxy"]).select(
        "driver_id", "teammates"
    )
