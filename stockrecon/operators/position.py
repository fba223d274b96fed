"""Stock position: book, warehouse and waiting stock per scope, snapshot and product.

A scope is one row of ``recon_scope`` (company, branch and warehouse layout).
Every operator keeps the scope and ``snapshot_ts`` as columns, so one plan
covers all scopes and all snapshots.

Layouts:

* ``HQ``: warehouse stock = registered head-office bins (except the
  stock-adjustment zone) + automated-storage base stock + unbooked net flow.
* ``OVERSEAS``: warehouse stock = bins registered to the scope's branch.
* anything else: warehouse stock is unknown (null).

Book stock always comes from the ledger over the scope's branch warehouses,
excluding quarantine warehouses and rows flagged as trouble stock.  Codes are
compared exactly (case and spaces matter) and repeated source rows are counted
every time they occur, as the source system does.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.sources.tables import Sources

SCOPE = ["comp_cd", "branch_cd"]
POSITION_COLUMNS = [
    "comp_cd", "branch_cd", "snapshot_ts", "prod_cd", "prod_nm", "brand_nm", "prod_use_yn",
    "cms_total_qty", "wms_total_qty", "agv1_qty", "agv4_qty", "loc_qty", "waiting_qty",
    "has_waiting_qty",
]


PART_KEYS = ["branch_cd", "layout", "snapshot_ts", "prod_cd"]
PART_SUMS = {"cms_qty": "cms", "loc_qty": "loc", "io_qty": "io"}
#: Source rows that one task sums on average; more rows make more tasks, not larger ones.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class PositionRules:
    """Business constants of the position, as parameters."""

    lang_cd: str = "KOR"
    quarantine_prefix: str = "TROUBLE"
    head_office_layout: str = "HQ"
    overseas_layout: str = "OVERSEAS"
    head_office_branch: int = 0
    adjustment_zone: str = "ADJUST"


DEFAULT_RULES = PositionRules()


def product_dim(product: DataFrame, product_lang: DataFrame, brand_lang: DataFrame,
                rules: PositionRules = DEFAULT_RULES) -> DataFrame:
    """Each product with its name and brand name in ``rules.lang_cd``.

    Inner joins: a product without a name in that language, without a brand
    or without a brand name is absent; a product with two names appears twice.
    The in-use flag is carried, not filtered.
    """
    names = product_lang.where(F.col("lang_cd") == rules.lang_cd).select("prod_cd", "prod_nm")
    brands = brand_lang.where(F.col("lang_cd") == rules.lang_cd).select("brand_cd", "brand_nm")
    return (
        product.select("prod_cd", "brand_cd", F.col("use_yn").alias("prod_use_yn"))
        .join(names, "prod_cd")
        .join(brands, "brand_cd")
        .select("prod_cd", "prod_nm", "brand_nm", "prod_use_yn")
    )


def _is_quarantine(name: Column, prefix: str) -> Column:
    # Case-insensitive prefix test without trimming: ' TROUBLE' is not quarantine.
    return F.lower(name).startswith(prefix.lower())


def _usable_warehouses(warehouse: DataFrame, rules: PositionRules) -> DataFrame:
    return warehouse.where(
        F.col("whouse_nm").isNotNull()
        & F.col("branch_cd").isNotNull()
        & ~_is_quarantine(F.col("whouse_nm"), rules.quarantine_prefix)
    )


def warehouse_scope(recon_scope: DataFrame, warehouse: DataFrame,
                    rules: PositionRules = DEFAULT_RULES) -> DataFrame:
    """Warehouses whose book stock counts for each scope (same branch, not quarantine)."""
    return (
        recon_scope.select("comp_cd", "branch_cd")
        .join(_usable_warehouses(warehouse, rules), "branch_cd")
        .select("comp_cd", "branch_cd", "whouse_cd", "whouse_nm")
    )


def book_stock(recon_scope: DataFrame, warehouse: DataFrame, ledger: DataFrame,
               rules: PositionRules = DEFAULT_RULES) -> DataFrame:
    """Sum of ledger ``stock_qty`` with ``trbl_yn = 0`` per scope, snapshot and code.

    The warehouse map is a small dimension, so the join is a map-side
    broadcast and the sum is partially aggregated before its shuffle; the
    warehouse that holds a large share of the ledger therefore creates no hot
    partition.
    """
    scoped = warehouse_scope(recon_scope, warehouse, rules).select("comp_cd", "branch_cd",
                                                                   "whouse_cd")
    return (
        ledger.where(F.col("trbl_yn") == 0)
        .join(scoped, "whouse_cd")
        .groupBy("comp_cd", "branch_cd", "snapshot_ts", "prod_cd")
        .agg(F.sum("stock_qty").alias("qty"))
    )


def head_office_bins(bin_location: DataFrame, rules: PositionRules) -> DataFrame:
    zone = F.col("zone")
    return bin_location.where(
        (F.col("branch_cd") == rules.head_office_branch)
        & (zone.isNull() | (zone != rules.adjustment_zone))
    ).select("loc_barcode")


def location_stock(bin_location: DataFrame, bin_stock: DataFrame,
                   rules: PositionRules = DEFAULT_RULES) -> DataFrame:
    """Head-office bin stock per snapshot and code over registered bins.

    A barcode registered k times counts k times; the stock-adjustment zone is
    excluded; barcodes with stray spaces or not registered never match.
    """
    return (
        bin_stock.join(head_office_bins(bin_location, rules), "loc_barcode")
        .groupBy("snapshot_ts", "prod_cd")
        .agg(F.sum("qty").alias("qty"))
    )


def _overseas_bins(recon_scope: DataFrame, bin_location: DataFrame,
                   rules: PositionRules) -> DataFrame:
    return (
        recon_scope.where(F.col("layout") == rules.overseas_layout)
        .select("comp_cd", "branch_cd")
        .join(bin_location.select("loc_barcode", "branch_cd"), "branch_cd")
    )


def overseas_stock(recon_scope: DataFrame, bin_location: DataFrame, bin_stock: DataFrame,
                   rules: PositionRules = DEFAULT_RULES) -> DataFrame:
    """Bin stock per overseas scope, snapshot and code over bins of that branch."""
    return (
        bin_stock.join(_overseas_bins(recon_scope, bin_location, rules), "loc_barcode")
        .groupBy("comp_cd", "branch_cd", "snapshot_ts", "prod_cd")
        .agg(F.sum("qty").alias("qty"))
    )


def waiting_stock(waiting: DataFrame) -> DataFrame:
    """Net pending movements per branch, snapshot and code.

    ``io_qty`` is null only when every row is null; ``has_waiting_qty`` keeps
    "nothing waiting" apart from a net of zero.
    """
    return (
        waiting.groupBy("branch_cd", "snapshot_ts", "prod_cd")
        .agg(F.sum("io_qty").alias("io_qty"))
        .withColumn("has_waiting_qty", F.col("io_qty").isNotNull().cast("int"))
    )


def agv_rows(agv_base: DataFrame, agv_flow: DataFrame) -> DataFrame:
    """Automated-storage rows per code and snapshot, without aggregation.

    One row per combination of matching base and flow rows, exactly as a
    product left-joined to both tables would see them: two base rows give two
    rows.  ``agv4_qty`` is the base stock and ``agv1_qty`` the net unbooked
    flow, each 0 when missing or null.
    """
    base = agv_base.select("prod_cd", "snapshot_ts", "base_qty")
    flow = agv_flow.select("prod_cd", "snapshot_ts", "in_qty", "out_qty")
    return (
        base.join(flow, ["prod_cd", "snapshot_ts"], "full_outer")
        .select(
            "snapshot_ts", "prod_cd",
            F.coalesce(F.col("base_qty"), F.lit(0)).alias("agv4_qty"),
            F.coalesce(F.col("in_qty") - F.col("out_qty"), F.lit(0)).alias("agv1_qty"),
        )
    )


def agv_stock(dim: DataFrame, agv_base: DataFrame, agv_flow: DataFrame) -> DataFrame:
    """Automated-storage stock for each known product and snapshot with any AGV row."""
    return (
        dim.select("prod_cd")
        .join(agv_rows(agv_base, agv_flow), "prod_cd")
        .select("snapshot_ts", "prod_cd", "agv4_qty", "agv1_qty")
    )


def snapshot_times(sources: Sources) -> DataFrame:
    """Distinct ``snapshot_ts`` over the five quantity extracts."""
    times = None
    for df in sources.quantity_tables().values():
        part = df.select("snapshot_ts").distinct()
        times = part if times is None else times.unionByName(part)
    return times.distinct()


def scope_calendar(sources: Sources) -> DataFrame:
    """Every scope at every snapshot time.

    The snapshot list is collected into one array by a scalar subquery and
    exploded onto the scope table; both are metadata-sized (scopes times
    snapshot times), not data-sized, so no join of two data tables is formed.
    """
    times = snapshot_times(sources)
    time_list = times.select(F.sort_array(F.collect_list("snapshot_ts"))).scalar()
    return sources.recon_scope.select(
        "comp_cd", "branch_cd", "layout", F.explode(time_list).alias("snapshot_ts")
    )


def _branches_with_layout(branches: DataFrame, layout: str) -> Column:
    """The branches of one layout as an array, evaluated once as a scalar subquery.

    Head-office contributions (bins of the head-office branch, automated
    storage) belong to every branch with that layout; exploding this short array
    onto them avoids a join on a constant key, which would plan as a
    nested-loop join.
    """
    return branches.where(F.col("layout") == layout).select(
        F.collect_list(F.struct("branch_cd", "layout"))
    ).scalar()


def bins_of_branches(bin_location: DataFrame, branches: DataFrame, rules: PositionRules) -> DataFrame:
    """Each registered bin with every branch and layout whose warehouse stock counts it.

    The few branches are listed in the bin's row and not joined, so Spark knows the result
    to be about as small as the bin register and can send it to the rows of the bin stock.
    """
    zone, own = F.col("zone"), F.col("own_branch")
    at_head_office = (own == rules.head_office_branch) & (zone.isNull() | (zone != rules.adjustment_zone))
    listed = branches.select(F.collect_list(F.struct("branch_cd", "layout"))).scalar()
    return (
        bin_location.select("loc_barcode", F.col("branch_cd").alias("own_branch"), "zone", F.explode(listed).alias("b"))
        .select("b.branch_cd", "b.layout", "loc_barcode", "own_branch", "zone")
        .where(((F.col("layout") == rules.head_office_layout) & at_head_office)
               | ((F.col("layout") == rules.overseas_layout) & (F.col("branch_cd") == own)))
        .select("branch_cd", "layout", "loc_barcode")
    )


def stock_rows(sources: Sources, rules: PositionRules, automated: DataFrame) -> DataFrame:
    """The source rows that count for every branch and layout in use.

    Each source fills its own columns (``cms``, ``loc``, ``io``) and leaves the others null.
    ``automated`` holds rows of automated storage, by ``snapshot_ts`` and ``prod_cd``; they
    fill the further columns that they have.
    """
    branches = sources.recon_scope.select("branch_cd", "layout").distinct()
    keys = PART_KEYS
    nothing = F.lit(None).cast("bigint")

    usable = _usable_warehouses(sources.warehouse, rules).join(branches, "branch_cd").select(
        "branch_cd", "layout", "whouse_cd")
    book = (
        sources.ledger.where(F.col("trbl_yn") == 0)
        .join(usable, "whouse_cd")
        .select(*keys, F.col("stock_qty").alias("cms"), nothing.alias("loc"),
                nothing.alias("io"))
    )

    bins = bins_of_branches(sources.bin_location, branches, rules)
    located = (
        sources.bin_stock.join(bins, "loc_barcode")
        .select(*keys, nothing.alias("cms"), F.col("qty").alias("loc"), nothing.alias("io"))
    )

    pending = (
        sources.waiting.join(branches, "branch_cd")
        .select(*keys, nothing.alias("cms"), nothing.alias("loc"), F.col("io_qty").alias("io"))
    )

    head_offices = _branches_with_layout(branches, rules.head_office_layout)
    further = [c for c in automated.columns if c not in keys]
    stored_there = (
        automated.select(F.explode(head_offices).alias("b"), *automated.columns)
        .select("b.branch_cd", "b.layout", "snapshot_ts", "prod_cd",
                nothing.alias("cms"), nothing.alias("loc"), nothing.alias("io"), *further)
    )

    return book.unionByName(located).unionByName(pending).unionByName(stored_there, allowMissingColumns=True)


def position_tasks(sources: Sources) -> int:
    """Into how many partitions the position deals its products, by the rows of the quantity tables."""
    times = [df.select("snapshot_ts") for df in sources.quantity_tables().values()]
    return 1 + reduce(DataFrame.unionByName, times).count() // ROWS_PER_TASK


def stock_parts(sources: Sources, rules: PositionRules, tasks: int) -> DataFrame:
    """Summed book, bin and waiting stock of every branch and layout in use.

    Automated storage contributes only keys, because its rows are joined back without
    aggregation.  Scopes that share a branch and layout share these sums.
    """
    automated = agv_rows(sources.agv_base, sources.agv_flow).select("snapshot_ts", "prod_cd")
    return stock_rows(sources, rules, automated).repartition(tasks, "prod_cd").groupBy(*PART_KEYS).agg(
        *[F.sum(c).alias(name) for name, c in PART_SUMS.items()])


def stock_with_agv(sources: Sources, rules: PositionRules, tasks: int) -> DataFrame:
    """``stock_parts`` with automated storage: one row for each of a product's AGV rows, or one without.

    All rows of a product meet in one partition, where they are summed, get their AGV rows
    and can be joined on the code: the source rows are shuffled once.
    """
    agv = F.col("agv4_qty").isNotNull()
    of_product = Window.partitionBy("prod_cd", "snapshot_ts", "branch_cd", "layout")
    rows = stock_rows(sources, rules, agv_rows(sources.agv_base, sources.agv_flow))
    summed = rows.repartition(tasks, "prod_cd").groupBy(*PART_KEYS, "agv4_qty", "agv1_qty").agg(
        *[F.sum(c).alias(name) for name, c in PART_SUMS.items()], F.count("agv4_qty").alias("alike"))
    totals = {name: F.sum(name).over(of_product) for name in PART_SUMS}
    # Storage rows have no sums of their own, so their copies add nothing to the totals.
    copies = summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest(F.col("alike"), F.lit(1)))))
    return (copies.drop("copy", "alike").withColumns(totals | {"has_agv": F.max(agv).over(of_product)})
            .where(agv | ~F.col("has_agv")).drop("has_agv"))


def with_companies(rows: DataFrame, recon_scope: DataFrame) -> DataFrame:
    """Give every scope row, listed twice or without a company or not, its own copy of ``rows``."""
    scopes = recon_scope.select("comp_cd", F.col("branch_cd").alias("scope_branch"),
                                F.col("layout").alias("scope_layout"))
    same = F.col("branch_cd").eqNullSafe(F.col("scope_branch")) & (F.col("layout") == F.col("scope_layout"))
    return rows.join(scopes, same).drop("scope_branch", "scope_layout")


def _assemble(frame: DataFrame, rules: PositionRules) -> DataFrame:
    """Warehouse, waiting and flag columns from the attached totals and AGV rows."""
    layout = F.col("layout")
    hq = layout == rules.head_office_layout
    overseas = layout == rules.overseas_layout
    loc = F.coalesce(F.col("loc_qty"), F.lit(0))
    agv4 = F.when(hq, F.coalesce(F.col("agv4_qty"), F.lit(0))).otherwise(F.lit(0))
    agv1 = F.when(hq, F.coalesce(F.col("agv1_qty"), F.lit(0))).otherwise(F.lit(0))
    return frame.select(
        "comp_cd", "branch_cd", "snapshot_ts", "prod_cd", "prod_nm", "brand_nm", "prod_use_yn",
        F.coalesce(F.col("cms_qty"), F.lit(0)).cast("bigint").alias("cms_total_qty"),
        F.when(hq, agv4 + loc + agv1).when(overseas, loc).cast("bigint").alias("wms_total_qty"),
        agv1.cast("bigint").alias("agv1_qty"),
        agv4.cast("bigint").alias("agv4_qty"),
        F.when(hq | overseas, loc).cast("bigint").alias("loc_qty"),
        F.coalesce(F.col("io_qty"), F.lit(0)).cast("bigint").alias("waiting_qty"),
        F.col("io_qty").isNotNull().cast("int").alias("has_waiting_qty"),
    )


def keep_nonzero(position: DataFrame) -> DataFrame:
    """Drop rows with no book stock, no warehouse stock and no waiting row.

    SQL three-valued logic: with unknown warehouse stock a row survives only
    with non-zero book stock or a waiting row.
    """
    return position.where(
        "NOT (cms_total_qty = 0 AND wms_total_qty = 0 AND has_waiting_qty = 0)"
    )


def stock_position(sources: Sources, rules: PositionRules = DEFAULT_RULES) -> DataFrame:
    """The position: one row per scope row, snapshot and product row, after the zero filter.

    Products with no source row at a scope and snapshot always fail the zero
    filter, so instead of expanding every product to every scope and snapshot
    the plan starts from the keys that have stock: one union of the
    per-source contributions, shuffled once by product code, summed, and
    joined to the product dimension.
    """
    dim = product_dim(sources.product, sources.product_lang, sources.brand_lang, rules)
    stock = with_companies(stock_with_agv(sources, rules, position_tasks(sources)), sources.recon_scope).join(dim, "prod_cd")
    return keep_nonzero(_assemble(stock, rules)).select(*POSITION_COLUMNS)


def _dense_totals(sources: Sources, parts: DataFrame, rules: PositionRules) -> DataFrame:
    """Every product row at every scope and snapshot, with its totals from ``parts`` attached.

    A product's row first gets its totals, as a map by their place in the calendar, and is then
    repeated for each scope and snapshot. So the many repeated rows are never shuffled, and the
    map has at most one entry for each scope and snapshot.
    """
    dim = product_dim(sources.product, sources.product_lang, sources.brand_lang, rules)
    calendar = scope_calendar(sources).select(
        F.sort_array(F.collect_list(F.struct("comp_cd", "branch_cd", "layout", "snapshot_ts")))).scalar()
    places = dim.sparkSession.range(1).select(F.posexplode(calendar).alias("place", "k"))
    same = ((parts["layout"] == F.col("k.layout")) & (parts["snapshot_ts"] == F.col("k.snapshot_ts"))
            & parts["branch_cd"].eqNullSafe(F.col("k.branch_cd")))
    totals = [c for c in parts.columns if c not in PART_KEYS]
    found = (
        parts.join(F.broadcast(places), same)
        .groupBy("prod_cd", "place").agg(F.collect_list(F.struct(*totals)).alias("rows"))
        .groupBy("prod_cd").agg(F.map_from_entries(F.collect_list(F.struct("place", "rows"))).alias("found"))
    )
    return (
        dim.join(found, "prod_cd", "left")
        .select("*", F.posexplode(calendar).alias("place", "k"))
        .select("k.*", *dim.columns, F.explode_outer(F.try_element_at("found", F.col("place"))).alias("t"))
        .select("comp_cd", "branch_cd", "layout", "snapshot_ts", *dim.columns, "t.*")
    )


def attach_totals(sources: Sources, rules: PositionRules = DEFAULT_RULES) -> DataFrame:
    """Every product row at every scope and snapshot with its raw totals (nulls kept).

    This output is dense by definition (products x scopes x snapshots); use it
    for inspection, not as an input to the position.
    """
    return _dense_totals(sources, stock_parts(sources, rules, position_tasks(sources)), rules).select(
        "comp_cd", "branch_cd", "snapshot_ts", "prod_cd",
        F.col("cms_qty").cast("bigint").alias("cms_qty"),
        F.col("loc_qty").cast("bigint").alias("loc_qty"),
        F.col("io_qty").cast("bigint").alias("io_qty"),
    )


def position_before_filter(sources: Sources, rules: PositionRules = DEFAULT_RULES) -> DataFrame:
    """The position before its zero filter (dense: every product row, scope, snapshot)."""
    dense = _dense_totals(sources, stock_with_agv(sources, rules, position_tasks(sources)), rules)
    return _assemble(dense, rules).select(*POSITION_COLUMNS)


def physical_stock(sources: Sources, rules: PositionRules = DEFAULT_RULES) -> DataFrame:
    """Warehouse stock per scope, snapshot and product row, before the zero filter."""
    return position_before_filter(sources, rules).select(
        "comp_cd", "branch_cd", "snapshot_ts", "prod_cd", "loc_qty", "wms_total_qty"
    )


def nonzero_positions(sources: Sources, rules: PositionRules = DEFAULT_RULES) -> DataFrame:
    """The zero filter applied to the dense position; equals ``stock_position``."""
    return keep_nonzero(position_before_filter(sources, rules))
