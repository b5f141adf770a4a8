"""Build price history from the lines of all retained snapshots.

Window functions here run over a hospital's snapshot dates or over calendar months, never over its lines,
so window partition size is bounded by the number of dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    avg,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    get,
    inline,
    lag,
    lead,
    lit,
    log,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from chargelens.distributed.groups import aggregate_groups
from chargelens.distributed.workspace import materialize_if_large
from chargelens.functions.codes import CODE_COLUMNS, service_key
from chargelens.functions.dates import quarter_end
from chargelens.functions.filters import where_computed
from chargelens.operators import marts
from chargelens.operators.cleaning import conform, deduplicate_lines, is_usable

SNAPSHOT_KEYS = ["hospital_id", "snapshot_date"]
OFFER_PRICE_COLUMNS = ("gross_charge", "discounted_cash", "negotiated_dollar")


def add_service_keys(
    lines: DataFrame, price_columns: Sequence[str] = OFFER_PRICE_COLUMNS
) -> DataFrame:
    """Clean ``price_columns`` and add ``is_usable`` and, for usable billable lines, a ``service_key``."""
    cleaned = conform(
        lines.select(
            "line_id", *SNAPSHOT_KEYS, "description", *CODE_COLUMNS, *price_columns
        )
    )
    key = when(is_usable(), service_key())
    return cleaned.select(
        "line_id",
        *SNAPSHOT_KEYS,
        *price_columns,
        is_usable().alias("is_usable"),
        key.alias("service_key"),
    )


def filter_billable_lines(
    lines: DataFrame, price_columns: Sequence[str] = OFFER_PRICE_COLUMNS
) -> DataFrame:
    """Apply ``add_service_keys`` and keep the lines with a non-null ``service_key``."""
    return where_computed(
        add_service_keys(lines, price_columns), col("service_key").isNotNull()
    ).drop("is_usable")


def aggregate_snapshot_prices(lines: DataFrame) -> DataFrame:
    """Aggregate cash and negotiated prices per hospital, snapshot and service."""
    return aggregate_groups(
        materialize_if_large(
            deduplicate_lines(filter_billable_lines(lines)).drop("line_id")
        ),
        [*SNAPSHOT_KEYS, "service_key"],
        count("*").alias("n_lines"),
        *marts.list_price_aggs(),
        *marts.negotiated_range_aggs(),
        medians={"median_negotiated": "negotiated_dollar"},
    )


def aggregate_snapshot_cash_prices(lines: DataFrame) -> DataFrame:
    """Aggregate only the cash price. Duplicates cannot change a maximum, so deduplication is skipped."""
    billable = filter_billable_lines(lines, ["discounted_cash"])
    return billable.groupBy(*SNAPSHOT_KEYS, "service_key").agg(
        F.max("discounted_cash").alias("cash_price")
    )


def build_snapshot_calendar(lines: DataFrame) -> DataFrame:
    """List each hospital's snapshots with ``previous_date`` and ``next_date``, including those with no usable lines."""
    hospital_window = Window.partitionBy("hospital_id").orderBy("snapshot_date")
    adjacent_dates = {
        "previous_date": lag("snapshot_date"),
        "next_date": lead("snapshot_date"),
    }
    dates = lines.select(*SNAPSHOT_KEYS).distinct()
    return materialize_if_large(
        dates.withColumns(
            {name: expr.over(hospital_window) for name, expr in adjacent_dates.items()}
        )
    )


def detect_price_changes(lines: DataFrame) -> DataFrame:
    """Return the services added, removed or repriced in each snapshot since the hospital's previous one."""
    # Each price is compared twice: as the new value in its own snapshot, and as the old value in the next.
    as_new = struct(lit(True).alias("is_new"), "previous_date", "snapshot_date")
    as_old = struct(
        lit(False).alias("is_new"),
        col("snapshot_date").alias("previous_date"),
        col("next_date").alias("snapshot_date"),
    )
    comparison_rows = (
        aggregate_snapshot_cash_prices(lines)
        .join(build_snapshot_calendar(lines), SNAPSHOT_KEYS)
        .select(
            "hospital_id", "service_key", "cash_price", inline(array(as_new, as_old))
        )
        .dropna(subset=["previous_date", "snapshot_date"])
    )
    is_new = col("is_new")
    group_keys = [*SNAPSHOT_KEYS, "service_key", "previous_date"]
    compared = comparison_rows.groupBy(*group_keys).agg(
        bool_and(is_new).alias("only_new"),
        bool_and(~is_new).alias("only_old"),
        F.max(when(~is_new, col("cash_price"))).alias("old_cash"),
        F.max(when(is_new, col("cash_price"))).alias("new_cash"),
    )
    old, new = col("old_cash"), col("new_cash")
    change_type = (
        when(col("only_new"), "added")
        .when(col("only_old"), "removed")
        .when(~old.eqNullSafe(new), "repriced")
    )
    changes = compared.select(
        *group_keys,
        change_type.alias("change"),
        old,
        new,
        try_divide(new, old).alias("change_ratio"),
    )
    return changes.filter(col("change").isNotNull())


def build_price_periods(prices: DataFrame, calendars: DataFrame) -> DataFrame:
    """Merge consecutive snapshots with the same cash price into validity periods (SCD Type 2).

    ``calendars`` provides each hospital's sorted ``snapshot_dates``.
    """
    numbered = prices.join(calendars, "hospital_id").withColumn(
        "number", array_position("snapshot_dates", col("snapshot_date")).cast("int")
    )
    group_keys = ["hospital_id", "service_key", "cash_price"]
    # Gaps and islands: snapshot number minus row number is constant across consecutive snapshots at one price.
    island_id = col("number") - row_number().over(
        Window.partitionBy(*group_keys).orderBy("number")
    )
    with_next_date = numbered.withColumn(
        "next_date", get("snapshot_dates", col("number"))
    ).drop("snapshot_dates")
    is_current = bool_or(col("next_date").isNull())
    periods = (
        with_next_date.withColumn("gap", island_id)
        .groupBy(*group_keys, "gap")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            when(~is_current, F.max("next_date")).alias("valid_to"),
            count("*").alias("n_snapshots"),
            is_current.alias("is_current"),
        )
    )
    return periods.drop("gap")


def expand_price_periods(periods: DataFrame, calendars: DataFrame) -> DataFrame:
    """Expand periods to one cash price per snapshot. This is the inverse of ``build_price_periods``."""

    def is_in_period(day: Column) -> Column:
        return (day >= col("valid_from")) & (
            col("is_current") | (day < col("valid_to"))
        )

    return periods.join(calendars, "hospital_id").select(
        "hospital_id",
        explode(F.filter("snapshot_dates", is_in_period)).alias("snapshot_date"),
        "service_key",
        "cash_price",
    )


def compute_variation_as_of(lines: DataFrame) -> DataFrame:
    """Compute each service's cash price range as of each quarter end, using the snapshots in effect on that date."""
    calendar = build_snapshot_calendar(lines)
    quarter_ends = calendar.agg(collect_set(quarter_end("snapshot_date"))).scalar()

    def is_effective_on(day: Column) -> Column:
        return (day >= col("snapshot_date")) & (
            col("next_date").isNull() | (day < col("next_date"))
        )

    effective_snapshots = calendar.withColumn("quarter_ends", quarter_ends).select(
        *SNAPSHOT_KEYS,
        explode(F.filter("quarter_ends", is_effective_on)).alias("as_of"),
    )
    prices = aggregate_snapshot_cash_prices(lines).join(
        effective_snapshots, SNAPSHOT_KEYS
    )
    ranges = prices.groupBy("as_of", "service_key").agg(*marts.cash_range_aggs())
    return ranges.filter(col("n_hospitals") >= marts.MIN_HOSPITALS).withColumn(
        "spread", marts.spread()
    )


def compute_monthly_trend(lines: DataFrame) -> DataFrame:
    """Compute a chained cash price index from offers priced in two consecutive months."""
    month = trunc("snapshot_date", "month").alias("month_start")
    latest_per_month = materialize_if_large(
        lines.groupBy("hospital_id", month).agg(
            F.max("snapshot_date").alias("snapshot_date")
        )
    )
    prices = (
        aggregate_snapshot_cash_prices(lines)
        .filter(col("cash_price") > 0)
        .join(latest_per_month, SNAPSHOT_KEYS)
    )

    offer_window = Window.partitionBy(*marts.OFFER_KEYS).orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(offer_window), 1) == col(
        "month_start"
    )
    new, old = col("cash_price"), col("old_cash")
    pairs = prices.withColumn(
        "old_cash", when(is_consecutive, lag(new).over(offer_window))
    ).filter(old.isNotNull())
    monthly_changes = pairs.groupBy("month_start").agg(
        count("*").alias("n_pairs"),
        count_if(new > old).alias("n_raised"),
        count_if(new < old).alias("n_lowered"),
        avg(log(new / old)).alias("log_ratio"),
    )
    months = (
        latest_per_month.select("month_start")
        .distinct()
        .join(monthly_changes, "month_start", "left")
        .fillna(0)
    )
    cumulative_log_ratio = F.sum("log_ratio").over(Window.orderBy("month_start"))
    trend = months.withColumns(
        {
            "monthly_ratio": exp("log_ratio"),
            "price_index": 100 * exp(cumulative_log_ratio),
        }
    )
    return trend.drop("log_ratio")


def compute_scorecard_trend(lines: DataFrame) -> DataFrame:
    """Compute completeness per snapshot, flagging it as ``regressed`` if its cash price share more than halved."""
    deduplicated = deduplicate_lines(
        add_service_keys(lines, ["discounted_cash", "negotiated_dollar"])
    )
    completeness = (
        deduplicated.filter("is_usable")
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count("*").alias("total_rows"),
            (count("discounted_cash") / count("*")).alias("cash_share"),
            (count("negotiated_dollar") / count("*")).alias("negotiated_share"),
        )
    )
    hospital_window = Window.partitionBy("hospital_id").orderBy("snapshot_date")
    lag_columns = {
        "previous_date": "snapshot_date",
        "previous_cash_share": "cash_share",
    }
    with_previous = completeness.withColumns(
        {
            name: lag(column).over(hospital_window)
            for name, column in lag_columns.items()
        }
    )
    return with_previous.withColumn(
        "regressed",
        (col("cash_share") < col("previous_cash_share") / 2).eqNullSafe(True),
    )
