"""Supply failures (stockouts) detected from shelf audits and sales. Rows with any null are ignored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import utc_date, week_monday
from shelfcast.functions.numeric import non_negative, all_not_null
from shelfcast.operators.frames import (
    aggregate_variants,
    expand_variants,
    latest_per_key,
    lookup,
    union_by_name,
)
from shelfcast.schemas import DAILY_SALES, PAIR_KEY, SHELF_AUDITS
from shelfcast.scratch import checkpoint

AUDIT_ORDER = ("counted_at", "audit_id")

# Forecast horizon for an open failure, and how many longer failures its product needs to use its own curve.
OUTLOOK_DAYS = 28
MIN_REFERENCE_FAILURES = 20

# Holdout period: forecasts are scored on failures that began within this many days of the last audit.
HELD_OUT_DAYS = 182

# Each pair's days are packed into bitmasks of this many days, which shrinks the sales data before the shuffle.
_BLOCK_DAYS = 60


def _latest_audits(audits: DataFrame, period_start: Column) -> DataFrame:
    """Return the latest audit per pair and period, with ``period_start`` added as ``day``."""
    valid_audits = audits.filter(all_not_null(*SHELF_AUDITS.types))
    return latest_per_key(
        valid_audits.withColumn("day", period_start), (*PAIR_KEY, "day"), AUDIT_ORDER
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def _first_set_day(day_mask: Column) -> Column:
    """Return the date of the lowest set bit in a block's bitmask, or null if no bit is set."""
    return F.when(
        day_mask != 0,
        F.date_add("block", F.bit_count(day_mask.bitwiseAND(-day_mask) - 1)),
    )


def supply_failures(audits: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Return one row per failure: the pair, its ``first_day``, its duration in ``days``, and whether it ``ended``.

    A day is stocked if its latest audit or any sales row shows positive units. Otherwise it is empty
    if audited, and unknown if not. A failure runs from an empty day to the next stocked day. If there
    is none, the failure is right-censored at its last empty day.
    """
    is_stocked = F.col("units_on_hand") > 0
    audit_days = _latest_audits(audits, utc_date("counted_at")).select(
        *PAIR_KEY, "day", is_stocked.alias("stocked")
    )
    positive_sales = daily_sales.filter(
        all_not_null(*DAILY_SALES.types) & (F.col("units") > 0)
    )
    observed_days = union_by_name(
        [
            audit_days,
            positive_sales.select(
                *PAIR_KEY, F.col("sale_date").alias("day"), F.lit(True).alias("stocked")
            ),
        ]
    )

    position = F.pmod(F.unix_date("day"), F.lit(_BLOCK_DAYS))
    blocks = observed_days.groupBy(
        *PAIR_KEY, F.date_sub("day", position).alias("block")
    ).agg(
        F.bit_or(_bit_mask(position)).alias("known"),
        F.bit_or(F.when(F.col("stocked"), _bit_mask(position)).otherwise(0)).alias(
            "stocked"
        ),
    )
    later_blocks_window = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumn(
        "next_stocked",
        F.min(_first_set_day(F.col("stocked"))).over(later_blocks_window),
    )

    empty_mask = F.col("known") - F.col("stocked")
    empty_positions = F.filter(
        F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1)),
        lambda bit: F.bit_get(empty_mask, bit) == 1,
    )
    empty_days = blocks.filter(empty_mask != 0).withColumn(
        "position", F.explode(empty_positions)
    )
    # Empty days that share the same next stocked day belong to the same failure.
    refill_day = F.coalesce(
        _first_set_day(F.col("stocked").bitwiseAND(-_bit_mask(F.col("position")))),
        "next_stocked",
    )
    day = F.date_add("block", "position")
    failures = empty_days.groupBy(*PAIR_KEY, refill_day.alias("refill")).agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_empty")
    )
    duration = F.datediff(F.coalesce("refill", "last_empty"), "first_day")
    return failures.select(
        *PAIR_KEY,
        "first_day",
        duration.alias("days"),
        F.isnotnull("refill").alias("ended")
    )


def survival_curves(spells: DataFrame, group_column: str) -> DataFrame:
    """Estimate survival curves (Kaplan and Meier, 1958) per ``group_column``, plus an overall curve with a null key.

    ``spells`` must have ``days`` and ``ended``. A censored spell counts as at risk up to its duration.
    Only the counts per duration are sorted, and their number is bounded by the date range.
    """
    duration_counts = spells.groupingSets(
        [(group_column, "days"), ("days",)], group_column, "days"
    ).agg(
        F.grouping(group_column).alias("overall"),
        F.count_if("ended").alias("ended"),
        F.count_if(~F.col("ended")).alias("censored"),
    )
    curve_window = Window.partitionBy("overall", group_column)
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(
        curve_window.orderBy(F.desc("days"))
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        curve_window.orderBy("days")
    )
    curves = duration_counts.withColumn("at_risk", at_risk)
    return curves.select(
        group_column, "days", "at_risk", "ended", "censored", survival.alias("share")
    )


def _compute_outlooks(curves: DataFrame, horizon_days: int) -> DataFrame:
    """Compute the ``outlook`` conditional on surviving each duration on a curve, if any failure lasted longer."""
    curve_window = Window.partitionBy("sku_id").orderBy("days")
    days = F.col("days")
    survival = F.col("share")
    with_event_prob = curves.withColumn(
        "ending", F.lag(survival, default=1.0).over(curve_window) - survival
    )

    def conditional_sum(value: Column, days_ahead: int) -> Column:
        return F.try_divide(
            F.zeroifnull(F.sum(value).over(curve_window.rangeBetween(1, days_ahead))),
            survival,
        )

    event_prob = F.col("ending")
    # A refilled shelf counts as stocked from the refill day through the last day of the horizon.
    stocked_days = (days + horizon_days + 1) * conditional_sum(
        event_prob, horizon_days
    ) - conditional_sum(event_prob * days, horizon_days)
    outlook = F.struct(
        F.when(all_not_null("sku_id"), "product")
        .otherwise("all products")
        .alias("basis"),
        (F.col("at_risk") - F.col("ended") - F.col("censored")).alias("precedents"),
        F.least(conditional_sum(event_prob, 7), F.lit(1.0)).alias("refill_week_chance"),
        F.least(conditional_sum(event_prob, horizon_days), F.lit(1.0)).alias(
            "refill_chance"
        ),
        non_negative(horizon_days - stocked_days).alias("expected_empty_days"),
    )
    return with_event_prob.select("sku_id", "days", outlook.alias("outlook")).filter(
        F.col("outlook.precedents") > 0
    )


def _with_outlook(
    rows: DataFrame, failures: DataFrame, horizon_days: int, min_precedents: int
) -> DataFrame:
    """Join the ``outlook`` estimated from the survival curves of ``failures`` onto rows of ``sku_id, days``."""
    outlooks = checkpoint(
        _compute_outlooks(survival_curves(failures, "sku_id"), horizon_days),
        "refill-outlooks",
    )
    product_outlooks = outlooks.filter(F.col("outlook.precedents") >= min_precedents)
    overall_outlooks = outlooks.filter(~all_not_null("sku_id")).select(
        "days", F.col("outlook").alias("overall")
    )
    joined = lookup(
        lookup(rows, product_outlooks, "sku_id", "days"), overall_outlooks, "days"
    )
    return joined.withColumn("outlook", F.coalesce("outlook", "overall"))


def refill_outlook(
    failures: DataFrame,
    horizon_days: int = OUTLOOK_DAYS,
    min_precedents: int = MIN_REFERENCE_FAILURES,
) -> DataFrame:
    """Forecast the refill of each open failure in ``supply_failures``, conditional on its duration so far.

    ``refill_week_chance`` and ``refill_chance`` are the probabilities of a refill within 7 days and within
    ``horizon_days`` of the last empty day. ``expected_empty_days`` is the expected number of empty days in
    that horizon. ``precedents`` counts the failures known to have lasted longer. ``basis`` is the product's
    curve if it has at least ``min_precedents``, otherwise the overall curve. No refill is assumed beyond
    the end of a curve. If there are no precedents, all five columns are null.
    """
    failures = checkpoint(failures, "supply-failures")
    forecasts = _with_outlook(
        failures.filter(~F.col("ended")), failures, horizon_days, min_precedents
    )
    return forecasts.select(*PAIR_KEY, "first_day", "days", "outlook.*")


def evaluate_refill_outlook(
    audits: DataFrame, daily_sales: DataFrame, held_out_days: int = HELD_OUT_DAYS
) -> DataFrame:
    """Evaluate the probabilities of ``refill_outlook`` on held-out failures, per horizon.

    The curves are fitted on audits and sales up to ``held_out_days`` before the last audit. Every later
    failure is forecast on its first day and after each full week, as long as the horizon ends by that audit.
    A forecast is ``scored`` if it has a probability and a known outcome. ``squared_error`` is the Brier
    score (Brier, 1950), and ``constant_error`` is the score of the best constant probability in hindsight.
    """
    audit_day = utc_date("counted_at")
    days = F.col("days")
    ended = F.col("ended")
    horizon = F.col("horizon_days")
    last_day = F.lit(
        audits.filter(all_not_null(*SHELF_AUDITS.types))
        .agg(F.max(audit_day))
        .first()[0]
    ).cast("date")
    cutoff = F.date_sub(last_day, held_out_days)
    train_failures = supply_failures(
        audits.filter(audit_day <= cutoff),
        daily_sales.filter(F.col("sale_date") <= cutoff),
    )
    test_failures = (
        supply_failures(audits, daily_sales)
        .filter(F.col("first_day") > cutoff)
        .withColumn("length", days)
    )
    forecast_origins = test_failures.withColumn(
        "days", F.explode(F.sequence(F.lit(0), days - ended.cast("int"), F.lit(7)))
    )

    variants = [{"horizon_days": days_ahead} for days_ahead in (7, OUTLOOK_DAYS)]
    forecasts = expand_variants(
        _with_outlook(
            forecast_origins, train_failures, OUTLOOK_DAYS, MIN_REFERENCE_FAILURES
        ),
        variants,
    )
    probability = F.when(horizon == 7, F.col("outlook.refill_week_chance")).otherwise(
        F.col("outlook.refill_chance")
    )
    remaining_days = F.col("length") - days
    refilled = (
        F.when(ended, remaining_days <= horizon)
        .when(remaining_days >= horizon, False)
        .cast("int")
    )
    forecasts = forecasts.filter(
        F.date_add("first_day", days + horizon) <= last_day
    ).withColumns(
        {
            "chance": F.when(refilled.isNotNull(), probability),
            "refilled": F.when(probability.isNotNull(), refilled),
        }
    )
    return aggregate_variants(
        forecasts,
        variants,
        F.count(days).alias("forecasts"),
        F.count("chance").alias("scored"),
        F.avg("chance").alias("mean_chance"),
        F.avg("refilled").alias("refilled_share"),
        F.avg((F.col("chance") - F.col("refilled")) ** 2).alias("squared_error"),
        F.var_pop("refilled").alias("constant_error"),
    )


def out_of_stock_weeks(audits: DataFrame) -> DataFrame:
    """Return ``store_id, sku_id, week`` for each UTC week whose latest audit found no stock."""
    latest = _latest_audits(audits, week_monday(utc_date("counted_at")))
    return latest.filter(F.col("units_on_hand") <= 0).select(
        *PAIR_KEY, F.col("day").alias("week")
    )
