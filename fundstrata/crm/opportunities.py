"""Month-over-month bridge (waterfall) of opportunity amounts per firm."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from fundstrata.crm.pulls import PULL_ORDER
from fundstrata.functions.dates import date_array, utc_day
from fundstrata.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null
from fundstrata.operators.frames import distinct_dates
from fundstrata.operators.latest import latest_per_key

# Sign of each movement type's contribution to the closing amount.
MOVEMENT_SIGNS = {
    "added": 1,
    "moved_in": 1,
    "revised": 1,
    "moved_out": -1,
    "removed": -1,
}


def amount_bridge(pulls: DataFrame) -> DataFrame:
    """Compute the opening amount, movements and closing amount per UTC month and firm.

    A month is included if any opportunity changed in it, and a firm if it had an opportunity at the start or end
    of that month. Null firms form their own group, and null amounts are treated as 0. Only an opportunity's
    latest state in each month is used.

    Opportunities contribute rows only in the months in which they change. Balances are running sums of those
    movements per firm, which avoids a cross join of opportunities and months.
    """
    pulls_with_month = pulls.withColumn(
        "month", trunc(utc_day("system_modstamp"), "month")
    )
    account_window = Window.partitionBy("account_id").orderBy("month")
    net_change = sum(sign * col(name) for name, sign in MOVEMENT_SIGNS.items())
    balances = _monthly_movements(pulls_with_month).withColumns(
        {
            "closing": F.sum(net_change).over(account_window),
            "held": F.sum("gained").over(account_window),
            "next_change": lead("month").over(account_window),
        }
    )

    def is_balance_effective(month: Column) -> Column:
        before_next_change = coalesce(month < col("next_change"), lit(True))
        return (month == col("month")) | (
            (month > col("month")) & before_next_change & (col("held") > 0)
        )

    months = F.filter(
        date_array(distinct_dates(pulls_with_month, "month")), is_balance_effective
    )
    is_forward_filled = col("month_start") > col("month")
    bridge = balances.withColumn("month_start", explode(months))
    bridge = bridge.withColumns(
        {
            name: when(is_forward_filled, 0).otherwise(col(name))
            for name in MOVEMENT_SIGNS
        }
    )
    bridge = bridge.withColumns(
        {
            "opening_amount": col("closing") - net_change,
            "closing_amount": col("closing"),
        }
    )
    amounts = (
        col(name).cast(MONEY_TOTAL_TYPE)
        for name in ("opening_amount", *MOVEMENT_SIGNS, "closing_amount")
    )
    return bridge.select("month_start", "account_id", *amounts)


def _monthly_movements(pulls: DataFrame) -> DataFrame:
    """Sum amounts by movement type for each month and firm with any movement.

    ``gained`` is the net change in the firm's opportunity count.
    """
    active_state = when(
        expr("is_deleted IS NOT TRUE"),
        struct("account_id", zero_if_null("amount").alias("amount")),
    )
    prev_state = lag(active_state).over(
        Window.partitionBy("record_id").orderBy("month")
    )
    states = latest_per_key(pulls, ["record_id", "month"], PULL_ORDER).withColumns(
        {"new": active_state, "old": prev_state}
    )
    old, new = col("old"), col("new")
    is_same_account = (
        old.isNotNull()
        & new.isNotNull()
        & old["account_id"].eqNullSafe(new["account_id"])
    )

    def build_entry(
        state: Column, movement_type: Column, amount: Column, count_delta: int
    ) -> Column:
        fields = {
            "account_id": state["account_id"],
            "kind": movement_type,
            "amount": amount,
            "gained": lit(count_delta),
        }
        return when(
            state.isNotNull(),
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    entries = when(
        is_same_account,
        array(build_entry(new, lit("revised"), new["amount"] - old["amount"], 0)),
    ).otherwise(
        array(
            build_entry(
                new, when(old.isNull(), "added").otherwise("moved_in"), new["amount"], 1
            ),
            build_entry(
                old,
                when(new.isNull(), "removed").otherwise("moved_out"),
                old["amount"],
                -1,
            ),
        )
    )
    sum_exprs = (
        zero_if_null(F.sum(when(col("kind") == name, col("amount")))).alias(name)
        for name in MOVEMENT_SIGNS
    )
    movements = states.select("month", inline(array_compact(entries)))
    return movements.groupBy("month", "account_id").agg(
        *sum_exprs, F.sum("gained").alias("gained")
    )
