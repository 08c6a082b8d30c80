"""What the models return, stated plainly in DuckDB SQL. The tests compare the two."""

AMOUNT = "send_amount_gbp::decimal(38, 2)"
VOLUME = f"sum({AMOUNT})"
MONTH = "date_trunc('month', transfer_ts)::date"
DEMAND_AGGREGATES = f"count(*) as n_transfers, count(distinct customer_id) as n_senders, {VOLUME}::double as total_volume_gbp"

SEGMENT = """
case
    when r_score >= 4 and f_score >= 4 and m_score >= 4 then 'Champions'
    when f_score >= 4 or m_score >= 4 then 'Loyal'
    when r_score <= 2 and (f_score >= 3 or m_score >= 3) then 'At Risk'
    when r_score <= 2 then 'Hibernating'
    else 'Regular'
end
"""

CUSTOMER_VOLUMES = (
    f"select customer_id, {VOLUME} as volume from transfers group by customer_id"
)


def to_hundredths(number: str) -> str:
    """A count or an amount in hundredths, which a double holds exactly."""
    return f"(({number}) * 100)::hugeint::double"


def percent(part: str, whole: str) -> str:
    """An unrounded percentage of counts or amounts, null for a whole of zero."""
    return f"(100 * {to_hundredths(part)} / nullif({to_hundredths(whole)}, 0))"


def rounded_quotient(dividend: str, divisor: str) -> str:
    """The whole number nearest to a quotient of whole numbers, halves away from zero."""
    top = f"({dividend})::hugeint"
    bottom = f"nullif({divisor}, 0)::hugeint"
    return f"(sign({top}) * sign({bottom}) * ((2 * abs({top}) + abs({bottom})) // (2 * abs({bottom}))))"


def staged(transfers: str) -> str:
    """The staging view of some transfers."""
    return f"""
    select transfer_id, customer_id, transfer_ts::date as transfer_date, source_country, dest_country, corridor,
        dest_currency, send_amount_gbp, fee_gbp
    from {transfers}
    """


def customer_metrics_sql(transfers: str) -> str:
    """The customer metrics of some transfers."""
    return f"""
    select customer_id, min(transfer_ts)::date as first_transfer_date, max(transfer_ts)::date as last_transfer_date,
        count(distinct transfer_id) as frequency, {VOLUME}::double as monetary_gbp,
        monetary_gbp / count(*) as avg_send_gbp, max(dest_currency) as dest_currency,
        date_diff('day', max(transfer_ts)::date, (max(max(transfer_ts)) over ())::date) as recency_days
    from {transfers} group by customer_id
    """


def rfm_scores_sql(customers: str, within: str = "") -> str:
    """Customer metrics with scores, top-decile flag and segment; `within` may be a PARTITION BY clause."""

    def bucket(count: int, order: str) -> str:
        return (
            f"ntile({count}) over ({within} order by {order} nulls last, customer_id)"
        )

    return f"""
    select *, {SEGMENT} as rfm_segment from (
        select *, {bucket(5, "recency_days desc")} as r_score, {bucket(5, "frequency")} as f_score,
            {bucket(5, "monetary_gbp")} as m_score, {bucket(10, "monetary_gbp desc")} = 1 as is_high_value_top_decile
        from ({customers}))
    """


def customer_mart_sql(transfers: str) -> str:
    """The customer mart of some transfers."""
    return f"""
    select customer_id, first_transfer_date, last_transfer_date, recency_days, frequency, monetary_gbp, avg_send_gbp,
        dest_currency as top_currency, r_score, f_score, m_score, is_high_value_top_decile, rfm_segment
    from ({rfm_scores_sql(customer_metrics_sql(transfers))})
    """


def concentration_sql(volumes: str, within: str) -> str:
    """The top shares of customer volumes for each value of the column `within`."""
    shares = ", ".join(
        f"{rounded_quotient(f'sum(volume) filter (place < {top / 100}) * 100000', 'sum(volume) * 100')} / 10"
        f" as top_{top}pct_volume_share"
        for top in (1, 5, 10)
    )
    return f"""
    select {within}, count(*) as n_customers, sum(volume)::double as total_volume_gbp, {shares}
    from (select *, percent_rank() over (partition by {within} order by volume desc) as place from ({volumes}))
    group by {within}
    """


STAGE_TRANSFERS = staged("transfers")

CUSTOMER_METRICS = customer_metrics_sql("transfers")

CUSTOMER_RFM = customer_mart_sql("transfers")

VOLUME_CONCENTRATION = f"""
select * exclude (everyone) from ({concentration_sql(f"select *, true as everyone from ({CUSTOMER_VOLUMES})", "everyone")})
"""

CORRIDOR_SUMMARY = f"select corridor, source_country, dest_country, dest_currency, {DEMAND_AGGREGATES} from transfers group by all"

SEASONALITY_DAY_OF_MONTH = f"""
select day(transfer_ts) as day_of_month, count(*) as n_transfers, {VOLUME}::double as total_volume_gbp,
    {rounded_quotient(f"{VOLUME} * 100", "count(*)")} / 100 as avg_transfer_gbp
from transfers group by day_of_month
"""

SEASONALITY_WEEKDAY = f"""
select isodow(transfer_ts) as iso_dow, strftime(transfer_ts, '%u-%A') as day_name,
    isodow(transfer_ts) > 5 as is_weekend,
    count(*) as n_transfers, {VOLUME}::double as total_volume_gbp
from transfers group by all
"""

TOP_CORRIDORS = f"""
select row_number() over (order by count(*) desc, corridor) as count_rank, corridor, count(*) as n_transfers,
    median({to_hundredths(AMOUNT)}) / 100 as median_send_gbp
from transfers group by corridor qualify count_rank <= 8
"""

CURRENCY_DEMAND = f"""
select dest_currency, count(*) as n_transfers, count(distinct customer_id) as n_senders,
    count(distinct corridor) as n_corridors, {VOLUME}::double as total_volume_gbp,
    {percent(VOLUME, f"sum({VOLUME}) over ()")} as volume_share_pct
from transfers group by dest_currency
"""

MARTS = {
    "dim_customer_rfm": CUSTOMER_RFM,
    "fct_volume_concentration": VOLUME_CONCENTRATION,
    "fct_corridor_summary": CORRIDOR_SUMMARY,
    "fct_seasonality_day_of_month": SEASONALITY_DAY_OF_MONTH,
    "fct_seasonality_weekday": SEASONALITY_WEEKDAY,
}
WITH_MARTS = "with " + ", ".join(
    f"{name} as materialized ({sql})" for name, sql in MARTS.items()
)
