"""What the exact reports return, stated plainly in DuckDB SQL. The tests compare the two."""

from sendworth.enrichment.duckdb_sql import (
    CLEAN_LINES,
    clean_lines_sql,
    label_outcomes_sql,
    round_sql,
)
from sendworth.models.duckdb_sql import (
    AMOUNT,
    CUSTOMER_METRICS,
    CUSTOMER_RFM,
    CUSTOMER_VOLUMES,
    DEMAND_AGGREGATES,
    MONTH,
    SEGMENT,
    VOLUME,
    concentration_sql,
    to_hundredths,
    customer_metrics_sql,
    percent,
    rfm_scores_sql,
)

_DATED_TRANSFERS = "(select *, transfer_ts::date as transfer_date from transfers where transfer_ts is not null)"
_MONETARY = "sum(monetary_gbp::decimal(38, 2))"
_LINE_VOLUME = "sum(line_amount_gbp::decimal(38, 2))"


def _snapshot_sql(day: str) -> str:
    return f"""
    select date '{day}' as as_of, customer_id, recency_days, frequency, monetary_gbp, r_score, f_score, m_score,
        rfm_segment
    from ({rfm_scores_sql(customer_metrics_sql(f"(select * from {_DATED_TRANSFERS} where transfer_date <= '{day}')"))})
    """


def _date_spine_sql(rows: str) -> str:
    return f"""
    select unnest(generate_series(min(transfer_date), max(transfer_date), interval 1 day))::date as transfer_date
    from {rows}
    """


SEGMENT_VALUE_SUMMARY = f"""
select rfm_segment, count(*) as n_customers, count(*) filter (is_high_value_top_decile) as n_high_value,
    {_MONETARY}::double as total_volume_gbp, {percent("count(*)", "sum(count(*)) over ()")} as customer_share_pct,
    {percent(_MONETARY, f"sum({_MONETARY}) over ()")} as volume_share_pct
from ({CUSTOMER_RFM}) group by rfm_segment
"""

HIGH_VALUE_SENDERS = f"""
select customer_id, row_number() over (order by monetary_gbp desc, customer_id) as volume_rank, monetary_gbp, frequency,
    recency_days, top_currency, rfm_segment, frequency = 1 as is_single_transfer_outlier
from ({CUSTOMER_RFM}) qualify volume_rank <= ceil(count(*) over () / 10)
"""

SINGLE_TRANSFER_OUTLIERS = f"""
select customer_id, transfer_id, monetary_gbp, count(*) as n_rows, min(transfer_ts)::date as transfer_date,
    min(corridor) as corridor
from transfers join ({CUSTOMER_RFM}) using (customer_id) where is_high_value_top_decile and frequency = 1 group by all
"""

SPLIT_SCORE_TIES = f"""
with customers as ({CUSTOMER_RFM}), graded as (
    select 'recency_days' as measure, recency_days::double as tied_value, r_score as score from customers
    union all select 'frequency', frequency, f_score from customers
    union all select 'monetary_gbp', monetary_gbp, m_score from customers
)
select measure, tied_value, score, count(*) as n_customers, (sum(count(*)) over tie)::bigint as tie_size
from graded group by measure, tied_value, score
window tie as (partition by measure, tied_value) qualify count(*) over tie > 1
"""

_WITH_CURRENT_FEES = f"""
select t.*, fee_pct, min_fee_gbp, {round_sql("fee_pct * send_amount_gbp", 2)}::decimal(38, 2) as share,
    {round_sql("greatest(min_fee_gbp, fee_pct * send_amount_gbp)", 2)}::decimal(38, 2) as current_fee
from transfers t join corridors using (corridor)
"""

REPRICING_BY_SEGMENT = f"""
with senders as (
    select customer_id, sum(fee_gbp::decimal(38, 2)) as charged, sum(current_fee) as repriced
    from ({_WITH_CURRENT_FEES}) where fee_gbp is not null group by customer_id
)
select rfm_segment, count(*) as n_senders, count(*) filter (repriced > charged) as n_paying_more,
    sum(charged)::double as charged_gbp, sum(repriced)::double as repriced_gbp,
    {percent("sum(repriced - charged)", "sum(charged)")} as change_pct
from senders join ({CUSTOMER_RFM}) using (customer_id) group by rfm_segment
"""

MIN_FEE_EFFECT = f"""
select corridor, min_fee_gbp / nullif(fee_pct, 0) as break_even_gbp, count(*) as n_transfers,
    count(*) filter (small) as n_at_least_fee, sum(current_fee - share)::double as uplift_gbp,
    {percent("sum(current_fee) filter (small)", f"{VOLUME} filter (small)")} as small_fee_pct
from (select *, current_fee > share as small from ({_WITH_CURRENT_FEES})) where send_amount_gbp > 0 group by all
"""

TRANSFERS_PER_SENDER = f"""
select frequency, n as n_senders, volume::double as total_volume_gbp,
    {percent("sum(n) over (order by frequency)", "sum(n) over ()")} as cumulative_sender_pct,
    {percent("sum(volume) over (order by frequency)", "sum(volume) over ()")} as cumulative_volume_pct
from (select frequency, count(*) as n, {_MONETARY} as volume from ({CUSTOMER_METRICS}) group by frequency)
"""

SEGMENT_CURRENCY_CUBE = f"""
select grouping(rfm_segment, dest_currency, month_start) as rolled_up, rfm_segment, dest_currency, month_start, {DEMAND_AGGREGATES}
from (select *, {MONTH} as month_start from transfers) join ({CUSTOMER_RFM}) using (customer_id)
group by cube (rfm_segment, dest_currency, month_start) having count(*) > 0
"""

RFM_TIE_SAFE_SCORES = f"""
select *, {SEGMENT} as rfm_segment from (
    select customer_id,
        1 + 5 * (rank() over (order by last_transfer_date nulls first) - 1) // count(*) over () as r_score,
        1 + 5 * (rank() over (order by frequency) - 1) // count(*) over () as f_score,
        1 + 5 * (rank() over (order by monetary_gbp) - 1) // count(*) over () as m_score
    from ({CUSTOMER_METRICS}))
"""

_METRICS_WITH_HOME = f"""
select * from ({CUSTOMER_METRICS}) left join (
    select customer_id, first(source_country order by transfer_ts nulls last, transfer_id, source_country)
        as home_country
    from transfers where source_country is not null group by customer_id
) using (customer_id)
"""

RFM_BY_SOURCE_COUNTRY = f"""
select customer_id, home_country, r_score, f_score, m_score, is_high_value_top_decile, rfm_segment
from ({rfm_scores_sql(_METRICS_WITH_HOME, "partition by home_country")})
"""

RFM_SNAPSHOTS = " union all ".join(
    _snapshot_sql(f"{year}-{end}")
    for year in (2023, 2024)
    for end in ("03-31", "06-30", "09-30", "12-31")
)

SEGMENT_MIGRATION = f"""
with moves as (
    select coalesce(earlier.rfm_segment, 'New') as from_segment, later.rfm_segment as to_segment, volume
    from ({_snapshot_sql("2024-12-31")}) later
    left join ({_snapshot_sql("2023-12-31")}) earlier using (customer_id)
    left join (select customer_id, {VOLUME} as volume from transfers where year(transfer_ts) = 2024 group by all)
        using (customer_id)
)
select from_segment, to_segment, count(*) as n_customers,
    {percent("count(*)", "sum(count(*)) over (partition by from_segment)")} as from_share_pct,
    coalesce(sum(volume), 0)::double as volume_2024_gbp
from moves group by from_segment, to_segment
"""

CUSTOMER_VOLUME_RANK = f"""
select customer_id, volume::double as monetary_gbp, row_number() over places as volume_rank,
    ntile(10) over places as vol_decile, percent_rank() over (order by volume desc) as pct_rank,
    {percent("sum(volume) over places", "sum(volume) over ()")} as cumulative_share_pct
from ({CUSTOMER_VOLUMES}) window places as (order by volume desc, customer_id)
"""

LORENZ_CURVE = f"""
with placed as (
    select volume, row_number() over places as place, sum(volume) over places as so_far
    from ({CUSTOMER_VOLUMES}) where volume > 0 window places as (order by volume, customer_id)
), steps as (
    select unnest(generate_series(1, 100)) as customer_pct, count(*) as n, sum(volume) as total,
        {to_hundredths("2 * sum(volume * place) - (n + 1) * total")} / n / {to_hundredths("total")} as gini
    from placed having count(*) > 0
)
select customer_pct, customer_pct * n // 100 as n_customers, coalesce(so_far, 0)::double as cumulative_volume_gbp,
    {percent("coalesce(so_far, 0)", "total")} as cumulative_share_pct, gini
from steps left join placed on place = customer_pct * n // 100
"""

MONTHLY_CONCENTRATION = concentration_sql(
    f"select {MONTH} as month_start, customer_id, {VOLUME} as volume from {_DATED_TRANSFERS} group by all",
    "month_start",
)

COHORT_RETENTION = f"""
with cohorts as (
    select customer_id, min({MONTH}) as cohort_month, count(*) over (partition by min({MONTH})) as cohort_size
    from {_DATED_TRANSFERS} group by customer_id
)
select cohort_month, date_diff('month', cohort_month, {MONTH}) as months_since, cohort_size,
    count(distinct customer_id) as n_active, 100 * n_active / cohort_size as retention_pct,
    {VOLUME}::double as total_volume_gbp
from {_DATED_TRANSFERS} join cohorts using (customer_id) group by cohort_month, months_since, cohort_size
"""

OVERDUE_HIGH_VALUE_SENDERS = f"""
with gaps as (
    select customer_id, transfer_date - lag(transfer_date) over (partition by customer_id order by transfer_date) as gap
    from (select distinct customer_id, transfer_date from {_DATED_TRANSFERS})
)
select customer_id, monetary_gbp, count(*) as n_active_days, median(gap) as median_gap_days, recency_days
from ({CUSTOMER_RFM}) join gaps using (customer_id) where is_high_value_top_decile
group by all having n_active_days >= 4 and recency_days > 3 * median_gap_days
"""

PAYDAY_SENDERS = f"""
with tried as (
    select customer_id, day(transfer_date) as sent_on, unnest(generate_series(1, 31)) as payday
    from (select distinct customer_id, transfer_date from {_DATED_TRANSFERS})
), windows as (
    select customer_id, payday, count(*) as n_active_days,
        count(*) filter ((sent_on - payday + 31) % 31 < 3) as n_in_window,
            count(*) filter (sent_on = payday) as n_on_day
    from tried group by all
)
select * exclude (n_on_day) from windows
qualify row_number() over (partition by customer_id order by n_in_window desc, n_on_day desc, payday) = 1
    and n_active_days >= 6 and n_in_window >= 0.6 * n_active_days
"""

CORRIDOR_SENDER_DEPENDENCE = f"""
with senders as (
    select *, sum(volume) over (partition by corridor) as total, row_number() over places as place,
        sum(volume) over places as so_far
    from (select corridor, customer_id, {VOLUME} as volume from transfers group by all) where volume > 0
    window places as (partition by corridor order by volume desc, customer_id)
)
select corridor, count(*) as n_senders, total::double as total_volume_gbp,
    arg_min(customer_id, place) as top_customer_id,
    {percent("max(volume)", "total")} as top_sender_share_pct,
    {to_hundredths("sum(volume * volume) * 100")} / {to_hundredths("total")} / {to_hundredths("total")} as hhi,
    min(place) filter (2 * so_far >= total) as senders_for_half
from senders group by corridor, total
"""

CORRIDOR_REVENUE = f"""
with months as (
    select corridor, {MONTH} as month_start, count(*) as n, {VOLUME} as volume,
        sum(coalesce(fee_gbp, 0)::decimal(38, 2)) as fees, sum(coalesce(fx_margin_gbp, 0)::decimal(38, 2)) as margin,
        fees + margin as revenue
    from {_DATED_TRANSFERS} group by corridor, month_start
)
select m.corridor, m.month_start, m.n as n_transfers, m.volume::double as total_volume_gbp, m.fees::double as fees_gbp,
    m.margin::double as margin_gbp, m.revenue::double as revenue_gbp,
    (m.revenue - earlier.revenue)::double as revenue_change_gbp, {percent("m.revenue", "m.volume")} as take_rate_pct
from months m
left join months earlier on earlier.corridor = m.corridor and earlier.month_start + interval 1 month = m.month_start
"""

CORRIDOR_VELOCITY = f"""
with fortnights as (
    select d.corridor, d.transfer_date, customer_id, {AMOUNT} as amount,
        t.transfer_date > d.transfer_date - 7 as in_week
    from (select distinct corridor, transfer_date from {_DATED_TRANSFERS}) d
    join {_DATED_TRANSFERS} t on t.corridor = d.corridor and t.transfer_date between d.transfer_date - 13 and d.transfer_date
)
select corridor, transfer_date, count(*) filter (in_week) as transfers_7d,
    count(distinct customer_id) filter (in_week) as senders_7d, sum(if(in_week, amount, 0))::double as volume_7d_gbp,
    sum(if(in_week, 0, amount))::double as previous_7d_gbp,
    if(previous_7d_gbp > 0, {to_hundredths("volume_7d_gbp")} / {to_hundredths("previous_7d_gbp")}, null) as velocity
from fortnights group by corridor, transfer_date
"""

CURRENCY_FUNDING_NEED = f"""
with paid as (
    select dest_currency, transfer_date, sum(recipient_amount::decimal(38, 2))::double as payout
    from {_DATED_TRANSFERS} where dest_currency is not null and recipient_amount is not null group by all
), days as (
    select dest_currency, unnest((select list(transfer_date) from ({_date_spine_sql("paid")}))) as transfer_date
    from (select distinct dest_currency from paid)
)
select dest_currency, count(*) as n_days, sum(payout::decimal(38, 2))::double / count(*) as mean_payout,
    quantile_cont(payout, 0.95) as p95_payout, max(payout) as peak_payout,
    first(transfer_date order by payout desc, transfer_date) as peak_date
from (select * replace (coalesce(payout, 0) as payout) from days left join paid using (dest_currency, transfer_date))
group by dest_currency
"""

SEASONALITY_PER_CALENDAR_DAY = f"""
with days as (
    select transfer_date, count(transfer_ts) as n, coalesce({VOLUME}, 0) as volume
    from ({_date_spine_sql(_DATED_TRANSFERS)}) left join {_DATED_TRANSFERS} using (transfer_date) group by transfer_date
)
select day(transfer_date) as day_of_month, count(*) as n_days, sum(n)::bigint as n_transfers,
    avg(n) as transfers_per_day,
    sum(volume)::double / count(*) as volume_per_day_gbp, avg(n) / (select avg(n) from days) as demand_index
from days group by day_of_month
"""

MATCH_CANCELLATIONS = f"""
select c.row_no, c.invoice, s.row_no as sale_row_no, date_diff('second', s.invoice_ts, c.invoice_ts) as seconds_after,
    if(s.row_no is null, null, coalesce(abs(c.quantity) >= s.quantity, false)) as is_full
from (select * from ({label_outcomes_sql("invoice_lines")}) where left(invoice, 1) in ('C', 'c')) c
left join ({CLEAN_LINES}) s
    on s.customer_id = c.customer and s.stock_code = c.stock_code and s.price = c.price and s.invoice_ts <= c.invoice_ts
qualify row_number() over (partition by c.row_no order by s.invoice_ts desc, s.row_no desc) = 1
"""

_CANCELLATIONS_AS_SALES = """
(select * replace ('undone' as invoice, abs(quantity) as quantity)
    from invoice_lines l where left(l.invoice, 1) in ('C', 'c'))
"""

NET_CUSTOMER_VALUE = f"""
with customers as (
    select customer_id, gross, coalesce(undone, 0) as cancelled, gross - cancelled as net,
        ceil(count(*) over () / 10) as top
    from (select customer_id, {_LINE_VOLUME} as gross from ({CLEAN_LINES}) group by all)
    left join (select customer_id, {_LINE_VOLUME} as undone from ({clean_lines_sql(_CANCELLATIONS_AS_SALES)}) group by all)
        using (customer_id)
)
select customer_id, gross::double as gross_gbp, cancelled::double as cancelled_gbp, net::double as net_gbp,
    row_number() over (order by gross desc, customer_id) <= top as gross_top_decile,
    row_number() over (order by net desc, customer_id) <= top as net_top_decile
from customers
"""

LINKED_SENDER_GROUPS = f"""
with recursive mentions as (
    select distinct invoice, try_cast(customer_id as bigint) as node from invoice_lines where node is not null
), links as (
    select distinct a.node, b.node as neighbour from mentions a join mentions b using (invoice)
), reach(origin, node) as (
    select node, node from mentions
    union
    select origin, neighbour from reach join links using (node) where neighbour > origin
), members as (
    select node::varchar as customer_id, min(origin)::varchar as group_id from reach group by node
)
select customer_id, group_id, count(*) over (partition by group_id) as group_size,
    coalesce(sum(volume) over (partition by group_id), 0)::double as group_volume_gbp
from members left join (select customer_id, {_LINE_VOLUME} as volume from ({CLEAN_LINES}) group by all)
    using (customer_id)
"""

TIME_TO_SECOND_TRANSFER = """
with sent as (
    select customer_id, min(transfer_ts)::date as day from transfers where transfer_ts is not null
    group by customer_id, transfer_id
), senders as (
    select list(day order by day) as days from sent group by customer_id
), waits as (
    select date_diff('day', days[1], coalesce(days[2], (select max(transfer_ts)::date from transfers))) as wait_days,
        count(*) as n, count(days[2]) as n_returned
    from senders group by all
), at_risk as (
    select *, (sum(n) over (order by wait_days desc))::bigint as n_at_risk from waits
)
select wait_days, n_at_risk, n_returned, n - n_returned as n_still_waiting,
    100 * (1 - product(1 - n_returned / n_at_risk) over (order by wait_days)) as returned_pct
from at_risk
"""

VOLUME_BRIDGE = f"""
with active as (
    select customer_id, {MONTH} as month, {VOLUME} as volume from transfers where transfer_ts is not null group by all
), months as (
    select unnest(generate_series(min(month), max(month), interval 1 month))::date as month from active
), moves as (
    select month, is_first, now, was
    from (select *, volume as now, month = min(month) over (partition by customer_id) as is_first from active)
    full join (select customer_id, (month + interval 1 month)::date as month, volume as was from active)
        using (customer_id, month)
)
select month as month_start,
    coalesce(sum(was), 0)::double as opening_gbp,
    coalesce(sum(now) filter (is_first), 0)::double as new_gbp,
    coalesce(sum(now) filter (not is_first and was is null), 0)::double as returned_gbp,
    coalesce(sum(now - was) filter (now > was), 0)::double as growth_gbp,
    coalesce(sum(was - now) filter (now < was), 0)::double as shrinkage_gbp,
    coalesce(sum(was) filter (now is null), 0)::double as lost_gbp,
    coalesce(sum(now), 0)::double as closing_gbp
from months left join moves using (month) group by month
"""
