"""DuckDB batch queries for each stream's expected output once it has caught up. Tests compare the streams to these."""

from sendworth.enrichment.duckdb_sql import (
    CHECK_FILE_HEADERS,
    PARSED_FILE_LINES,
    REGRAIN_TRANSFERS,
    label_outcomes_sql,
    price_transfers_sql,
    round_sql,
)
from sendworth.incremental.duckdb_sql import VALID
from sendworth.models.duckdb_sql import CUSTOMER_METRICS, VOLUME

_LATE_ARRIVAL_PREDICATE = "arrived_at > transfer_ts + interval 168 hour"

STREAM_INGEST_FILES = f"""
select file_id, accepted, count(record_no) as n_records, count(*) filter (outcome = 'kept') as n_kept,
    sum(if(outcome = 'kept', {round_sql("quantity * price", 2)}, 0)::decimal(38, 2))::double as kept_gbp
from ({CHECK_FILE_HEADERS}) left join ({label_outcomes_sql(f"({PARSED_FILE_LINES})")}) using (file_id) group by all
"""

STREAM_REGRAIN_TRANSFERS = REGRAIN_TRANSFERS

_DELIVERIES_WITH_TARIFFS = f"""
select distinct feed_id, transfer_id, corridor, send_amount_gbp, f.dest_currency, fee_pct, min_fee_gbp, fx_spread
from transfer_feed f left join corridors using (corridor) where {VALID}
"""

STREAM_PRICE_FEED = f"""
select feed_id, transfer_id, corridor, send_amount_gbp, customer_rate, fee_gbp, total_cost_gbp, recipient_amount,
    fx_margin_gbp
from ({price_transfers_sql(_DELIVERIES_WITH_TARIFFS)})
"""

STREAM_CORRIDOR_DAILY_VOLUME = f"""
with counted as (
    select * from transfer_feed where {VALID} and not {_LATE_ARRIVAL_PREDICATE}
    qualify row_number() over (partition by transfer_id order by feed_id desc) = 1
)
select transfer_ts::date as transfer_date, corridor, count(*) as n_transfers, {VOLUME}::double as total_volume_gbp
from counted group by all
"""

STREAM_QUALITY_MONITOR = f"""
select date_trunc('hour', arrived_at) as arrival_hour, count(*) as n_rows, count(distinct feed_id) as n_deliveries,
    count(distinct feed_id) filter (not {VALID}) as n_null_required,
    count(distinct feed_id) filter (send_amount_gbp <= 0) as n_non_positive,
    count(distinct feed_id) filter (corridor is not null and fee_pct is null) as n_unknown_corridor,
    count(distinct feed_id) filter (gbp_mid_rate is null) as n_no_rate,
    count(distinct feed_id) filter ({_LATE_ARRIVAL_PREDICATE}) as n_late
from transfer_feed f left join corridors using (corridor) left join fx_rates on f.dest_currency = currency group by all
"""

STREAM_CUSTOMER_METRICS = CUSTOMER_METRICS

STREAM_SENDER_BURSTS = f"""
with steps as (
    select *, coalesce(transfer_ts > lag(transfer_ts) over sends + interval 30 minute, true)::int as opens_run
    from transfers where transfer_ts is not null window sends as (partition by customer_id order by transfer_ts)
)
select customer_id, min(transfer_ts) as burst_start, max(transfer_ts) as burst_end, count(*) as n_transfers,
    {VOLUME}::double as total_volume_gbp
from (select *, sum(opens_run) over (partition by customer_id order by transfer_ts) as run from steps)
group by customer_id, run having count(*) >= 3
"""

STREAM_HIGH_VALUE_ALERTS = f"""
with so_far as (
    select customer_id, transfer_ts, {VOLUME} over sends as volume, count(*) over sends as n
    from transfers where transfer_ts is not null window sends as (partition by customer_id order by transfer_ts)
)
select customer_id, min(transfer_ts) as reached_at, arg_min(volume, transfer_ts)::double as volume_gbp,
    arg_min(n, transfer_ts) as n_transfers
from so_far where volume >= 10000 group by customer_id
"""
