"""Full-refresh reference queries in DuckDB SQL, used by the tests to verify the incremental merges."""

from sendworth.analytics.duckdb_sql import RFM_SNAPSHOTS
from sendworth.enrichment.duckdb_sql import TARIFFS
from sendworth.models.duckdb_sql import DEMAND_AGGREGATES, customer_metrics_sql

VALID = "(transfer_id is not null and customer_id is not null and corridor is not null and send_amount_gbp is not null)"

WITH_MERGED = f"""
with winners as (
    select * from transfer_feed where {VALID}
        qualify row_number() over (partition by transfer_id order by feed_id desc) = 1
), merged as (
    select *, 'kept' as outcome from transfers anti join winners using (transfer_id)
    union all by name
    select *, if(transfer_id in (select transfer_id from transfers), 'updated', 'inserted') as outcome from winners
)
"""

UPSERT_TRANSFERS = f"""
{WITH_MERGED}
select transfer_id, customer_id, transfer_ts::date as transfer_date, source_country, dest_country, corridor,
    dest_currency, send_amount_gbp, fee_gbp, outcome
from merged
"""

INCREMENTAL_CUSTOMER_METRICS = f"{WITH_MERGED} {customer_metrics_sql('merged')}"

REFRESH_DAILY_CORRIDOR_VOLUME = f"""
{WITH_MERGED}, touched as (
    select transfer_ts from winners union all select transfer_ts from transfers semi join winners using (transfer_id)
), days as (
    select transfer_ts::date as transfer_date, corridor, {DEMAND_AGGREGATES} from merged where transfer_ts is not null group by all
)
select *, exists (select 1 from touched where transfer_ts::date = transfer_date) as rewritten from days
"""

MERGE_NEW_CORRIDORS = f"""
select *, false as is_new from corridors
union all
select corridor, max(source_country), max(dest_country), max(dest_currency), {TARIFFS}, true
from (select * from transfers union all by name select * from transfer_feed)
where corridor is not null and corridor not in (select corridor from corridors) group by corridor
"""

SEGMENT_HISTORY = f"""
with starts as (
    select customer_id, as_of as valid_from, rfm_segment from ({RFM_SNAPSHOTS})
    qualify rfm_segment is distinct from lag(rfm_segment) over (partition by customer_id order by as_of)
)
select customer_id, valid_from, lead(valid_from) over (partition by customer_id order by valid_from) as valid_to,
    rfm_segment, valid_to is null as is_current
from starts
"""
